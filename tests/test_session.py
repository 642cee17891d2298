"""Tables in the shared folder and how long they stay."""

import os

import pytest

from keyflow.session import materialize, temporary_folder


def test_tables_of_a_temporary_folder_go_with_it(spark):
    with temporary_folder(spark, "sums") as folder:
        inner = materialize(spark.range(5), "numbers", folder)
        kept = materialize(inner.selectExpr("sum(id) AS total"), "total")
    assert kept.first()["total"] == 10
    assert not os.path.exists(folder.removeprefix("file:"))


def test_a_temporary_folder_goes_after_an_error(spark):
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "broken") as folder:
        materialize(spark.range(1), "numbers", folder)
        1 / 0
    assert not os.path.exists(folder.removeprefix("file:"))
