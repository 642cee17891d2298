import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import customers
from keyflow.sources.avro_files import nullable_union_schema, project_fields, read_avro, write_avro


def forms(spark, rows):
    data = [(i, v, p if isinstance(p, str) else json.dumps(p)) for i, (v, p) in enumerate(rows)]
    return spark.createDataFrame(data, "form_id long, schema_version int, payload string").withColumn(
        "submitted_at", F.current_timestamp()
    )


def person(n, **changes):
    """The nth customer of a numbered series, with the fields that every version requires."""
    return {"first_name": f"given-{n}", "last_name": f"family-{n}", "age": 40 + n, "height": 1.5 + n, "weight": 0.25 * n} | changes


@pytest.fixture(scope="module")
def schemas(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "schema_versions.parquet")).where("schema_id in (1, 2)").collect()
    return {r.schema_id: r.schema_text for r in rows}


@pytest.mark.parametrize(
    "version, payload, errors",
    [
        (1, person(1), []),
        (1, person(2, automated_email=True), []),
        (1, person(3, automated_email="yes", weight=[1]), ["automated_email", "weight"]),
        (1, person(4, age=2**40), ["age"]),
        (1, person(5, age=0.125), ["age"]),
        (1, person(6, last_name=None), ["last_name"]),
        (2, person(7, phone_number=None), []),
        (2, person(8, email=None), ["email"]),
        (2, person(9, nickname="n", automated_email={}), []),
        (None, person(10), ["schema_version"]),
        (77, person(11), ["schema_version"]),
        (2, '"only text"', ["payload"]),
    ],
)
def test_validation_reasons(spark, version, payload, errors):
    assert customers.checked_forms(forms(spark, [(version, payload)])).first().errors == errors


def test_defaults_apply_to_absent_fields_only(spark):
    rows = [(1, person(0)), (2, person(1)), (2, person(2, phone_number=None, email="two@test"))]
    got = {r.form_id: r for r in customers.valid_customers(forms(spark, rows)).collect()}
    assert got[0].automated_email is True and got[0].email is None
    assert got[1].automated_email is None and got[1].email == "missing@example.com" and got[1].phone_number is None
    assert got[2].email == "two@test"


def test_evolution_both_ways(spark, tmp_dir, schemas):
    common = "first_name string, last_name string, age int, height float, weight float"
    old = spark.createDataFrame([tuple(person(20, automated_email=False).values())], f"{common}, automated_email boolean")
    new = spark.createDataFrame([tuple(person(21, phone_number="555", email="new@test").values())], f"{common}, phone_number string, email string")
    write_avro(old, f"{tmp_dir}/old", schema_text=schemas[1])
    write_avro(new, f"{tmp_dir}/new", schema_text=schemas[2])
    upgraded = read_avro(spark, f"{tmp_dir}/old", schemas[2]).first()
    assert (upgraded.first_name, upgraded.phone_number, upgraded.email) == ("given-20", None, "missing@example.com")
    downgraded = read_avro(spark, f"{tmp_dir}/new", schemas[1]).first()
    assert downgraded.automated_email is True and "email" not in downgraded.asDict()
    both = read_avro(spark, [f"{tmp_dir}/old", f"{tmp_dir}/new"], nullable_union_schema([schemas[1], schemas[2]]))
    assert {(r.first_name, r.automated_email, r.email) for r in both.collect()} == {("given-20", False, None), ("given-21", None, "new@test")}
    assert project_fields(read_avro(spark, f"{tmp_dir}/old"), ["first_name", "shoe_size"]).first().shoe_size is None


def test_deflate_files_are_compressed(spark, tmp_dir, schemas):
    df = spark.range(2000).selectExpr("cast(id as string) as first_name", "'x' as last_name", "1 as age",
                                      "cast(1 as float) as height", "cast(1 as float) as weight", "true as automated_email")
    write_avro(df.coalesce(1), f"{tmp_dir}/d", schema_text=schemas[1], compression="deflate", deflate_level=9)
    with open(glob.glob(f"{tmp_dir}/d/*.avro")[0], "rb") as fh:
        assert b"deflate" in fh.read(600)
    assert read_avro(spark, f"{tmp_dir}/d").count() == 2000


def test_age_is_written_as_an_integer(spark):
    ages = ["26", "26.0", "2.6e1", "-3", "3000000000", '"26"']
    payload = '{"x": {"age": 26}, "first_name": "a", "last_name": "b", "height": 1, "weight": 2.5, "age": %s}'
    forms = spark.createDataFrame([(i, 1, payload % a) for i, a in enumerate(ages)], "form_id long, schema_version int, payload string")
    got = customers.checked_forms(forms).orderBy("form_id").select("valid").collect()
    assert [r["valid"] for r in got] == [True, False, False, True, False, False]
