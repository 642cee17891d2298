"""Cleaning stages leave most texts where they are: only documents that may have
a match elsewhere are shuffled or written on the way."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import decontamination, near_duplicates, passages
from keyflow.operators.joins import split_by_match
from keyflow.session import shared_dir


def _files(spark):
    """Sizes of the files in the shared folder, and in the folders where Spark keeps shuffled rows."""
    local = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    tops = [shared_dir(spark).removeprefix("file:"), *[d.getPath() for d in local]]
    return {f"{d}/{f}": os.lstat(f"{d}/{f}").st_size for top in tops for d, _, files in os.walk(top) for f in files}


@pytest.fixture()
def large_texts(spark, tmp_dir):
    """120 texts of 4,000 random words, and a copy of the first."""
    words = np.random.default_rng(5).integers(0, 1 << 40, (120, 80, 50))
    texts = ["\n".join(" ".join(f"{w:x}" for w in line) for line in text) for text in words]
    spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id long, text string").write.parquet(f"{tmp_dir}/docs")
    return spark.read.parquet(f"{tmp_dir}/docs")


@pytest.mark.parametrize("stage", [
    passages.drop_repeats,
    near_duplicates.keep_one_of_each,
    lambda docs: decontamination.drop_contaminated(docs, docs.filter("doc_id = 120").select(F.lit("a").alias("item_id"), F.substring("text", 1, 30_000).alias("text"))),
], ids=["passages", "near_duplicates", "decontamination"])
def test_few_texts_are_moved(spark, large_texts, stage):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # as with tables too large to be sent to every task
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        before = _files(spark)
        left = {r["doc_id"] for r in stage(large_texts).collect()}
        moved = sum(size for path, size in _files(spark).items() if path not in before)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert set(range(1, 120)) <= left and 120 not in left
    size = large_texts.agg(F.sum(F.octet_length("text"))).first()[0]
    assert moved < size / 3, (moved, size)


def test_split_by_match_loses_no_match(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.col("id").alias("value"))
    wanted = rows.filter("value % 100 = 0").select(F.col("key").alias("wanted"))
    without, likely = split_by_match(rows, "key", wanted, "wanted")
    assert without.columns == likely.columns == ["key", "value"]
    found = {r["value"] for r in likely.collect()}
    assert set(range(0, 20_000, 100)) <= found and len(found) < 3_000
    assert {r["value"] for r in without.collect()} == set(range(20_000)) - found


def test_one_row_stays_of_rows_that_share_an_id(spark):
    rows = [(1, "", "a"), (1, " ", "b"), (1, None, "c"), (None, "", "d"), (None, None, "e"), (2, "one two three", "f"), (2, "one two three", "g"), (2, "four", "h"), (3, "one two three", "i"), (None, "four", "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    kept = {r["source"] for r in near_duplicates.keep_one_of_each(docs).collect()}
    assert kept == {"a", "d", "f", "h"}
