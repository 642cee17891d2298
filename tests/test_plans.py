"""Physical plans of the batch pipelines: JVM-only, pruned, partially aggregated."""

import os

import pytest

from keyflow.plans import bank, votes, words
from keyflow.session import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def data(sf001):
    return sf001


def test_word_count_plan(spark, data):
    plan = plan_of(words.count_words(read_table(spark, data, "line_log")))
    assert "Python" not in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:binary>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_colour_counts_plan(spark, data):
    log = read_table(spark, data, "vote_log")
    plan = plan_of(votes.colour_counts(votes.valid_votes(log)))
    assert "Python" not in plan
    assert "partial_max_by" in plan or "partial_max" in plan


def test_balance_plan(spark, data):
    log = read_table(spark, data, "txn_log")
    plan = plan_of(bank.balances(bank.transactions(log)))
    assert "Python" not in plan
    assert "partial_sum" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    # the JSON text is parsed by one generator, not re-parsed by the filter
    assert plan.count("parseJson") == 1


def test_running_form_shuffles_rows_once(spark, data):
    from keyflow.operators.running import BUCKET
    from keyflow.sources.logs import LOG_ORDER, with_log_order_buckets
    from keyflow.operators.running import running_totals

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        log = read_table(spark, data, "txn_log").where("key is not null")
        df = running_totals(with_log_order_buckets(log, ["key"]), ["key"], LOG_ORDER, BUCKET, {"n": ("count", None)})
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    # the row side is hashed once on (key, bucket); the window reuses it
    assert "SortMergeJoin" in plan
    window_part = plan.split("SortMergeJoin")[0]
    assert "Window" in window_part and "Exchange" not in window_part
    # the per-record window is partitioned by key and bucket, never by key alone
    assert "windowspecdefinition(key#" in window_part and "_bucket" in window_part.split("windowspecdefinition(")[1].split(",")[1]


def test_amounts_compile_to_short_code(spark, capsys):
    """The JVM only interprets methods of more than 8000 bytes, which is many times slower."""
    from pyspark.sql import functions as F

    from keyflow.functions.json import json_as_long

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = spark.range(1).select(F.try_parse_json(F.col("id").cast("string")).alias("v")).select(json_as_long(F.col("v")))
        df.explain(mode="codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(part.split(";")[0]) for part in capsys.readouterr().out.split("maxMethodCodeSize:")[1:]]
    assert sizes and max(sizes) < 8000


def test_daily_balances_decode_once_and_send_no_accounts_to_the_driver(spark, data):
    from keyflow.plans import audits

    plan = plan_of(audits.daily_restatement(spark, data))
    assert "Broadcast" not in plan
    assert plan.count("parseJson") == 1
