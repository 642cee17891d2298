import json
import random
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampType

from helpers import log_df
from keyflow.functions.ints import wrap_int32
from keyflow.operators.fold import fold_by_key
from keyflow.operators.running import time_bucket
from keyflow.plans import bank

STATE = StructType([StructField("count", IntegerType()), StructField("balance", IntegerType()),
                    StructField("latest", TimestampType())])
EPOCH = pd.Timestamp(0, tz="UTC")


def wrap(n):
    return (n + 2**31) % 2**32 - 2**31


def latest(a, b):
    if a is None or pd.isna(a):
        return b
    if b is None or pd.isna(b):
        return a
    a, b = pd.Timestamp(a), pd.Timestamp(b)
    a = a if a.tzinfo else a.tz_localize("UTC")
    b = b if b.tzinfo else b.tz_localize("UTC")
    return max(a, b)


def step(state, rec):
    """The balance update: one more transaction, 32-bit sums, later time."""
    count, balance, time = state
    return wrap(count + 1), wrap(balance + int(rec["amount"])), latest(time, rec["instant"])


def merge(a, b):
    return wrap(a[0] + b[0]), wrap(a[1] + b[1]), latest(a[2], b[2])


# the update functions below run in Python workers, which can't import tests/
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_user_fold_equals_expression_fold(spark):
    rnd = random.Random(11)
    values = [json.dumps({"name": rnd.choice(["a", "b"]), "amount": rnd.choice([2**31 - 1, -5, 7, 2**30]),
                          "date": "2025-03-01", "time": f"{rnd.randint(0, 23)}:00:00"}) for _ in range(60)]
    txns = bank.transactions(log_df(spark, values, step_seconds=1800))
    folded = fold_by_key(txns, ["name"], ["timestamp", "partition", "offset"],
                         time_bucket(F.col("timestamp"), 3600), STATE, (0, 0, EPOCH), step, merge,
                         emit=["partition", "offset"])
    got = {(r.offset): (r.name, r["count"], r.balance, r.latest) for r in folded.collect()}
    expected_rows = bank.balance_changelog(txns).select(
        "offset", "name", wrap_int32(F.col("count")).alias("c"), wrap_int32(F.col("balance")).alias("b"), "time"
    ).collect()
    expected = {r.offset: (r.name, r.c, r.b, r.time) for r in expected_rows}
    assert got == expected


def test_stream_fold_equals_batch_fold(spark, tmp_dir):
    from keyflow.operators.fold import fold_stream_by_key
    from keyflow.sources.logs import write_log_segments
    from keyflow.streaming.runner import log_stream, run_available
    from keyflow.streaming.sinks import batch_writer, read_batches

    rnd = random.Random(4)
    values = [json.dumps({"name": rnd.choice(["a", "b"]), "amount": rnd.choice([2**31 - 1, -5, 7]),
                          "date": "2025-03-01", "time": f"{rnd.randint(0, 23)}:00:00"}) for _ in range(40)]
    log = log_df(spark, values, step_seconds=900)
    write_log_segments(log, f"{tmp_dir}/log", 4)
    stream = bank.transactions(log_stream(spark, f"{tmp_dir}/log"))
    folded = fold_stream_by_key(stream, ["name"], ["timestamp", "partition", "offset"], STATE, (0, 0, EPOCH), step,
                                emit=["partition", "offset"])
    run_available(folded, f"{tmp_dir}/checkpoint", batch_writer(f"{tmp_dir}/sink"), "append")
    got = {r.offset: (r.name, r["count"], r.balance, r.latest) for r in read_batches(spark, f"{tmp_dir}/sink").collect()}
    batch = fold_by_key(bank.transactions(log), ["name"], ["timestamp", "partition", "offset"],
                        time_bucket(F.col("timestamp"), 3600), STATE, (0, 0, EPOCH), step, merge,
                        emit=["partition", "offset"])
    want = {r.offset: (r.name, r["count"], r.balance, r.latest) for r in batch.collect()}
    assert got == want and len(got) == 40
