"""Mirroring a stored topic into ordered segment files and replaying it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.bank import TXN_TOPIC
from keyflow.plans.streams import arrival_stream
from keyflow.session import new_run_dir, read_table
from keyflow.sources.logs import write_log_segments
from keyflow.streaming.runner import log_stream

SEGMENTS = 6


class ReplayMismatch(RuntimeError):
    """Two replays of the same segments gave different rows."""


def difference(one: DataFrame, other: DataFrame) -> int:
    """Number of rows that stand in one table more often than in the other.

    Every row becomes a digest, so narrow rows are compared whatever the
    columns hold; nulls are equal.
    """
    digest = F.sha2(F.to_json(F.struct(*one.columns), {"ignoreNullFields": "false"}), 256).alias("digest")
    signed = one.select(digest, F.lit(1).alias("n")).union(other.select(*one.columns).select(digest, F.lit(-1).alias("n")))
    return signed.groupBy("digest").agg(F.sum("n").alias("n")).where("n <> 0").count()


def replay_segments(log: DataFrame, folder: str, segments: int = SEGMENTS) -> DataFrame:
    """Write ``log`` as ``segments`` segment folders by offset and replay them
    twice as a stream: one segment per micro-batch, then three at a time.

    Returns every record with its ``arrival`` number (see
    :func:`keyflow.plans.streams.arrival_stream`); raises
    :class:`ReplayMismatch` if the cuts made a difference. Each segment is
    written as one file per core, and batches hold whole segments, so the files
    of a segment may be read in any order.
    """
    spark = log.sparkSession
    files = spark.sparkContext.defaultParallelism
    write_log_segments(log, f"{folder}/log", segments, by="offset", files_per_segment=files)
    replays = [arrival_stream(log_stream(spark, f"{folder}/log", files * n), f"{folder}/replay-{n}") for n in (1, 3)]
    if differing := difference(*replays):
        raise ReplayMismatch(f"{differing} rows differ between two replays of {folder}/log")
    return replays[0]


def segments_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bank-transactions topic mirrored into segment files and replayed, every record with its arrival number."""
    return replay_segments(read_table(spark, data_dir, TXN_TOPIC), new_run_dir(spark, "segments-replay"))


# Reference SQL (DuckDB dialect, tables as views by name) ------------------

# Every record with its number within its topic and partition.
ARRIVALS_SQL = """
select topic, "partition", "offset", key, value, "timestamp",
       row_number() over (partition by topic, "partition" order by "offset")::bigint as arrival
from txn_log
"""
