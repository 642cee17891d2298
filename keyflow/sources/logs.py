"""Topic logs stored as tables shaped like Spark's Kafka source.

A log row is ``key binary, value binary, topic string, partition int,
offset long, timestamp timestamp``; ``(topic, partition, offset)`` names a
record and a larger offset in a partition arrived later.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from keyflow.functions.text import utf8_text
from keyflow.operators.joins import broadcast_if_small
from keyflow.operators.running import BUCKET, offset_bucket, running_totals, with_time_buckets

LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# Log order of records across partitions: append time, then position.
LOG_ORDER = ["timestamp", "partition", "offset"]
# Width of the offset ranges and time slices that bound a key's window tasks.
OFFSET_BUCKET_WIDTH = 1 << 16
TIME_BUCKET_SECONDS = 60
# Offsets that a bounded fetch reads at first.
FETCH_STEP = 4096
_LAST_OFFSET = 2**63 - 1


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table (a Parquet file or folder) with the log schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the Parquet table at ``path``; no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_log_order_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add buckets compatible with :data:`LOG_ORDER`: time slices of each
    key, with hot slices split (see :func:`with_time_buckets`)."""
    return with_time_buckets(df, keys, "timestamp", TIME_BUCKET_SECONDS)


def position_bucket() -> Column:
    """Bucket compatible with (partition, offset) order (offset ranges)."""
    return offset_bucket(F.col("partition"), F.col("offset"), OFFSET_BUCKET_WIDTH)


def text_records(log: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Records whose value is valid UTF-8, with the text as ``line``."""
    return log.select(*keep, utf8_text(F.col("value")).alias("line")).where(F.col("line").isNotNull())


def scan_topics(logs: Sequence[DataFrame], topics: Sequence[str] | None = None) -> DataFrame:
    """One log of the records of several topic tables, unchanged."""
    out = logs[0].select(*LOG_COLUMNS)
    for other in logs[1:]:
        out = out.unionByName(other.select(*LOG_COLUMNS))
    if topics is not None:
        out = out.where(F.col("topic").isin(list(topics)))
    return out


def summarize(log: DataFrame) -> DataFrame:
    """Per topic and partition: records, offset range, null keys and values, time range."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def compact(log: DataFrame) -> DataFrame:
    """Keep each key's record with the greatest offset in each partition,
    tombstones (null values) included; null keys are dropped."""
    latest = F.max_by(F.struct("offset", "key", "value", "timestamp"), F.col("offset"))
    return (
        log.where(F.col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(latest.alias("r"))
        .select("topic", "partition", "r.offset", "r.key", "r.value", "r.timestamp")
    )


def committed_positions(commits: DataFrame) -> DataFrame:
    """A group's position per topic partition: the offset of its latest
    commit (greatest ``committed_at``; ties: greater offset)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.col("offset"), F.struct("committed_at", "offset")).alias("committed")
    )


def resume_report(positions: DataFrame, log: DataFrame) -> DataFrame:
    """Where each group resumes (first offset above its position) and how
    many records remain, per group, topic and partition it committed.

    The positions of a topic partition cut its offsets into intervals. Records
    are counted once per interval, whatever the number of groups, and a group
    adds up the intervals above its position.
    """
    keys = ["topic", "partition"]
    cuts = positions.groupBy(*keys).agg(F.collect_set("committed").alias("cuts"))
    passed = F.size(F.filter("cuts", lambda cut: cut < F.col("offset")))
    intervals = (
        log.select(*keys, "offset").join(cuts, keys).select(*keys, "offset", passed.alias("passed"))
        .groupBy(*keys, "passed").agg(F.min("offset").alias("first"), F.count(F.lit(1)).alias("records"))
    )
    above = F.col("first") > F.col("committed")
    stats = positions.join(intervals, keys).where(above).groupBy("group_id", *keys).agg(
        F.min("first").alias("next_offset"), F.sum("records").alias("remaining")
    )
    return positions.join(stats, ["group_id", *keys], "left").select(
        "group_id",
        "topic",
        "partition",
        "committed",
        "next_offset",
        F.coalesce(F.col("remaining"), F.lit(0)).cast("bigint").alias("remaining"),
    )


def records_after(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records above the position of their partition (all if none)."""
    pos = broadcast_if_small(positions.select("topic", "partition", "committed"))
    return (
        log.join(pos, ["topic", "partition"], "left")
        .where(F.col("committed").isNull() | (F.col("offset") > F.col("committed")))
        .drop("committed")
    )


def _record_bytes() -> Column:
    """Key plus value bytes of a record; nulls have none."""
    return (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")


def _within(ranges: Mapping[tuple[str, int], tuple[int, int]]) -> Column:
    """Whether a record lies in the offset range (first excluded, last included) of its partition."""
    terms = [
        (F.col("topic") == t) & (F.col("partition") == p) & (F.col("offset") > low) & (F.col("offset") <= high)
        for (t, p), (low, high) in ranges.items()
    ]
    return reduce(lambda a, b: a | b, terms, F.lit(False))


def _ranges_worth(log: DataFrame, positions: DataFrame, max_bytes: int, step: int) -> dict[tuple[str, int], tuple[int, int]]:
    """Per partition a range of offsets after its position that holds at least
    ``max_bytes``, or all there is. Reads forward in growing steps."""
    keys = ["topic", "partition"]
    start = {(r["topic"], r["partition"]): -1 for r in log.select(*keys).distinct().collect()}
    start |= {k: r["committed"] for r in positions.collect() if (k := (r["topic"], r["partition"])) in start}
    reached, held, still = dict(start), dict.fromkeys(start, 0), set(start)
    while still:
        ahead = {k: (reached[k], reached[k] + step) for k in still}
        sizes = log.where(_within(ahead)).groupBy(*keys).agg(F.sum(_record_bytes()).alias("bytes")).collect()
        found = {(r["topic"], r["partition"]): r["bytes"] for r in sizes}
        empty = {k: (ahead[k][1], _LAST_OFFSET) for k in still - found.keys()}
        # a range without records is a gap or the end of the partition
        beyond = log.where(_within(empty)).groupBy(*keys).agg(F.min("offset").alias("next")).collect() if empty else []
        following = {(r["topic"], r["partition"]): r["next"] - 1 for r in beyond}
        for k in list(still):
            held[k] += found.get(k, 0)
            reached[k] = following.get(k, ahead[k][1])
            if held[k] > max_bytes or (k in empty and k not in following):
                still.remove(k)
        step *= 4
    return {k: (start[k], reached[k]) for k in start}


def fetch_bounded(log: DataFrame, positions: DataFrame, max_bytes: int) -> DataFrame:
    """Next records after the positions, per partition in offset order, while
    the running total of key plus value bytes stays within ``max_bytes``;
    the first record is always returned so a large record can't stall a reader.

    Offsets are read forward from each position until the budget is met, so the
    rest of the topic is left alone (its partitions and offsets are looked at,
    not its keys and values). Within what was read, sizes are summed per range first;
    only ranges whose preceding total is within the budget can hold returned
    records, and the per-record window runs over those. The loop on the driver
    holds a few numbers per partition.
    """
    keys = ["topic", "partition"]
    near = log.where(_within(_ranges_worth(log, positions, max_bytes, FETCH_STEP)))
    pending = near.withColumn("_size", _record_bytes()).withColumn("_range", position_bucket())
    ranges = pending.groupBy(*keys, "_range").agg(F.sum("_size").alias("_range_bytes"))
    in_order = Window.partitionBy(*keys).orderBy("_range")
    before = F.coalesce(F.sum("_range_bytes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    useful = (
        ranges.select(*keys, "_range", before.alias("_before"), F.row_number().over(in_order).alias("_rank"))
        .where((F.col("_before") <= max_bytes) | (F.col("_rank") == 1))
    )
    rows = pending.join(useful, [*keys, "_range"], "inner")
    upto = Window.partitionBy(*keys, "_range").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    totals = rows.withColumn("bytes", F.col("_before") + F.sum("_size").over(upto)).withColumn(
        "_first", (F.col("_rank") == 1) & (F.row_number().over(Window.partitionBy(*keys, "_range").orderBy("offset")) == 1)
    )
    return totals.where((F.col("bytes") <= max_bytes) | F.col("_first")).drop(
        "_size", "_range", "_before", "_rank", "_first"
    )


def write_log_segments(
    log: DataFrame,
    path: str,
    segments: int,
    by: str = "timestamp",
    indices: Sequence[int] | None = None,
    files_per_segment: int = 1,
) -> list[str]:
    """Mirror a log table into ``segments`` ordered Parquet segment files.

    Segment ``i`` holds the records whose ``by`` column (``timestamp``, or
    ``offset`` within each partition) falls in the i-th of equal ranges.
    Segments are written one after the other, so a file stream that takes the
    oldest file first replays the log in order. ``indices`` writes only those
    segments (to publish a log in several steps). A stream that takes
    ``files_per_segment`` files per trigger reads one whole segment per
    micro-batch, so batches arrive in order while each is read in parallel;
    rows inside a batch are ordered by the stateful steps. This replays a stored
    topic (tests, backfills); a live deployment reads the topic itself
    (:func:`keyflow.streaming.runner.kafka_stream`). Returns the written paths.
    """
    bounds = log.agg(F.min(by).alias("lo"), F.max(by).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    if by == "timestamp":
        lo = F.lit(bounds["lo"]).cast("timestamp")
        span = (F.unix_micros(F.lit(bounds["hi"]).cast("timestamp")) - F.unix_micros(lo)) + 1
        pos = F.unix_micros(F.col(by)) - F.unix_micros(lo)
    else:
        span = F.lit(int(bounds["hi"]) - int(bounds["lo"]) + 1)
        pos = F.col(by) - F.lit(int(bounds["lo"]))
    seg = F.floor(pos * segments / span).cast("int")
    staged = log.withColumn("_segment", seg)
    paths = []
    for i in range(segments) if indices is None else indices:
        target = f"{path.rstrip('/')}/segment-{i:05d}"
        part = staged.where(F.col("_segment") == i).drop("_segment")
        part.repartition(files_per_segment).sortWithinPartitions(by).write.mode("errorifexists").parquet(target)
        paths.append(target)
    return paths


def next_offsets(
    records: DataFrame, order: Sequence[str], partition_keys: Sequence[str] = ("partition",), log: DataFrame | None = None
) -> DataFrame:
    """Give each record the next offset of its partition, in ``order``: 0, 1,
    2, ... or onwards from the last record that ``log`` holds there.

    Offsets come from a running count per partition bucketed by the time in
    ``order[0]``, so a busy partition is numbered by many tasks.
    """
    keys = list(partition_keys)
    bucketed = with_time_buckets(records, keys, order[0], TIME_BUCKET_SECONDS)
    counted = running_totals(bucketed, keys, list(order), BUCKET, {"_n": ("count", None)})
    if log is None:
        return counted.withColumn("offset", (F.col("_n") - 1).cast("bigint")).drop("_n")
    last = log.groupBy(*keys).agg(F.max("offset").alias("_last"))
    offset = (F.coalesce(F.col("_last"), F.lit(-1)) + F.col("_n")).cast("bigint")
    return counted.join(last, keys, "left").withColumn("offset", offset).drop("_n", "_last")
