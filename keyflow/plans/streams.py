"""Streaming jobs over topic logs.

Each job takes a streaming DataFrame with the log schema: a folder of segment
files (:func:`keyflow.streaming.runner.log_stream`), a live topic
(:func:`keyflow.streaming.runner.kafka_stream`) or any other. It processes
everything available, then stops. Calling it again with the same work folder
resumes from its checkpoint, so nothing is counted twice. Output goes through
the per-attempt batch sink of :mod:`keyflow.streaming.sinks`; the returned
DataFrame reads the sink: the final table for update-mode aggregates (latest
row per key), every row for append-mode changelogs.

Every job takes ``(log, work_dir, fail_after_batch)``; ``fail_after_batch``
makes the first attempt of that batch fail after its sink write (a restart
drill).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.ints import narrow
from keyflow.functions.time import epoch, format_instant
from keyflow.operators.running import BUCKET, running_totals
from keyflow.plans.bank import balance_totals, decode_transactions, running_balances, transactions, with_time_text
from keyflow.plans.votes import VOTE_ORDER, colour_changelog, parsed_votes, valid_votes
from keyflow.plans.words import word_occurrences
from keyflow.sources.logs import LOG_COLUMNS, LOG_ORDER, position_bucket, with_log_order_buckets
from keyflow.streaming.runner import run_available
from keyflow.streaming.sinks import batch_writer, read_batches, upsert_view
from keyflow.streaming.totals import BatchTotals


def follow_log(
    log: DataFrame,
    work_dir: str,
    build: Callable[[DataFrame], DataFrame],
    output_mode: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    fail_after_batch: int | None = None,
) -> DataFrame:
    """Run ``build`` over what the stream ``log`` holds now; returns the rows of the sink."""
    sink = f"{work_dir}/sink"
    run_available(build(log), f"{work_dir}/checkpoint", batch_writer(sink, transform, fail_after_batch), output_mode)
    return read_batches(log.sparkSession, sink)


def stream_source(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Every record of the log, read as a stream and delivered once."""
    sink = follow_log(log, work_dir, lambda s: s, "append", None, fail_after_batch)
    return sink.select(*LOG_COLUMNS)


def word_count_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Word counts kept current on a stream of text lines (final table)."""

    def build(s: DataFrame) -> DataFrame:
        return word_occurrences(s).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    sink = follow_log(log, work_dir, build, "update", None, fail_after_batch)
    return upsert_view(sink, ["word"]).select("word", F.col("count").cast("bigint"))


def key_count_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Per-key record counts kept current on a stream (final table)."""

    def build(s: DataFrame) -> DataFrame:
        return s.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("count"))

    sink = follow_log(log, work_dir, build, "update", None, fail_after_batch)
    return upsert_view(sink, ["key"]).select("key", F.col("count").cast("bigint"))


def _final_balances(sink_rows: DataFrame) -> DataFrame:
    table = upsert_view(sink_rows, ["name"])
    return table.select("name", "count", narrow(F.col("balance")).alias("balance"), F.greatest(F.col("latest"), epoch()).alias("time"))


def aggregate_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Per-name count, balance and latest instant kept current with no
    watermark, so late transactions are never dropped."""
    sink = follow_log(log, work_dir, lambda s: balance_totals(transactions(s)), "update", None, fail_after_batch)
    return _final_balances(sink)


def bank_balance_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Account balances kept current on a stream, exactly once, with the records
    the job can't use written to a quarantine.

    Each batch is decoded once for both. It emits the accounts that it changed.
    """
    totals = BatchTotals(f"{work_dir}/totals", ["name"], BALANCE_MERGE)
    reject = batch_writer(f"{work_dir}/quarantine")

    def settle(decoded: DataFrame, batch_id: int) -> DataFrame:
        reject(decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"), batch_id)
        partial = balance_totals(decoded.where(F.col("reason").isNull()))
        totals.add(batch_id, partial)
        return totals.before(batch_id + 1, partial).join(partial.select("name"), "name", "left_semi")

    out = _final_balances(follow_log(log, work_dir, decode_transactions, "append", settle, fail_after_batch))
    return out.select("name", "count", "balance", format_instant(F.col("time")).alias("time"))


def latest_value_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """An upsert table of the latest value per key kept on a stream; null
    values pass on as deletes and the final table leaves those keys out."""

    def build(s: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct("value", "partition", "offset"), F.struct("offset", "partition"))
        return s.where(F.col("key").isNotNull()).groupBy("key").agg(latest.alias("r")).select(
            "key", "r.value", "r.partition", "r.offset"
        )

    sink = follow_log(log, work_dir, build, "update", None, fail_after_batch)
    table = upsert_view(sink, ["key"])
    return table.where(F.col("value").isNotNull()).select("key", "value", "partition", "offset")


VOTE_MERGE = {"latest": F.max}
COUNT_MERGE = {"count": F.sum}
BALANCE_MERGE = {"count": F.sum, "balance": F.sum, "latest": F.max}


class _ColourState:
    """What votes leave behind from batch to batch: each user's latest vote and
    the number of users per colour."""

    def __init__(self, work_dir: str):
        self.users = BatchTotals(f"{work_dir}/users", ["user"], VOTE_MERGE)
        self.colours = BatchTotals(f"{work_dir}/colours", ["colour"], COUNT_MERGE)

    def take(self, votes: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Users and colours before this batch, and the batch's change per
        colour; stores the state after it.

        A user moves one colour down and one up, whatever the number of votes,
        so this needs no order within the batch; a vote older than the user's
        latest one changes nothing. Every colour voted for is listed, if only with 0.
        """
        latest = votes.groupBy("user").agg(F.max(F.struct("partition", "offset", "colour")).alias("latest"))
        users = self.users.before(batch_id, latest)
        moved = latest.join(users.withColumnRenamed("latest", "before"), "user", "left")
        steps = F.array(
            F.struct(F.col("before.colour").alias("colour"), F.lit(-1).alias("change")),
            F.struct(F.greatest("latest", "before")["colour"].alias("colour"), F.lit(1).alias("change")),
        )
        seen = votes.select("colour", F.lit(0).alias("change")).distinct()
        changes = moved.select(F.inline(steps)).where(F.col("colour").isNotNull()).union(seen)
        change = changes.groupBy("colour").agg(F.sum("change").alias("count"))
        colours = self.colours.before(batch_id, change)
        self.users.add(batch_id, latest)
        self.colours.add(batch_id, change)
        return users, colours, change


def _colour_table(log: DataFrame, work_dir: str, votes_of: Callable[[DataFrame], DataFrame], fail_after_batch: int | None) -> DataFrame:
    state = _ColourState(work_dir)

    def counts(votes: DataFrame, batch_id: int) -> DataFrame:
        _, colours, change = state.take(votes, batch_id)
        both = colours.join(change.select("colour"), "colour", "left_semi").unionByName(change)
        return both.groupBy("colour").agg(F.sum("count").alias("count"))

    sink = follow_log(log, work_dir, votes_of, "append", counts, fail_after_batch)
    return upsert_view(sink, ["colour"]).select("colour", "count")


def favourite_colour_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Colour counts by latest valid vote on a stream, retracting replaced votes."""
    return _colour_table(log, work_dir, valid_votes, fail_after_batch)


def colour_text_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Counts per latest vote colour text on a stream, retracting replaced votes."""
    return _colour_table(log, work_dir, parsed_votes, fail_after_batch)


def favourite_colour_changes(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Every change of the colour counts on a stream: per valid vote the old
    colour's count after removing the user (step 0), then the new colour's
    count after adding them (step 1).

    Votes must arrive in (partition, offset) order from batch to batch; within
    a batch any order will do. The rows don't depend on where batches are cut.
    """
    state = _ColourState(work_dir)

    def changes(votes: DataFrame, batch_id: int) -> DataFrame:
        users, colours, _ = state.take(votes, batch_id)
        return colour_changelog(votes, users.select("user", "latest.colour"), colours)

    sink = follow_log(log, work_dir, valid_votes, "append", changes, fail_after_batch)
    return sink.select(*VOTE_ORDER, "step", "colour", "count")


def _balance_records(log: DataFrame, work_dir: str, order: list[str], fail_after_batch: int | None) -> DataFrame:
    totals = BatchTotals(f"{work_dir}/totals", ["name"], BALANCE_MERGE)

    def balances_after(txns: DataFrame, batch_id: int) -> DataFrame:
        partial = balance_totals(txns)
        carried = totals.before(batch_id, partial)
        totals.add(batch_id, partial)
        bucketed = with_log_order_buckets(txns, ["name"]) if order == LOG_ORDER else txns.withColumn(BUCKET, position_bucket())
        return with_time_text(running_balances(bucketed, order, BUCKET, carried))

    sink = follow_log(log, work_dir, transactions, "append", balances_after, fail_after_batch)
    return sink.select("partition", "offset", "name", "count", "balance", "time")


def balance_record_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Balance after every transaction on a stream (one row per record), in log order.

    Micro-batches must follow the log order (timestamp, partition, offset), as
    those of a replayed topic do; within a batch any order will do. A replayed
    batch writes a second attempt and readers keep one, so no row appears twice.
    """
    return _balance_records(log, work_dir, LOG_ORDER, fail_after_batch)


def live_balance_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Balance after every transaction of a live topic (one row per record).

    A live topic keeps the order of each partition only. Transactions apply
    batch by batch, and within a batch by partition and offset, so an account's
    count rises by one each time and offsets rise within every partition.
    """
    return _balance_records(log, work_dir, VOTE_ORDER, fail_after_batch)


def arrival_stream(log: DataFrame, work_dir: str, fail_after_batch: int | None = None) -> DataFrame:
    """Every record with its ``arrival``: 1, 2, 3, ... within its topic and
    partition, without gaps, by offset. Each partition has to arrive in offset order."""
    keys = ["topic", "partition"]
    totals = BatchTotals(f"{work_dir}/totals", keys, {"arrival": F.sum})

    def numbered(records: DataFrame, batch_id: int) -> DataFrame:
        partial = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("arrival"))
        carried = totals.before(batch_id, partial)
        totals.add(batch_id, partial)
        return running_totals(records, keys, ["offset"], position_bucket(), {"arrival": ("count", None)}, carried)

    sink = follow_log(log, work_dir, lambda s: s, "append", numbered, fail_after_batch)
    return sink.select("topic", "partition", "offset", "key", "value", "timestamp", "arrival")
