"""Exactly-once file output from streaming queries.

``foreachBatch`` may run a batch again after a failure (the sink wrote, the
checkpoint didn't commit). Each attempt of a batch writes a new folder
``batch_id=N/attempt=A`` (nothing is ever deleted), and readers keep exactly
one attempt per batch: the latest one that holds data. Spark's file commit
protocol only moves an attempt's files into place when its write job
commits, so an unfinished attempt holds no data files and is never read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.joins import broadcast_if_small
from keyflow.streaming.totals import new_attempt


class SimulatedFailure(RuntimeError):
    """Raised on purpose between a sink write and the batch commit."""


def batch_writer(
    path: str,
    transform: Callable[[DataFrame, int], DataFrame] | None = None,
    fail_after_batch: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch attempt to its own folder.

    ``transform`` turns a batch and its number into the rows to write. It may
    read the batch several times, so the batch is kept until they are written.

    ``fail_after_batch`` makes the first attempt of that batch fail after its
    write, before Spark commits it -- a restart drill for recovery checks.
    """
    failed: set[int] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path}/batch_id={batch_id}/attempt={new_attempt()}"
        if transform is None:
            batch.write.mode("errorifexists").parquet(target)
        else:
            kept = batch.persist()
            try:
                transform(kept, batch_id).write.mode("errorifexists").parquet(target)
            finally:
                kept.unpersist()
        if fail_after_batch is not None and batch_id == fail_after_batch and batch_id not in failed:
            failed.add(batch_id)
            raise SimulatedFailure(f"failure after writing batch {batch_id}")

    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every written batch, one complete attempt per batch, with
    their ``batch_id``."""
    rows = spark.read.option("basePath", path).parquet(f"{path}/batch_id=*/attempt=*")
    chosen = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(broadcast_if_small(chosen), ["batch_id", "attempt"], "left_semi").drop("attempt")


def upsert_view(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest row per key across update-mode batches (the greatest batch_id)."""
    values = [c for c in batches.columns if c not in set(keys) | {"batch_id"}]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_r")
    return batches.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])
