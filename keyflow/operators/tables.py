"""Keyed snapshot tables: counts, aggregates, latest values, regrouped counts.

All of them are group-bys that Spark splits into a partial aggregate before
the shuffle and a final one after it, so a hot key costs one partial row per
input partition rather than one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.running import previous_value, running_totals


def count_by_key(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Records per non-null key."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    tombstone: str | None = None,
) -> DataFrame:
    """Last write wins per key; a null ``tombstone`` column deletes the key.

    ``max_by`` keeps a null value when the latest record is a delete, so the
    delete is applied after the aggregate, never before it.
    """
    carried = list(dict.fromkeys(list(values) + list(order)))
    latest = F.max_by(F.struct(*carried), F.struct(*order)).alias("_latest")
    out = df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in carried])
    if tombstone is not None:
        out = out.where(F.col(tombstone).isNotNull())
    return out


def table_count_by_value(
    df: DataFrame, key: str, value: str, order: Sequence[str], name: str = "count"
) -> DataFrame:
    """Count keys by their latest value; a value that was ever some key's
    latest value stays in the table with 0 once it has lost all keys."""
    latest = df.groupBy(key).agg(F.max_by(F.col(value), F.struct(*order)).alias(value))
    current = latest.groupBy(value).agg(F.count(F.lit(1)).alias(name))
    ever = df.select(value).distinct()
    return ever.join(current, value, "left").select(value, F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def retraction_changelog(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    key_bucket: Column,
    value_bucket: Column,
    name: str = "count",
    carried_values: DataFrame | None = None,
    carried_counts: DataFrame | None = None,
) -> DataFrame:
    """Per-record changelog of ``table_count_by_value``.

    Each record of a key that already had a value first emits step 0: the old
    value's count after removing the key; then step 1: the new value's count
    after adding it. Re-sending the same value gives n-1, then n.

    ``key_bucket`` and ``value_bucket`` are bucket expressions (see
    :mod:`keyflow.operators.running`) over the columns of ``df``; they keep a
    very active key, and values shared by many keys, from landing in one task.

    On a stream, ``carried_values`` (``key``, ``value``) and ``carried_counts``
    (``value``, ``name``) tell where earlier micro-batches ended.
    """
    with_prev = previous_value(df.withColumn("_kb", key_bucket), [key], order, F.col("_kb"), value, "_prev", carried_values)
    deltas = with_prev.select(
        *order,
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("step"), F.col("_prev").alias(value), F.lit(-1).alias("_delta")),
                F.struct(F.lit(1).alias("step"), F.col(value).alias(value), F.lit(1).alias("_delta")),
            )
        ),
    ).where((F.col("step") == 1) | F.col(value).isNotNull())
    counted = running_totals(
        deltas,
        [value],
        [*order, "step"],
        value_bucket,
        {name: ("sum", F.col("_delta"))},
        carried_counts,
    )
    return counted.select(*order, "step", value, F.col(name).cast("bigint").alias(name))


def running_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str = "count"
) -> DataFrame:
    """Records of the same key up to and including each record."""
    return running_totals(df, keys, order, bucket, {name: ("count", None)}).withColumn(
        name, F.col(name).cast("bigint")
    )
