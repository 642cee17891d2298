"""Running (per-record) aggregates that stay parallel under hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a key holding a third of the data becomes one huge task. These
operators instead cut each key's ordered rows into *buckets*: a column whose
value never decreases along the order (a time bucket, or an offset range).

1. Partial aggregates per (key, bucket) -- a map-side-combined group-by whose
   output is bounded by the number of buckets per key, not by the row count.
2. An exclusive prefix over each key's buckets (a small window).
3. A join back on (key, bucket) and a window per (key, bucket), which
   shares the join's hash partitioning, so no further exchange is needed.

Each running value is the in-bucket running value combined with the prefix
of all earlier buckets. Only associative combinations are offered (count,
sum, max, last value).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column | str,
    aggs: Mapping[str, tuple[str, Column | None]],
    carried: DataFrame | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Add one running column per entry of ``aggs`` to every row of ``df``.

    ``aggs`` maps an output name to ``("count", None)``, ``("sum", col)`` or
    ``("max", col)``. Values include the current row. ``bucket`` must be
    non-decreasing along ``order`` within each key (a Column, or the name of
    a column such as the one :func:`with_time_buckets` adds); ties in
    ``order`` must not occur within a key. Keys must not be null (filter them first): the
    equi-join on (keys, bucket) then shares its hash partitioning with the
    per-bucket window, so the rows are shuffled once.

    ``carried`` holds, for keys that had rows before those of ``df``, a column
    per entry of ``aggs`` with the totals up to then (earlier micro-batches of
    a stream). It joins the small per-bucket table, not the rows.

    With ``wanted``, only rows that fulfil it are returned. Buckets without any
    then count as one total each and their rows are never brought together.
    """
    keys = list(keys)
    if isinstance(bucket, str):
        d = df if bucket == BUCKET else df.withColumnRenamed(bucket, BUCKET)
    else:
        d = df.withColumn(BUCKET, bucket)
    part_exprs = []
    for name, (kind, col) in aggs.items():
        if kind == "count":
            part_exprs.append(F.count(F.lit(1)).alias(f"_p_{name}"))
        elif kind == "sum":
            part_exprs.append(F.sum(col).alias(f"_p_{name}"))
        elif kind == "max":
            part_exprs.append(F.max(col).alias(f"_p_{name}"))
        else:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    if wanted is not None:
        part_exprs.append(F.max(wanted).alias("_wanted"))
    partial = d.groupBy(*keys, BUCKET).agg(*part_exprs)

    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = []
    for name, (kind, _col) in aggs.items():
        p = F.col(f"_p_{name}")
        if kind == "max":
            prefix_cols.append(F.max(p).over(earlier).alias(f"_c_{name}"))
        else:
            prefix_cols.append(F.coalesce(F.sum(p).over(earlier), F.lit(0)).alias(f"_c_{name}"))
    if wanted is None:
        prefix = partial.select(*keys, BUCKET, *prefix_cols)
    else:
        prefix = partial.select(*keys, BUCKET, *prefix_cols, "_wanted").where("_wanted").drop("_wanted")
    if carried is not None:
        prefix = prefix.join(carried.select(*keys, *aggs), keys, "left")
        start = {n: F.col(f"_c_{n}") for n in aggs}
        merged = {f"_c_{n}": F.greatest(start[n], n) if k == "max" else start[n] + F.coalesce(n, F.lit(0)) for n, (k, _) in aggs.items()}
        prefix = prefix.withColumns(merged).drop(*aggs)

    joined = d.join(prefix, keys + [BUCKET], "inner")
    upto = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined
    for name, (kind, col) in aggs.items():
        carry = F.col(f"_c_{name}")
        if kind == "count":
            value = F.count(F.lit(1)).over(upto) + carry
        elif kind == "sum":
            value = F.sum(col).over(upto) + carry
        else:
            value = F.greatest(F.max(col).over(upto), carry)
        out = out.withColumn(name, value)
    if wanted is not None:
        out = out.where(wanted)
    return out.drop(BUCKET, *[f"_c_{n}" for n in aggs])


def totals_at(
    df: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    at: str,
    aggs: Mapping[str, tuple[str, str]],
    bucketed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Totals of each key as they stood at given points (an as-of join to a
    running aggregate).

    ``points`` holds the keys and ``at``; the result has each distinct point
    once, with the ``aggs`` (``("sum", column)`` or ``("max", column)``) over
    the key's rows whose ``at`` isn't after it. ``bucketed`` adds the bucket
    column, which must follow ``at``. Only buckets that hold points are looked
    into; the others take part as one total each.
    """
    columns = list(dict.fromkeys(c for _, c in aggs.values()))
    asked = points.select(*keys, at).distinct().select("*", *[F.lit(None).alias(c) for c in columns if c != at], F.lit(True).alias("_point"))
    values = df.select(*keys, at, *[c for c in columns if c != at], F.lit(False).alias("_point"))
    if at in columns:  # a point's own position isn't a value
        asked, values = asked.withColumn("_value", F.lit(None)), values.withColumn("_value", F.col(at))
    both = bucketed(values.unionByName(asked))
    named = {n: (kind, F.col("_value" if c == at else c)) for n, (kind, c) in aggs.items()}
    return running_totals(both, keys, [at, "_point"], BUCKET, named, wanted=F.col("_point")).select(*keys, at, *aggs)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the key's ``value`` on the row before this one in ``order``
    (null for the key's first row), computed bucket by bucket as above.

    ``carried`` (the keys and ``value``) tells the last value of keys that had
    rows before those of ``df``."""
    keys = list(keys)
    d = df.withColumn(BUCKET, bucket)
    order_struct = F.struct(*[F.col(c) for c in order])
    last = d.groupBy(*keys, BUCKET).agg(F.max_by(F.col(value), order_struct).alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    first = F.row_number().over(by_bucket) == 1
    carry = last.select(*keys, BUCKET, F.lag("_last").over(by_bucket).alias("_carry"), first.alias("_first"))
    if carried is not None:
        before = carried.select(*keys, F.col(value).alias("_before"))
        carry = carry.join(before, keys, "left").withColumn("_carry", F.when(F.col("_first"), F.col("_before")).otherwise(F.col("_carry")))
    carry = carry.select(*keys, BUCKET, "_carry")
    joined = d.join(carry, keys + [BUCKET], "inner")
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return joined.withColumn(
        out,
        F.when(F.row_number().over(in_bucket) == 1, F.col("_carry")).otherwise(F.lag(value).over(in_bucket)),
    ).drop(BUCKET, "_carry")


def time_bucket(ts: Column, seconds: int) -> Column:
    """Bucket of a timestamp: whole ``seconds``-wide intervals since 1970."""
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("bigint")


def offset_bucket(partition: Column, offset: Column, width: int) -> Column:
    """Bucket of a log position: ranges of ``width`` offsets in each partition.

    Offsets are unique within a partition, so a bucket never holds more than
    ``width`` records, whatever the data volume.
    """
    return F.struct(partition.alias("p"), F.floor(offset / width).cast("bigint").alias("o"))


# Most rows one time slice of one key may hold before it is split further.
MAX_SLICE_ROWS = 1_000_000


def with_time_buckets(
    df: DataFrame, keys: Sequence[str], ts: str, seconds: int, max_rows: int = MAX_SLICE_ROWS, name: str = BUCKET
) -> DataFrame:
    """Add a bucket column of time slices that never hold more than about
    ``max_rows`` rows of one key.

    Rows are counted per (key, slice) first, a partial aggregate. Slices over
    the limit are cut into equal sub-intervals of their own time range, enough
    for ``max_rows`` rows each on average. Only those hot slices are looked up
    by each row, and there can be at most ``rows / max_rows`` of them, so the
    lookup is broadcast with a proven size bound. Rows that share one exact
    timestamp stay together.
    """
    micros = F.unix_micros(F.col(ts))
    width = seconds * 1_000_000
    sliced = df.withColumn("_slice", F.floor(micros / width).cast("bigint"))
    hot = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_lo"), F.max(micros).alias("_hi"))
        .where(F.col("_n") > max_rows)
        .select(*keys, "_slice", F.ceil(F.col("_n") / max_rows).alias("_parts"), "_lo", "_hi")
    )
    joined = sliced.join(F.broadcast(hot), [*keys, "_slice"], "left")
    sub = F.floor((micros - F.col("_lo")) * F.col("_parts") / (F.col("_hi") - F.col("_lo") + 1)).cast("bigint")
    bucket = F.struct(F.col("_slice").alias("slice"), F.coalesce(sub, F.lit(0).cast("bigint")).alias("part"))
    return joined.withColumn(name, bucket).drop("_slice", "_parts", "_lo", "_hi")
