"""Finding rows that are equal in long columns without shuffling all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.joins import broadcast_if_small
from keyflow.session import materialize

_DIGEST = "_digest"


def split_repeats(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose values in ``columns`` stand nowhere else,
    and the rest, which holds every repeated row.

    Rows are told apart by a 64-bit digest, so only digests are shuffled. Two
    different values may share one: the second part has to be compared in full.
    """
    marked = df.withColumn(_DIGEST, F.xxhash64(*columns))
    again = materialize(marked.groupBy(_DIGEST).count().where("count > 1").select(_DIGEST), "repeated-digests")
    again = broadcast_if_small(again)
    return tuple(marked.join(again, _DIGEST, how).drop(_DIGEST) for how in ("left_anti", "left_semi"))


def distinct_with_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Every distinct row of ``df`` with how often it occurs; nulls are equal."""
    single, repeated = split_repeats(df, df.columns)
    counted = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
    return single.withColumn(name, F.lit(1).cast("bigint")).unionByName(counted)
