"""Joins against small lookup tables (positions, schema registries) and of few
rows of a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table sent whole to every task.
MAX_BROADCAST_ROWS = 200_000

# Size of the bit table that finds likely matches: 16 bits a key, up to a million words of 64 bits.
BITS_PER_KEY = 16
MAX_BITS = 1 << 26


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count shows at most ``max_rows``
    rows; a larger table is left to the planner's shuffle join, whose skewed
    partitions adaptive execution splits."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def split_by_match(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose ``key`` isn't among the ``wanted_key`` of
    ``wanted``, and the rest, which holds every row that has a match.

    For large rows of which few have a match: only the second part has to be
    shuffled to be joined. Every task gets a bit table of the hashed keys. About
    one row in 16 without a match is in the second part too, more when there are
    over four million keys, so the join still decides. ``df`` and ``wanted`` are
    read more than once.
    """
    bits = min(MAX_BITS, 1 << (BITS_PER_KEY * wanted.count() + 63).bit_length())
    place = lambda name: F.xxhash64(name).bitwiseAND(F.lit(bits - 1)).alias("_place")
    words = wanted.select(place(wanted_key)).groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_bits"))
    placed = df.select("*", place(key))
    looked_up = placed.join(F.broadcast(words), F.shiftright("_place", 6) == F.col("_word"), "left")
    likely = F.expr("coalesce(getbit(_bits, cast(_place & 63 as int)), 0) = 1")
    return tuple(looked_up.filter(part).drop("_place", "_word", "_bits") for part in (~likely, likely))
