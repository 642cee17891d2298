"""Record operators on keyed rows: replace values, fan out, re-key, filter.

They are thin, named forms of DataFrame expressions so pipelines read like
the chains they implement; each stays a narrow transformation (no shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def map_values(df: DataFrame, value: Column, name: str = "value") -> DataFrame:
    """Replace the value column with ``value``; the key and position stay."""
    return df.withColumn(name, value)


def flat_map_values(df: DataFrame, values: Column, name: str = "value", position: str = "position") -> DataFrame:
    """One row per element of the array ``values``, in order, with its 0-based
    ``position`` (so the element order joins the record's order columns)."""
    others = [c for c in df.columns if c != name]
    out = df.select(*others, F.posexplode(values).alias(position, name))
    return out.withColumn(position, F.col(position).cast("int"))


def select_key(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Re-key each record by an expression over the record."""
    return df.withColumn(name, key)


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Keep records whose ``column`` contains ``text``."""
    return df.where(F.col(column).contains(text))


def filter_in(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Keep records whose ``column`` is one of ``allowed``."""
    return df.where(F.col(column).isin(list(allowed)))

