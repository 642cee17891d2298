"""Schema registry table: ``schema_id``, ``subject``, ``version``, ``schema_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_text(registry: DataFrame, schema_id: int) -> str:
    """The schema registered under ``schema_id`` (a single small lookup)."""
    row = registry.where(F.col("schema_id") == schema_id).select("schema_text").first()
    if row is None:
        raise KeyError(f"schema id {schema_id} is not registered")
    return row["schema_text"]


def schema_texts(registry: DataFrame, schema_ids) -> dict[int, str]:
    """Several registered schemas by id (the registry is a metadata table)."""
    rows = registry.where(F.col("schema_id").isin(list(schema_ids))).select("schema_id", "schema_text").collect()
    return {r["schema_id"]: r["schema_text"] for r in rows}
