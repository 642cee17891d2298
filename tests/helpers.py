"""Small builders for test inputs."""

from datetime import datetime, timedelta, timezone

from keyflow.sources.logs import LOG_SCHEMA

BASE_TS = datetime(2025, 3, 1, tzinfo=timezone.utc)


def log_df(spark, values, topic="t", partition=0, key=None, start_offset=0, step_seconds=1):
    """A one-partition log whose values arrive one second apart."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        k = key.encode("utf-8") if isinstance(key, str) else key
        rows.append((k, raw, topic, partition, start_offset + i, BASE_TS + timedelta(seconds=i * step_seconds)))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def rows_of(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]
