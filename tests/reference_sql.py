"""Run reference SQL in DuckDB over the Parquet tables and compare results."""

import datetime
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def compare(spark_df, data_dir, sql):
    cols, rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    expected = Counter(tuple(norm(x) for x in r) for r in rows)
    got = Counter(tuple(norm(x) for x in r) for r in spark_df.collect())
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
