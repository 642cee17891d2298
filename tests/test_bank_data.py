"""Bank balances over the sf0.01 tables against a plain-Python fold."""

import json
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from keyflow.plans import bank

_INSTANT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?Z$")


def _text(v):
    if v is None:
        return "null"
    if isinstance(v, (list, dict)):
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _amount(v):
    if isinstance(v, bool):
        return 1 if v else 0
    if isinstance(v, (int, float)):
        return int(v)
    if isinstance(v, str):
        try:
            from decimal import Decimal

            return int(Decimal(v.strip()))
        except Exception:
            return 0
    return 0


def _instant(d, t):
    if not isinstance(d, str) or not isinstance(t, str):
        return None
    m = _INSTANT.match(f"{d}T{t.rjust(8, '0')}Z")
    if not m:
        return None
    try:
        base = datetime(*map(int, m.groups()[:6]), tzinfo=timezone.utc)
    except ValueError:
        return None
    millis = int((m.group(7) or ".0")[1:].ljust(3, "0")[:3])
    return int(base.timestamp()) * 1000 + millis


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_balances_match_python_fold(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    table = pq.read_table(os.path.join(sf001, "txn_log.parquet"), columns=["value"]).column("value").to_pylist()
    acc = {}
    for raw in table:
        if raw is None:
            continue
        try:
            obj = json.loads(raw.decode("utf-8"))
        except Exception:
            continue
        if not isinstance(obj, dict) or not all(k in obj for k in ("name", "amount", "date", "time")):
            continue
        ms = _instant(obj["date"], obj["time"])
        if ms is None:
            continue
        name = _text(obj["name"])
        c, b, t = acc.get(name, (0, 0, 0))
        acc[name] = (c + 1, b + _amount(obj["amount"]), max(t, ms))
    got = {r.name: (r["count"], r.balance, r.time) for r in bank.aggregate_by_name(spark, sf001).collect()}
    want = {n: (c, b, datetime.fromtimestamp(t / 1000, tz=timezone.utc).replace(tzinfo=None)) for n, (c, b, t) in acc.items()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_matches_python_fold(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    from test_dumps_envelopes_data import split_arrays

    acc = {}

    def add(obj):
        if not isinstance(obj, dict) or not all(k in obj for k in ("name", "amount", "date", "time")):
            return
        ms = _instant(obj["date"], obj["time"])
        if ms is None:
            return
        name = _text(obj["name"])
        c, b, t = acc.get(name, (0, 0, 0))
        acc[name] = (c + 1, b + _amount(obj["amount"]), max(t, ms))

    for raw in pq.read_table(os.path.join(sf001, "txn_log.parquet"), columns=["value"]).column("value").to_pylist():
        try:
            add(json.loads(raw.decode("utf-8")))
        except Exception:
            pass
    for f in pq.read_table(os.path.join(sf001, "txn_dumps.parquet"), columns=["content"]).column("content").to_pylist():
        for e in split_arrays(f) or []:
            add(e)

    def text(ms):
        d = datetime.fromtimestamp(ms / 1000, tz=timezone.utc)
        frac = f".{ms % 1000:03d}" if ms % 1000 else ""
        return d.strftime("%Y-%m-%dT%H:%M:%S") + frac + "Z"

    got = {r.name: (r["count"], r.balance, r.time) for r in bank.backfill_balances(spark, sf001).collect()}
    assert got == {n: (c, b, text(t)) for n, (c, b, t) in acc.items()}
