"""Dump files, JSON envelopes and appended offsets on the sf0.01 tables,
against plain-Python versions."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keyflow.plans import bank, envelopes
from keyflow.session import read_table
from keyflow.sources.dumps import element_lines, rejected_files

_WS = " \t\r\n"


def split_arrays(content):
    """Elements of back-to-back JSON arrays, or None if the file isn't one."""
    dec, pos, out = json.JSONDecoder(), 0, []
    while True:
        while pos < len(content) and content[pos] in _WS:
            pos += 1
        if pos == len(content):
            return out
        try:
            value, pos = dec.raw_decode(content, pos)
        except json.JSONDecodeError:
            return None
        if not isinstance(value, list):
            return None
        out.extend(value)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dump_lines_match_python_split(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    files = pq.read_table(os.path.join(sf001, "txn_dumps.parquet"), columns=["file_id", "content"]).to_pylist()
    expected, rejected = {}, set()
    for f in files:
        elements = split_arrays(f["content"])
        if elements is None:
            rejected.add(f["file_id"])
        else:
            for i, e in enumerate(elements):
                expected[(f["file_id"], i)] = e
    dumps = read_table(spark, sf001, "txn_dumps")
    got = {(r.file_id, r.position): json.loads(r.line) for r in element_lines(dumps).collect()}
    assert got == expected
    assert {r.file_id for r in rejected_files(dumps).collect()} == rejected
    union = bank.transaction_texts(spark, sf001)
    sources = Counter(r.source for r in union.collect())
    assert sources["dump"] == len(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_envelopes_match_python(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    reqs = pq.read_table(os.path.join(sf001, "envelope_requests.parquet")).to_pylist()
    expected = {}
    for q in reqs:
        if q["embedded_format"] != "json":
            continue
        try:
            body = json.loads(q["body"])
        except json.JSONDecodeError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("records"), list):
            continue
        for i, rec in enumerate(body["records"]):
            if isinstance(rec, dict) and "value" in rec:
                p = rec.get("partition")
                p = p if isinstance(p, int) and not isinstance(p, bool) else None
                expected[(q["request_id"], i)] = (rec.get("key", "<absent>"), rec["value"], p)
    got = {}
    for r in envelopes.ingest_json(spark, sf001).collect():
        key = "<absent>" if r.key_json is None else json.loads(r.key_json)
        got[(r.request_id, r.position)] = (key, json.loads(r.value_json), r.partition)
    assert got == expected


def test_exported_records_are_numbered_and_rendered(spark, tmp_dir):
    import json
    from datetime import datetime, timezone

    from keyflow.plans import envelopes

    at = datetime(2025, 3, 1, tzinfo=timezone.utc)
    schema = json.dumps({"type": "record", "name": "r", "fields": []})
    rider = {"nombre": "A", "apellido": "B", "edad": {"int": 5}}
    bodies = [
        ("binary", {"records": [{"key": "YQ==", "value": "Yg==", "partition": 1}, {"value": "Yg==", "partition": 9}]}),
        ("json", {"records": [{"key": [1], "value": {"a": None}, "partition": 1}, {"value": 2, "partition": 5000000000}, {"value": 3, "partition": None}]}),
        ("avro", {"value_schema": schema, "records": [{"value": rider, "partition": 3}, {"value": rider, "partition": -1}]}),
    ]
    rows = [(i, at, f, f, json.dumps(b)) for i, (f, b) in enumerate(bodies)]
    spark.createDataFrame(rows, "request_id long, received_at timestamp, topic string, embedded_format string, body string").write.parquet(f"{tmp_dir}/envelope_requests.parquet")
    spark.createDataFrame([(9, "s", 1, schema, at)], "schema_id int, subject string, version int, schema_text string, registered_at timestamp").write.parquet(f"{tmp_dir}/schema_versions.parquet")
    rows = envelopes.exported_records(spark, tmp_dir).orderBy("request_id", "position").collect()
    assert [(r["request_id"], r["position"]) for r in rows] == [(0, 0), (1, 0), (1, 2), (2, 0)]
    fetched = [json.loads(r["fetched_json"]) for r in rows]
    assert fetched[0] == {"topic": "binary", "key": "YQ==", "value": "Yg==", "partition": 1, "offset": 0}
    assert fetched[1] == {"topic": "json", "key": [1], "value": {"a": None}, "partition": 1, "offset": 0}
    assert fetched[2]["value"] == 3 and fetched[3]["value"] == rider and fetched[3]["partition"] == 3
