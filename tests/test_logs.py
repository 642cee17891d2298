import base64
import json
from datetime import datetime, timedelta, timezone

from helpers import log_df
from keyflow.sources.envelopes import avro_rider_records, binary_records, json_records
from keyflow.sources.logs import committed_positions, fetch_bounded, resume_report

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def test_positions_resume_and_fetch(spark):
    log = log_df(spark, ["a" * 10] * 6, topic="t")
    commits = spark.createDataFrame(
        [("g", "t", 0, 2, T0), ("g", "t", 0, 4, T0 - timedelta(days=1)), ("g", "t", 0, 2, T0), ("h", "t", 0, 99, T0)],
        "group_id string, topic string, partition int, offset long, committed_at timestamp",
    )
    pos = committed_positions(commits)
    report = {r.group_id: (r.committed, r.next_offset, r.remaining) for r in resume_report(pos, log).collect()}
    assert report == {"g": (2, 3, 3), "h": (99, None, 0)}
    fetched = fetch_bounded(log, pos.where("group_id = 'g'"), 25).orderBy("offset").collect()
    assert [(r.offset, r.bytes) for r in fetched] == [(3, 10), (4, 20)]
    first_only = fetch_bounded(log, pos.where("group_id = 'g'"), 5).collect()
    assert [(r.offset, r.bytes) for r in first_only] == [(3, 10)]


def requests(spark, fmt, bodies):
    return spark.createDataFrame(
        [(i, T0, f"rest-{fmt}", fmt, b) for i, b in enumerate(bodies)],
        "request_id long, received_at timestamp, topic string, embedded_format string, body string",
    )


def packed(data):
    return base64.b64encode(data).decode("ascii")


def test_binary_envelopes(spark):
    # byte strings of every padding, then records that must be refused, made up for the test
    good = [{"key": packed(b"k"), "value": packed(bytes(range(n)))} for n in (1, 2, 3)]
    bad = [{"value": packed(b"ab").rstrip("=")}, {"value": packed(b"abc") + "\n"}, {"key": "?", "value": packed(b"v")}, {"key": packed(b"k")}]
    body = json.dumps({"records": good + bad})
    recs = binary_records(requests(spark, "binary", [body, body[:-3]])).orderBy("position").collect()
    assert [(bytes(r.key), bytes(r.value), r.error) for r in recs[:3]] == [(b"k", bytes(range(n)), None) for n in (1, 2, 3)]
    assert [r.error for r in recs[3:]] == ["invalid_value", "invalid_value", "invalid_key", "missing_value"]
    assert {r.request_id for r in recs} == {0}


def test_only_absent_partitions_are_free(spark):
    named = [{}, {"partition": None}, {"partition": 2}, {"partition": 5_000_000_000}, {"partition": 9.0}, {"partition": "1"}]
    body = json.dumps({"records": [{"value": packed(b"v")} | n for n in named]})
    recs = binary_records(requests(spark, "binary", [body])).orderBy("position").collect()
    assert [(r.names_partition, r.partition) for r in recs] == [(False, None), (False, None), (True, 2), (True, None), (True, None), (True, None)]


def test_json_and_avro_envelopes(spark):
    values = [{"deep": [1, {"er": None}]}, [], "text", 0.5, None]
    body = json.dumps({"records": [{"key": i, "value": v, "partition": i} for i, v in enumerate(values)] + [{"key": "alone"}]})
    rows = json_records(requests(spark, "json", [body])).orderBy("position").collect()
    assert [json.loads(r.value_json) for r in rows[:5]] == values and [json.loads(r.key_json) for r in rows[:5]] == [0, 1, 2, 3, 4]
    assert [r.partition for r in rows[:5]] == [0, 1, 2, 3, 4] and rows[5].error == "missing_value"
    # numbered riders, made up for the test
    riders = [{"nombre": "n0", "apellido": "a0", "edad": {"int": 20}}, {"nombre": "n1", "apellido": "a1", "edad": None},
              {"nombre": "n2", "apellido": "a2", "edad": 22}, {"nombre": "n3", "edad": None}]
    avro_body = json.dumps({"value_schema_id": 4, "records": [{"value": r} for r in riders]})
    registry = spark.createDataFrame([(4, json.dumps({"type": "record", "name": "rider", "fields": []}))], "schema_id int, schema_text string")
    got = avro_rider_records(requests(spark, "avro", [avro_body]), registry).orderBy("position").collect()
    assert [(r.nombre, r.edad) for r in got[:2]] == [("n0", 20), ("n1", None)]
    assert [r.error for r in got] == [None, None, "invalid_edad", "invalid_apellido"]


def test_fetch_across_offset_ranges(spark, monkeypatch):
    from keyflow.sources import logs as log_module

    monkeypatch.setattr(log_module, "OFFSET_BUCKET_WIDTH", 3)
    monkeypatch.setattr(log_module, "FETCH_STEP", 2)
    sizes = [4, 7, 1, 9, 3, 3, 8, 2, 5, 6, 1, 1]
    log = log_df(spark, ["x" * n for n in sizes], topic="t")
    empty = spark.createDataFrame([], "group_id string, topic string, partition int, committed long")
    for budget in (0, 5, 11, 20, 33, 1000):
        got = [(r.offset, r.bytes) for r in fetch_bounded(log, empty, budget).orderBy("offset").collect()]
        running, want = 0, []
        for off, n in enumerate(sizes):
            running += n
            if running <= budget or off == 0:
                want.append((off, running))
        assert got == want, budget


def test_fetch_reads_forward_only(spark, monkeypatch):
    """Gaps in the offsets are passed; the rest of a long partition isn't read."""
    from keyflow.sources import logs as log_module

    monkeypatch.setattr(log_module, "FETCH_STEP", 4)
    log = log_df(spark, ["x" * 10] * 300, topic="t").where("offset < 3 or offset > 200").union(log_df(spark, ["y"], topic="t", partition=1))
    positions = spark.createDataFrame([("t", 0, 1), ("t", 7, 5)], "topic string, partition int, committed long")
    ranges = log_module._ranges_worth(log, positions, 45, 4)
    assert ranges.keys() == {("t", 0), ("t", 1)} and ranges["t", 0][0] == 1 and 205 <= ranges["t", 0][1] < 299
    got = fetch_bounded(log, positions, 45).orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset, r.bytes) for r in got] == [(0, 2, 10), (0, 201, 20), (0, 202, 30), (0, 203, 40), (1, 0, 1)]
