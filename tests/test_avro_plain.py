import json
import os

import pyarrow.parquet as pq
import pytest

from avro_plain import AvroDecodeError, decode_body, encode_body, parse_schema, resolve_record


@pytest.fixture(scope="module")
def versions(data_root):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "schema_versions.parquet")).to_pylist()
    return {r["schema_id"]: parse_schema(r["schema_text"]) for r in rows if r["schema_id"] in (1, 2)}


def filled(n, **more):
    return {"first_name": "é" * n, "last_name": "", "age": -n, "height": n / 2, "weight": float(n)} | more


def record(**fields):
    return parse_schema(json.dumps({"type": "record", "name": "r", "fields": [{"name": k, "type": t} for k, t in fields.items()]}))


@pytest.mark.parametrize(
    "kind, value, expected",
    [
        ("int", 0, "00"), ("int", -1, "01"), ("int", 64, "8001"), ("long", -65, "8101"),
        ("string", "ab", "046162"), ("boolean", True, "01"), ("float", 1.0, "0000803f"),
        (["null", "string"], None, "00"), (["null", "string"], "a", "020261"),
    ],
)
def test_bytes_of_each_type(kind, value, expected):
    schema = record(field=kind)
    body = encode_body(schema, {"field": value})
    assert body.hex() == expected and decode_body(schema, body) == {"field": value}


def test_resolution_both_ways(versions):
    old = decode_body(versions[1], encode_body(versions[1], filled(3, automated_email=False)))
    assert resolve_record(versions[1], versions[2], old) == filled(3, phone_number=None, email="missing@example.com")
    new = decode_body(versions[2], encode_body(versions[2], filled(5, phone_number="55", email="five@test")))
    assert resolve_record(versions[2], versions[1], new) == filled(5, automated_email=True)


def test_truncated_and_trailing_bodies_fail(versions):
    body = encode_body(versions[1], filled(2, automated_email=True))
    for bad in (body[:-1], body[:3], body + b"\x00"):
        with pytest.raises(AvroDecodeError):
            decode_body(versions[1], bad)


def test_nested_arrays_and_negative_longs():
    item = {"type": "record", "name": "c", "fields": [{"name": "a", "type": "long"}]}
    schema = record(xs={"type": "array", "items": item}, tag=["null", "string"])
    rec = {"xs": [{"a": -1}, {"a": 2**40}], "tag": None}
    assert decode_body(schema, encode_body(schema, rec)) == rec
