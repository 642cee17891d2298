"""Framed Avro messages of the sf0.01 customer topic, decoded two ways.

Bodies of each schema id are packed into an Avro object container file
(magic, header with the writer schema, one block, sync marker), which Spark's
own Avro reader decodes; the result must equal the message decoder's.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyflow.plans import customer_messages
from avro_plain import AvroDecodeError, decode_body, encode_body, parse_schema
from keyflow.sources.avro_files import read_avro
from keyflow.session import read_table

SYNC = bytes(range(16))


def _long(n):
    out = bytearray()
    z = (n << 1) ^ (n >> 63)
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def _bytes(b):
    return _long(len(b)) + b


def container(schema_text, bodies):
    meta = {b"avro.schema": schema_text.encode(), b"avro.codec": b"null"}
    header = b"Obj\x01" + _long(len(meta)) + b"".join(_bytes(k) + _bytes(v) for k, v in meta.items()) + _long(0)
    data = b"".join(bodies)
    return header + SYNC + _long(len(bodies)) + _long(len(data)) + data + SYNC


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoder_matches_spark_avro_reader(spark, data_root, scale, tmp_dir):
    sf001 = os.path.join(data_root, scale)
    registry = {r["schema_id"]: r["schema_text"] for r in
                pq.read_table(os.path.join(sf001, "schema_versions.parquet")).to_pylist()}
    msgs = pq.read_table(os.path.join(sf001, "customer_msgs.parquet"), columns=["partition", "offset", "value"]).to_pylist()
    by_id = {1: [], 2: []}
    for m in msgs:
        v = m["value"]
        if v is None or len(v) < 5 or v[0] != 0:
            continue
        sid = int.from_bytes(v[1:5], "big")
        if sid not in by_id:
            continue
        try:
            decode_body(parse_schema(registry[sid]), v[5:])
        except AvroDecodeError:
            continue
        by_id[sid].append((m["partition"], m["offset"], v[5:]))

    decoded = customer_messages.decode_customer_log(read_table(spark, sf001, "customer_msgs"),
                                                    read_table(spark, sf001, "schema_versions"))
    ours = {(r.partition, r.offset): r for r in decoded.where(F.col("error").isNull()).collect()}
    assert len(ours) == len(by_id[1]) + len(by_id[2])
    for sid, items in by_id.items():
        path = os.path.join(tmp_dir, f"v{sid}.avro")
        with open(path, "wb") as fh:
            fh.write(container(registry[sid], [b for _, _, b in items]))
        theirs = read_avro(spark, path).collect()
        assert len(theirs) == len(items)
        for (p, o, _), row in zip(items, theirs):
            mine = ours[(p, o)]
            for field, value in row.asDict().items():
                assert getattr(mine, field) == value, (sid, p, o, field)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_produced_messages_decode_to_conformed_forms(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    from keyflow.plans.customers import ALL_FIELDS, valid_customers

    forms = read_table(spark, sf001, "customer_forms")
    registry = read_table(spark, sf001, "schema_versions")
    msgs = customer_messages.form_messages(forms, registry).withColumn("partition", F.lit(0)).withColumnRenamed(
        "form_id", "offset")
    back = customer_messages.decode_customer_log(msgs, registry).where(F.col("error").isNull())
    got = {r.offset: tuple(r[f] for f in ALL_FIELDS) for r in back.collect()}
    want = {r.form_id: tuple(r[f] for f in ALL_FIELDS) for r in valid_customers(forms).collect()}
    assert got == want


def test_encoder_bytes_are_read_by_spark(spark, tmp_dir):
    schema = ('{"type":"record","name":"Customer","fields":[{"name":"first_name","type":"string"},'
              '{"name":"phone_number","type":["null","string"],"default":null},{"name":"age","type":"int"}]}')
    recs = [{"first_name": "Ñu", "phone_number": None, "age": -3}, {"first_name": "", "phone_number": "1", "age": 2**31 - 1}]
    path = os.path.join(tmp_dir, "enc.avro")
    with open(path, "wb") as fh:
        fh.write(container(schema, [encode_body(parse_schema(schema), r) for r in recs]))
    assert [r.asDict() for r in read_avro(spark, path).collect()] == recs
