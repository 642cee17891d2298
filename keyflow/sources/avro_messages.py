"""Framed Avro messages on a log: byte 0, a 4-byte big-endian schema id,
then the Avro binary body written with that registered schema.

Frames, reasons for errors and the defaults of a reader's schema are DataFrame
expressions. Only bodies go to Python, as whole Arrow columns
(:mod:`keyflow.sources.avro_columns`). No shuffle is involved.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, StructField, StructType

from keyflow.functions.binary import bytes_to_int, int_to_bytes
from keyflow.sources import avro_columns
from keyflow.sources.avro_columns import decode_bodies, encode_bodies, record_fields

# The converter runs in Python workers; ship it by value so executors need only
# numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(avro_columns)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"\x00"


def _by_schema(ids: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The rows of each schema id."""
    ids = ids.to_numpy(zero_copy_only=False)
    for sid in np.unique(ids):
        yield int(sid), pa.array(np.flatnonzero(ids == sid))


def _in_order(parts: list[pa.Table], rows: list[pa.Array]) -> pa.Table:
    """Rows that were converted schema by schema, back in their old order."""
    order = np.argsort(np.concatenate([r.to_numpy() for r in rows]), kind="stable")
    return pa.concat_tables(parts).take(pa.array(order))


def decode_messages(
    df: DataFrame,
    writer_schemas: Mapping[int, str],
    fields: StructType,
    keep: Sequence[str] = ("partition", "offset"),
    reader_schema: str | None = None,
    value: str = "value",
) -> DataFrame:
    """Decode framed messages into ``keep``, schema_id, the ``fields`` and an
    ``error`` column (null when decoded).

    Without ``reader_schema`` each message keeps its writer's fields, and
    fields its writer lacks are null; with one, they take the reader's defaults.
    """
    written = {sid: record_fields(text) for sid, text in writer_schemas.items()}
    v, known = F.col("_value"), F.coalesce(F.col("schema_id").isin(list(written)), F.lit(False))
    framed = df.select(*keep, F.col(value).alias("_value"), bytes_to_int(F.substring(value, 2, 4)).alias("schema_id"))
    reason = (
        F.when(v.isNull(), "null_value")
        .when(F.substring(v, 1, 1) != F.lit(MAGIC), "bad_magic_byte")
        .when(~known, "unknown_schema_id")
    )
    body = F.when(reason.isNull(), F.expr("substring(_value, 6)"))
    parts = framed.select(*keep, "schema_id", reason.alias("error"), body.alias("_body"))
    wanted = [f for f in fields.fields if any(f.name == w.name for w_fields in written.values() for w in w_fields)]
    out_schema = StructType([*parts.schema.fields[:-1], *wanted, StructField("_decoded", BooleanType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            if not batch.num_rows:
                continue
            tables, rows = [], []
            for sid, mine in _by_schema(batch.column("schema_id").fill_null(-1)):
                part = batch.take(mine)
                bodies = part.column("_body")
                columns, good = decode_bodies(bodies.fill_null(b""), written.get(sid, []))
                good &= bodies.is_valid().to_numpy(zero_copy_only=False)
                kept = {n: part.column(n) for n in part.schema.names[:-1]}
                nothing = lambda f: pa.nulls(len(part), arrow_schema.field(f.name).type)
                found = {f.name: columns.get(f.name, nothing(f)).cast(arrow_schema.field(f.name).type) for f in wanted}
                tables.append(pa.table({**kept, **found, "_decoded": pa.array(good)}, schema=arrow_schema))
                rows.append(mine)
            yield from _in_order(tables, rows).to_batches()

    decoded = parts.mapInArrow(convert, out_schema)
    error = F.coalesce("error", F.when(~F.col("_decoded"), "bad_body"))
    reader = {f.name: f for f in record_fields(reader_schema)} if reader_schema else {}
    columns = []
    for field in fields.fields:
        column = F.col(field.name) if field in wanted else F.lit(None).cast(field.dataType)
        lacking = [sid for sid, w_fields in written.items() if all(w.name != field.name for w in w_fields)]
        if field.name in reader and lacking:
            if not reader[field.name].has_default:
                raise ValueError(f"messages of schemas {lacking} lack {field.name}, which has no default")
            default = F.lit(reader[field.name].default).cast(field.dataType)
            column = F.when(error.isNull() & F.col("schema_id").isin(lacking), default).otherwise(column)
        columns.append(column.alias(field.name))
    return decoded.select(*keep, "schema_id", *columns, error.alias("error"))


def encode_messages(
    df: DataFrame,
    schemas: Mapping[int, str],
    schema_id: str = "schema_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Frame each row as a message under the schema its ``schema_id`` names;
    the row's columns are the record's fields (matched by name)."""
    written = {sid: record_fields(text) for sid, text in schemas.items()}
    out_schema = StructType([df.schema[k] for k in keep] + [df.schema[schema_id], StructField("_body", BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            if not batch.num_rows:
                continue
            tables, rows = [], []
            for sid, mine in _by_schema(batch.column(schema_id)):
                part = batch.take(mine)
                body = encode_bodies({f.name: part.column(f.name) for f in written[sid]}, written[sid], len(part))
                tables.append(pa.table([*[part.column(c) for c in arrow_schema.names[:-1]], body], schema=arrow_schema))
                rows.append(mine)
            yield from _in_order(tables, rows).to_batches()

    return df.mapInArrow(convert, out_schema).select(*keep, F.concat(F.lit(MAGIC), int_to_bytes(F.col(schema_id)), "_body").alias("value"))
