"""REST produce requests: ``{"records": [{"key"?, "value", "partition"?}, ...]}``.

Binary requests carry base64 keys and values; JSON requests carry any JSON
values; Avro requests carry Avro-JSON values (unions tagged, as in
``{"int": 54}``) with a ``value_schema`` text or a ``value_schema_id``.
A body that isn't an object with a ``records`` array is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.binary import base64_strict_decode
from keyflow.functions.json import json_kind, json_string, member, parse_json_object
from keyflow.operators.joins import broadcast_if_small

REQUEST_KEEP = ("request_id", "received_at", "topic", "embedded_format")


def request_records(requests: DataFrame, fmt: str | None = None) -> DataFrame:
    """One row per record of accepted requests: request columns, position,
    the record (variant) and its key, value and partition members (variants)."""
    df = requests if fmt is None else requests.where(F.col("embedded_format") == fmt)
    body = parse_json_object(F.col("body"))
    recs = member(body, "records")
    arr = F.when(json_kind(recs).startswith("ARRAY"), F.try_variant_get(recs, "$", "array<variant>"))
    staged = df.select(*REQUEST_KEEP, body.alias("_body"), arr.alias("_records")).where(F.col("_records").isNotNull())
    rec = F.col("record")
    return staged.select(
        *REQUEST_KEEP, "_body", F.posexplode("_records").alias("position", "record")
    ).select(
        *REQUEST_KEEP,
        "_body",
        F.col("position").cast("int").alias("position"),
        "record",
        F.when(json_kind(rec).startswith("OBJECT"), member(rec, "key")).alias("_key"),
        F.when(json_kind(rec).startswith("OBJECT"), member(rec, "value")).alias("_value"),
        F.when(json_kind(rec).startswith("OBJECT"), member(rec, "partition")).alias("_partition"),
    )


def rejected_requests(requests: DataFrame, fmt: str | None = None) -> DataFrame:
    df = requests if fmt is None else requests.where(F.col("embedded_format") == fmt)
    recs = member(parse_json_object(F.col("body")), "records")
    ok = F.coalesce(json_kind(recs).startswith("ARRAY"), F.lit(False))
    return df.where(~ok).select("request_id", F.lit("not_a_records_object").alias("reason"))


def requested_partition(p) -> F.Column:
    """The record's partition member as an integer, or null."""
    return F.when(json_kind(p).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(p, "$", "int"))


def _names_partition() -> Column:
    """Whether a record asks for a partition, be it one that no log can have."""
    return (F.col("_partition").isNotNull() & ~F.is_variant_null("_partition")).alias("names_partition")


def binary_records(requests: DataFrame) -> DataFrame:
    """Decoded binary records with an ``error`` column (null when accepted)."""
    recs = request_records(requests, "binary")
    key_text, value_text = json_string(F.col("_key")), json_string(F.col("_value"))
    key = base64_strict_decode(key_text)
    value = base64_strict_decode(value_text)
    error = (
        F.when(F.col("_value").isNull() | F.is_variant_null(F.col("_value")), F.lit("missing_value"))
        .when(value.isNull(), F.lit("invalid_value"))
        .when(F.col("_key").isNotNull() & ~F.is_variant_null(F.col("_key")) & key.isNull(), F.lit("invalid_key"))
    )
    return recs.select(
        *REQUEST_KEEP,
        "position",
        key.alias("key"),
        value.alias("value"),
        requested_partition(F.col("_partition")).alias("partition"),
        _names_partition(),
        error.alias("error"),
    )


def json_records(requests: DataFrame) -> DataFrame:
    """JSON records: key and value as compact JSON text, ``error`` if no value."""
    recs = request_records(requests, "json")
    return recs.select(
        *REQUEST_KEEP,
        "position",
        F.when(F.col("_key").isNotNull(), F.to_json("_key")).alias("key_json"),
        F.when(F.col("_value").isNotNull(), F.to_json("_value")).alias("value_json"),
        requested_partition(F.col("_partition")).alias("partition"),
        _names_partition(),
        F.when(F.col("_value").isNull(), F.lit("missing_value")).alias("error"),
    )


def unwrap_union(v, branch: str):
    """Value of an Avro-JSON union: JSON null, or ``{"<branch>": value}``."""
    return F.when(
        json_kind(v).startswith("OBJECT"), member(v, branch)
    )


def avro_rider_records(requests: DataFrame, registered: DataFrame) -> DataFrame:
    """Rider records of Avro requests: nombre, apellido, edad and ``error``.

    The schema comes from ``value_schema`` or from ``registered`` (schema_id,
    schema_text) by ``value_schema_id``; the record must be an object with
    string ``nombre`` and ``apellido`` and ``edad`` null or ``{"int": n}``.
    """
    recs = request_records(requests, "avro")
    sid = F.try_variant_get(member(F.col("_body"), "value_schema_id"), "$", "int")
    inline = json_string(member(F.col("_body"), "value_schema"))
    reg = registered.select(F.col("schema_id").alias("_sid"), F.col("schema_text").alias("_reg_schema"))
    recs = recs.withColumn("_sid", sid).withColumn("_inline", inline).join(broadcast_if_small(reg), "_sid", "left")
    v = F.col("_value")
    nombre, apellido = json_string(member(v, "nombre")), json_string(member(v, "apellido"))
    edad_v = member(v, "edad")
    tagged = unwrap_union(edad_v, "int")
    edad = F.when(json_kind(tagged).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(tagged, "$", "int"))
    edad_ok = F.is_variant_null(edad_v) | (
        json_kind(edad_v).startswith("OBJECT") & edad.isNotNull() & (F.size(F.json_object_keys(F.to_json(edad_v))) == 1)
    )
    schema_text = F.coalesce(F.col("_inline"), F.col("_reg_schema"))
    error = (
        F.when(schema_text.isNull(), F.lit("unknown_schema"))
        .when(~F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False)), F.lit("value_not_record"))
        .when(nombre.isNull(), F.lit("invalid_nombre"))
        .when(apellido.isNull(), F.lit("invalid_apellido"))
        .when(~F.coalesce(edad_ok, F.lit(False)), F.lit("invalid_edad"))
    )
    return recs.select(
        *REQUEST_KEEP,
        "position",
        nombre.alias("nombre"),
        apellido.alias("apellido"),
        F.when(F.is_variant_null(edad_v), F.lit(None)).otherwise(edad).cast("int").alias("edad"),
        requested_partition(F.col("_partition")).alias("partition"),
        _names_partition(),
        F.col("_value").alias("value_variant"),
        error.alias("error"),
    )
