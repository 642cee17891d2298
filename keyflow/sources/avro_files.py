"""Avro container files through Spark's built-in Avro data source.

The data source is addressed by its class name, which works whether or not
the ``avro`` short name is registered in the deployment. A declared schema
(``avroSchema``) is used both for writing and as the *reader* schema when
reading, which resolves each file's writer schema by field name and fills
fields the writer lacks from the reader's defaults.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(
    df: DataFrame,
    path: str,
    schema_text: str | None = None,
    compression: str | None = None,
    deflate_level: int | None = None,
    record_name: str | None = None,
    namespace: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Avro files, under ``schema_text`` when given, else under
    a schema derived from the DataFrame (nullable columns become unions)."""
    writer = df.write.mode(mode).format(AVRO_FORMAT)
    if schema_text is not None:
        writer = writer.option("avroSchema", schema_text)
    if record_name is not None:
        writer = writer.option("recordName", record_name)
    if namespace is not None:
        writer = writer.option("recordNamespace", namespace)
    if compression is not None:
        writer = writer.option("compression", compression)
    conf = df.sparkSession.conf
    key = "spark.sql.avro.deflate.level"
    previous = conf.get(key, None)
    if deflate_level is not None:
        conf.set(key, str(deflate_level))
    try:
        writer.save(path)
    finally:
        if deflate_level is not None:
            if previous is None:
                conf.unset(key)
            else:
                conf.set(key, previous)


def read_avro(spark: SparkSession, paths: str | Sequence[str], reader_schema: str | None = None) -> DataFrame:
    """Read Avro files, with each file's own schema or resolved to ``reader_schema``."""
    reader = spark.read.format(AVRO_FORMAT)
    if reader_schema is not None:
        reader = reader.option("avroSchema", reader_schema)
    return reader.load(list(paths) if not isinstance(paths, str) else paths)


def nullable_union_schema(schema_texts: Sequence[str], name: str | None = None) -> str:
    """A reader schema holding every field of several record schemas, each
    as a union with null defaulting to null, so one scan reads files of all
    versions and leaves a field null where a file's writer lacks it."""
    fields: dict[str, dict] = {}
    first = json.loads(schema_texts[0])
    for text in schema_texts:
        for f in json.loads(text)["fields"]:
            if f["name"] in fields:
                continue
            t = f["type"]
            if isinstance(t, list):
                branches = t if "null" in t else ["null", *t]
                branches = ["null"] + [b for b in branches if b != "null"]
            else:
                branches = ["null", t]
            fields[f["name"]] = {"name": f["name"], "type": branches, "default": None}
    out = {"type": "record", "name": name or first["name"], "fields": list(fields.values())}
    if "namespace" in first:
        out["namespace"] = first["namespace"]
    return json.dumps(out)


def project_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select fields by name; a name the table lacks reads as a null string."""
    return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast("string").alias(n) for n in names])


def schema_field_names(schema_text: str) -> list[str]:
    return [f["name"] for f in json.loads(schema_text)["fields"]]
