"""REST produce requests: unpack binary, JSON and Avro batches into records,
and render appended records the way a consumer fetch returns them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import base64_encode
from keyflow.plans.logs import placed_records, storable_records
from keyflow.session import new_run_dir, read_table
from keyflow.sources.envelopes import avro_rider_records, binary_records, json_records, rejected_requests
from keyflow.sources.logs import next_offsets

REQUESTS = "envelope_requests"
REGISTRY = "schema_versions"
LOG_PARTITIONS = 4


def _report(spark: SparkSession, requests: DataFrame, records: DataFrame, fmt: str, out: str) -> DataFrame:
    """Write rejected requests and records; return the accepted records."""
    rejected_requests(requests, fmt).write.mode("errorifexists").parquet(f"{out}/rejected-requests")
    records.where(F.col("error").isNotNull()).select("request_id", "position", "error").write.mode("errorifexists").parquet(f"{out}/rejected-records")
    return records.where(F.col("error").isNull())


def ingest_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted binary produce records: decoded key and value bytes and requested partition."""
    reqs = read_table(spark, data_dir, REQUESTS)
    ok = _report(spark, reqs, binary_records(reqs), "binary", new_run_dir(spark, "envelopes-binary"))
    return ok.select("request_id", "position", "key", "value", "partition")


def ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted JSON produce records: key and value as JSON text and requested partition."""
    reqs = read_table(spark, data_dir, REQUESTS)
    ok = _report(spark, reqs, json_records(reqs), "json", new_run_dir(spark, "envelopes-json"))
    return ok.select("request_id", "position", "key_json", "value_json", "partition")


def ingest_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted Avro-JSON rider records with the tagged age unwrapped."""
    reqs = read_table(spark, data_dir, REQUESTS)
    recs = avro_rider_records(reqs, read_table(spark, data_dir, REGISTRY))
    ok = _report(spark, reqs, recs, "avro", new_run_dir(spark, "envelopes-avro"))
    return ok.select("request_id", "position", "nombre", "apellido", "edad", "partition")


def _string_variant(c: F.Column) -> F.Column:
    """A string column as a JSON string variant (null stays null)."""
    return F.variant_get(F.parse_json(F.to_json(F.struct(c.alias("v")))), "$.v", "variant")


def exported_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted records of every format to their topics (four
    partitions each) and render each as a fetch returns it: JSON with
    topic, key, value, partition and offset, where binary keys and values are
    base64 text, JSON ones are the JSON values and Avro values are Avro-JSON
    records."""
    reqs = read_table(spark, data_dir, REQUESTS)
    cols = ["topic", "received_at", "request_id", "position", "partition", "names_partition", "embedded_format"]
    binary = binary_records(reqs).where(F.col("error").isNull()).select(
        *cols,
        "key",
        _string_variant(base64_encode(F.col("key"))).alias("key_v"),
        _string_variant(base64_encode(F.col("value"))).alias("value_v"),
    )
    json_part = json_records(reqs).where(F.col("error").isNull()).select(
        *cols,
        F.encode(F.col("key_json"), "UTF-8").alias("key"),
        F.parse_json(F.col("key_json")).alias("key_v"),
        F.parse_json(F.col("value_json")).alias("value_v"),
    )
    avro = avro_rider_records(reqs, read_table(spark, data_dir, REGISTRY)).where(F.col("error").isNull()).select(
        *cols,
        F.lit(None).cast("binary").alias("key"),
        F.lit(None).cast("variant").alias("key_v"),
        F.col("value_variant").alias("value_v"),
    )
    records = binary.unionByName(json_part).unionByName(avro)
    placed = placed_records(storable_records(records, LOG_PARTITIONS), LOG_PARTITIONS)
    numbered = next_offsets(placed, ["received_at", "request_id", "position"], partition_keys=["topic", "partition"])
    out = new_run_dir(spark, "envelope-export")
    rendered = numbered.select(
        "topic",
        "partition",
        "offset",
        "embedded_format",
        "request_id",
        "position",
        F.to_json(
            F.struct("topic", F.col("key_v").alias("key"), F.col("value_v").alias("value"), "partition", "offset"),
            {"ignoreNullFields": "false"},
        ).alias("fetched_json"),
    )
    rendered.write.mode("errorifexists").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select(
        "topic", F.col("partition").cast("int"), "offset", "embedded_format", "request_id", "position", "fetched_json"
    )


# Reference SQL (DuckDB dialect, tables as views by name) ------------------


def _records_sql(fmt: str) -> str:
    """One row per record of the accepted requests of a format."""
    return f"""
with r as (
  select request_id, body, topic,
         coalesce(case when json_valid(body) then json_type(body) = 'OBJECT' end, false) as is_obj
  from envelope_requests where embedded_format = '{fmt}'
), a as (
  select request_id, body, json_extract(body, '$.records[*]') as recs
  from r where is_obj and json_type(json_extract(body, '$.records')) = 'ARRAY'
)
select request_id, body, unnest(recs) as rec, unnest(range(len(recs)))::int as position from a
"""


_PARTITION_SQL = """case when json_type(json_extract(rec, '$.partition')) in ('BIGINT', 'UBIGINT')
       then try_cast(json_extract_string(rec, '$.partition') as int) end"""
_BASE64 = "^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"

# Accepted binary records: decoded key and value bytes and requested partition.
BINARY_RECORDS_SQL = f"""
with x as (
  select request_id, position, rec,
         case when json_type(rec) = 'OBJECT' then json_extract(rec, '$.key') end as k,
         case when json_type(rec) = 'OBJECT' then json_extract(rec, '$.value') end as v
  from ({_records_sql("binary")})
), y as (
  select *,
         case when json_type(k) = 'VARCHAR' and regexp_full_match(json_extract_string(k, '$'), '{_BASE64}')
              then from_base64(json_extract_string(k, '$')) end as key_bytes,
         case when json_type(v) = 'VARCHAR' and regexp_full_match(json_extract_string(v, '$'), '{_BASE64}')
              then from_base64(json_extract_string(v, '$')) end as value_bytes
  from x
)
select request_id, position, key_bytes as key, value_bytes as value, {_PARTITION_SQL} as partition
from y
where value_bytes is not null and (k is null or json_type(k) = 'NULL' or key_bytes is not null)
"""

# Accepted Avro rider records with their tagged-union age unwrapped.
AVRO_RIDERS_SQL = f"""
with x as (
  select request_id, position, rec, body,
         case when json_type(rec) = 'OBJECT' then json_extract(rec, '$.value') end as v
  from ({_records_sql("avro")})
), y as (
  select x.*, json_extract(v, '$.edad') as ed,
         coalesce(json_extract_string(body, '$.value_schema'), s.schema_text) as schema_text
  from x left join schema_versions s
    on s.schema_id = case when json_type(json_extract(body, '$.value_schema_id')) in ('BIGINT', 'UBIGINT')
                          then try_cast(json_extract_string(body, '$.value_schema_id') as int) end
)
select request_id, position,
       json_extract_string(v, '$.nombre') as nombre, json_extract_string(v, '$.apellido') as apellido,
       case when json_type(ed) = 'OBJECT' then try_cast(json_extract_string(ed, '$.int') as int) end as edad,
       {_PARTITION_SQL} as partition
from y
where schema_text is not null and json_type(v) = 'OBJECT'
  and json_type(json_extract(v, '$.nombre')) = 'VARCHAR' and json_type(json_extract(v, '$.apellido')) = 'VARCHAR'
  and (json_type(ed) = 'NULL'
       or (json_type(ed) = 'OBJECT' and len(json_keys(ed)) = 1
           and json_type(json_extract(ed, '$.int')) in ('BIGINT', 'UBIGINT')
           and try_cast(json_extract_string(ed, '$.int') as int) is not null))
"""
