"""Customer messages: publish valid forms as framed Avro messages and
consume a mixed-version customer topic as a V1 or V2 reader."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FloatType, IntegerType, StringType, StructField, StructType

from keyflow.plans.customers import ALL_FIELDS, FORMS, REGISTRY, VERSION_SCHEMA_IDS, V1_FIELDS, V2_FIELDS, checked_forms
from keyflow.plans.logs import COMMITS, deliver_and_commit
from keyflow.session import materialize, new_run_dir, read_table
from keyflow.sources.avro_messages import decode_messages, encode_messages
from keyflow.sources.logs import next_offsets, read_if_written
from keyflow.sources.registry import schema_texts

MESSAGES = "customer_msgs"
TOPIC = "customer-avro"
CUSTOMER_TYPES = {
    "first_name": StringType(),
    "last_name": StringType(),
    "age": IntegerType(),
    "height": FloatType(),
    "weight": FloatType(),
    "automated_email": BooleanType(),
    "phone_number": StringType(),
    "email": StringType(),
}


def customer_struct(names) -> StructType:
    return StructType([StructField(n, CUSTOMER_TYPES[n]) for n in names])


def form_messages(
    forms: DataFrame, registry: DataFrame, checked: DataFrame | None = None, keep: Sequence[str] = ("form_id",)
) -> DataFrame:
    """The columns to ``keep`` and the framed Avro message of every valid form
    (``checked``: the forms already validated, when the caller has them)."""
    schemas = schema_texts(registry, VERSION_SCHEMA_IDS.values())
    ids = F.create_map(*[x for v, s in VERSION_SCHEMA_IDS.items() for x in (F.lit(v), F.lit(s))])
    checked = checked_forms(forms) if checked is None else checked
    valid = checked.where("valid").select(
        *keep, ids[F.col("schema_version")].alias("schema_id"), *ALL_FIELDS
    )
    return encode_messages(valid, schemas, keep=keep)


def decode_customer_log(
    log: DataFrame, registry: DataFrame, reader_version: int | None = None, keep: Sequence[str] = ("partition", "offset")
) -> DataFrame:
    """Decode a customer topic: each message by its writer schema, or resolved
    to the reader version's schema. Includes the ``error`` column."""
    schemas = schema_texts(registry, VERSION_SCHEMA_IDS.values())
    if reader_version is None:
        return decode_messages(log, schemas, customer_struct(ALL_FIELDS), keep)
    names = V1_FIELDS if reader_version == 1 else V2_FIELDS
    reader = schemas[VERSION_SCHEMA_IDS[reader_version]]
    return decode_messages(log, schemas, customer_struct(names), keep, reader)


def commit_consumed(decoded: DataFrame, group: str, topic: str, path: str) -> None:
    """Append the last consumed offset per partition as the group's commit."""
    decoded.groupBy("partition").agg(F.max("offset").alias("offset")).select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    ).write.mode("append").parquet(path)


def append_forms(forms: DataFrame, registry: DataFrame, topic: DataFrame, folder: str) -> DataFrame:
    """Append the messages of all valid forms to a topic that holds some already.

    ``topic`` is the stored log, which stays as it is; ``folder`` takes what is
    appended to it, run after run. Each message goes to one of the topic's
    partitions, after the last offset there, in (submitted_at, form_id) order
    without gaps. Invalid forms go to a quarantine with their errors. One writer
    at a time may append. Returns this run's messages as ``form_id`` and log columns.
    """
    checked = materialize(checked_forms(forms, ("form_id", "submitted_at")), "checked-forms")
    checked.where(~F.col("valid")).select("form_id", "errors").write.mode("append").parquet(f"{folder}/quarantine")
    place = "partition int, offset bigint"
    earlier = read_if_written(forms.sparkSession, f"{folder}/appended-*", place)
    log = topic.select("partition", "offset").unionByName(earlier)
    partitions = sorted(r["partition"] for r in topic.select("partition").distinct().collect()) or [0]
    chosen = F.get(F.array(*[F.lit(p) for p in partitions]), F.pmod(F.xxhash64("form_id"), F.lit(len(partitions))).cast("int"))
    messages = form_messages(forms, registry, checked, ("form_id", "submitted_at")).withColumn("partition", chosen)
    numbered = next_offsets(materialize(messages, "messages"), ["submitted_at", "form_id"], log=log)
    return materialize(numbered.select(
        "form_id", F.lit(None).cast("binary").alias("key"), "value", F.lit(TOPIC).alias("topic"), "partition", "offset",
        F.col("submitted_at").alias("timestamp"),
    ), "appended", folder)


def resume_export(topic: DataFrame, commits: DataFrame, registry: DataFrame, folder: str, group: str = "export-job") -> DataFrame:
    """Read a group's customer messages after its committed positions as V2
    customers, then commit. Malformed messages go to a quarantine and count as
    read. A second run with the same folder delivers nothing new."""
    place = ("topic", "partition", "offset")
    read = lambda records: decode_customer_log(records, registry, 2, place)
    delivered = deliver_and_commit(topic, commits, group, TOPIC, folder, read)
    delivered.where(F.col("error").isNotNull()).select(*place, "error").write.mode("append").parquet(f"{folder}/quarantine")
    return delivered.where(F.col("error").isNull()).select("partition", "offset", *V2_FIELDS)


# Queries ---------------------------------------------------------------


def customer_topic_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid forms to the customer topic, after the messages that it holds."""
    forms, topic, registry = (read_table(spark, data_dir, t) for t in (FORMS, MESSAGES, REGISTRY))
    appended = append_forms(forms, registry, topic, new_run_dir(spark, "customer-topic"))
    return appended.select("form_id", "partition", "offset", "value")


def customer_consumer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart group export-job on the customer topic from its commits, reading V2 customers."""
    topic, commits, registry = (read_table(spark, data_dir, t) for t in (MESSAGES, COMMITS, REGISTRY))
    return resume_export(topic, commits, registry, new_run_dir(spark, "export-job"))


def produce_customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid forms to the customer topic folder, quarantine the rest,
    and return form_id and message value as appended."""
    out = new_run_dir(spark, "customer-avro")
    forms, registry = read_table(spark, data_dir, FORMS), read_table(spark, data_dir, REGISTRY)
    checked = materialize(checked_forms(forms), "checked-forms")
    checked.where(~F.col("valid")).select("form_id", "errors").write.mode("errorifexists").parquet(f"{out}/quarantine")
    msgs = form_messages(forms, registry, checked)
    msgs.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(TOPIC).alias("topic"), "form_id"
    ).write.mode("append").parquet(f"{out}/log")
    return spark.read.parquet(f"{out}/log").select("form_id", "value")


def decode_customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the mixed-version topic by writer schema; malformed messages
    are written to a quarantine folder."""
    out = new_run_dir(spark, "customer-decode")
    decoded = decode_customer_log(read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, REGISTRY))
    decoded.write.mode("errorifexists").parquet(f"{out}/decoded")
    written = spark.read.parquet(f"{out}/decoded")
    written.where(F.col("error").isNotNull()).select("partition", "offset", "error").write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    return written.where(F.col("error").isNull()).select("partition", "offset", "schema_id", *ALL_FIELDS)


def _consume(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    out = new_run_dir(spark, f"customer-reader-v{version}")
    decoded = decode_customer_log(
        read_table(spark, data_dir, MESSAGES), read_table(spark, data_dir, REGISTRY), reader_version=version
    ).where(F.col("error").isNull())
    decoded.write.mode("errorifexists").parquet(f"{out}/records")
    consumed = spark.read.parquet(f"{out}/records")
    commit_consumed(consumed, f"customer-reader-v{version}", TOPIC, f"{out}/commits")
    names = V1_FIELDS if version == 1 else V2_FIELDS
    return consumed.select("partition", "offset", *names)


def consume_as_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed-version customer topic decoded and resolved to V1 records (positions committed)."""
    return _consume(spark, data_dir, 1)


def consume_as_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed-version customer topic decoded and resolved to V2 records (positions committed)."""
    return _consume(spark, data_dir, 2)
