"""Running streaming queries over a growing log folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyflow.sources.logs import LOG_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Follow a log folder of segment files, oldest first."""
    return (
        spark.readStream.schema(LOG_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(f"{folder.rstrip('/')}/segment-*")
    )


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, **options: str) -> DataFrame:
    """Follow Kafka topics from their earliest offsets with Spark's Kafka
    source (needs the spark-sql-kafka package on the classpath). The rows
    have the log schema, so every stream job accepts them."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*LOG_SCHEMA.fieldNames())


def run_available(
    stream: DataFrame,
    checkpoint: str,
    foreach_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    state_partitions: int | None = None,
) -> None:
    """Process everything available now (in several micro-batches), then stop.

    A stateful query keeps the shuffle partition count of its first run in
    its checkpoint; it starts with ``state_partitions`` (default: one per
    core of the cluster) rather than the session's batch setting, so small
    and large clusters both get one state store per core. A failure inside
    the query is re-raised after the query has stopped.
    """
    spark = stream.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
        # keyed state lives in RocksDB (on local disk, checkpointed), so a
        # key set larger than executor memory still fits
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(foreach_batch)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
