"""Session-level helpers: table paths and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (JSON and Avro decoding) every core.

    A scan yields one task per file split; a table stored as a few large row
    groups yields fewer tasks than the cluster has cores. Only then are the
    rows spread round-robin over the default parallelism; a scan that already
    has enough splits is left as it is, so large inputs pay no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, for checkpoints and job output.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    has to be set there. A session in local mode may do without: it gets a
    fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.split("[")[0] != "local":
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="keyflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under :func:`shared_dir` that no earlier run has used."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder under :func:`shared_dir` that is removed after the ``with`` block.

    For tables that only the block itself reads; its results have to be
    written elsewhere by the end, since DataFrames are read when they are used.
    """
    folder = new_run_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    Used where an expensive input (decoded JSON) feeds several branches of a
    plan: it is computed once, and the lineage is cut at a table that
    survives the loss of any executor. The table lies under ``folder``, such as
    a :func:`temporary_folder`; else under :func:`shared_dir`, where it stays
    until the owner of that folder clears it.
    """
    path = f"{folder}/{job}-{uuid.uuid4().hex[:12]}" if folder else new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
