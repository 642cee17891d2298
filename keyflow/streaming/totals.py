"""Totals per key that a stream carries from one micro-batch to the next.

A keyed state store brings all rows of a key to one task. Here a micro-batch
is an ordinary table: its rows are spread over many tasks by the bucketed
operators of :mod:`keyflow.operators.running`, and only one row per key, the
total of all earlier batches, is carried on.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def new_attempt() -> str:
    """A folder name for one attempt at writing a batch; later ones sort last."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def _finished(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """The latest complete attempt of each batch under ``path``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}-*/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = sorted(s.getPath().getParent().toString() for s in found)
    return {int(re.search(rf"/{kind}-(\d+)/[^/]*$", f)[1]): f for f in folders}


class BatchTotals:
    """Totals per key over the batches of a stream, kept as files under ``path``.

    Every batch adds a partial aggregate of its own rows; ``merge`` says how
    each column of it combines (``{"count": F.sum, "latest": F.max}``). A batch
    that runs again after a failure sees the totals before it, as the first
    time, and its new partial replaces the old one. Every ``merge_every``
    batches the partials are merged into one table, so a batch reads few of them.
    """

    def __init__(self, path: str, keys: Sequence[str], merge: Mapping[str, Callable[[str], Column]], merge_every: int = 16):
        self.path, self.keys, self.merge, self.merge_every = path, list(keys), dict(merge), merge_every

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[how(c).alias(c) for c, how in self.merge.items()])

    def before(self, batch_id: int, partial: DataFrame) -> DataFrame:
        """Totals over all batches before ``batch_id``, in the columns of ``partial``."""
        return self._upto(batch_id - 1, batch_id, partial)

    def _upto(self, batch_id: int, merged_before: int, partial: DataFrame) -> DataFrame:
        spark = partial.sparkSession
        merged = {b: f for b, f in _finished(spark, self.path, "merged").items() if b < merged_before}
        last = max(merged, default=-1)
        folders = [merged[last]] if merged else []
        folders += [f for b, f in _finished(spark, self.path, "batch").items() if last < b <= batch_id]
        if not folders:
            return spark.createDataFrame([], partial.schema)
        return self._merged(spark.read.schema(partial.schema).parquet(*folders)).select(*partial.columns)

    def add(self, batch_id: int, partial: DataFrame) -> None:
        """Store the partial aggregate of a batch."""
        partial.write.mode("errorifexists").parquet(f"{self.path}/batch-{batch_id:09d}/{new_attempt()}")
        if (batch_id + 1) % self.merge_every == 0:
            # what an earlier attempt at this batch merged holds its old partial
            self._upto(batch_id, batch_id, partial).write.mode("errorifexists").parquet(f"{self.path}/merged-{batch_id:09d}/{new_attempt()}")
