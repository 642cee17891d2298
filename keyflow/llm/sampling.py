"""Bounded training samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def sample_per_class(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every label value (all, if there are fewer).

    A row is in the sample if the hash of its key is below the label's
    threshold, so reruns pick the same rows. Rows without a label are left out.
    """
    counts = rows.filter(F.col(label).isNotNull()).groupBy(label).count().collect()
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(_RANGE))
    picked = [(F.col(label) == r[label]) & (place < min(_RANGE, _RANGE * per_class // r["count"])) for r in counts]
    return rows.filter(reduce(lambda a, b: a | b, picked, F.lit(False)))
