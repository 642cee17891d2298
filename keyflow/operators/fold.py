"""Fold each key's records in order with user functions, in batch and on streams.

``step(state, record) -> state`` is the per-record update (the aggregator
of a keyed stream) and ``merge(a, b) -> state`` combines the states of two
consecutive runs of records, so that ``step(s, r) == merge(s, step(zero, r))``.
With both, the fold is a prefix scan that never needs all of a key's rows in
one task:

1. each (key, bucket) group folds its rows from ``zero`` into a summary;
2. each key's summaries, sorted by bucket, are merged into the state
   *before* every bucket (one small row per bucket);
3. each (key, bucket) group folds its rows again, starting from that state,
   and emits the state after every record.

Buckets must follow the order (see :mod:`keyflow.operators.running`). Python
runs only on the executors, one pandas batch per group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

BUCKET = "_fold_bucket"


def _native(v):
    """A pandas/numpy scalar as a plain Python value (fixed-width ints would
    overflow inside user arithmetic)."""
    if isinstance(v, pd.Timestamp) or v is None:
        return v
    return v.item() if hasattr(v, "item") else v


def fold_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    state_schema: StructType,
    zero: tuple,
    step: Callable[[tuple, dict], tuple],
    merge: Callable[[tuple, tuple], tuple],
    emit: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``emit`` columns plus the state fields after each record."""
    keys, order, emit = list(keys), list(order), list(emit)
    d = df.withColumn(BUCKET, bucket)
    key_fields = [d.schema[k] for k in keys]
    bucket_field = d.schema[BUCKET]
    state_names = state_schema.fieldNames()
    summary_schema = StructType([*key_fields, bucket_field, *state_schema.fields])
    carry_schema = StructType(
        [*key_fields, bucket_field, *[StructField(f"_carry_{f.name}", f.dataType) for f in state_schema.fields]]
    )
    out_schema = StructType([*[d.schema[c] for c in emit if c not in keys], *key_fields, *state_schema.fields])

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values(order).to_dict("records")
        state = zero
        for r in rows:
            state = step(state, {k: _native(v) for k, v in r.items()})
        head = {k: pdf[k].iloc[0] for k in keys}
        head[BUCKET] = pdf[BUCKET].iloc[0]
        return pd.DataFrame([{**head, **dict(zip(state_names, state))}])

    def prefix(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BUCKET)
        state, out = zero, []
        for r in pdf.to_dict("records"):
            row = {k: r[k] for k in keys}
            row[BUCKET] = r[BUCKET]
            row.update({f"_carry_{n}": v for n, v in zip(state_names, state)})
            out.append(row)
            state = merge(state, tuple(_native(r[n]) for n in state_names))
        return pd.DataFrame(out, columns=carry_schema.fieldNames())

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        first = pdf.iloc[0]
        state = tuple(_native(first[f"_carry_{n}"]) for n in state_names)
        out = []
        for r in pdf.to_dict("records"):
            r = {k: _native(v) for k, v in r.items()}
            state = step(state, r)
            row = {c: r[c] for c in emit if c not in keys}
            row.update({k: r[k] for k in keys})
            row.update(dict(zip(state_names, state)))
            out.append(row)
        return pd.DataFrame(out, columns=out_schema.fieldNames())

    summaries = d.groupBy(*keys, BUCKET).applyInPandas(summarize, summary_schema)
    carries = summaries.groupBy(*keys).applyInPandas(prefix, carry_schema)
    joined = d.join(carries, keys + [BUCKET], "inner")
    return joined.groupBy(*keys, BUCKET).applyInPandas(run, out_schema)


def fold_stream_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    state_schema: StructType,
    zero: tuple,
    step: Callable[[tuple, dict], tuple],
    emit: Sequence[str] = (),
) -> DataFrame:
    """The streaming form of :func:`fold_by_key`: each key's state lives in
    the checkpointed state store; a micro-batch's rows of a key are sorted by
    ``order`` and folded onto it, emitting the state after every record
    (append mode). Batches must arrive in order."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    keys, order, emit = list(keys), list(order), list(emit)
    key_fields = [df.schema[k] for k in keys]
    state_names = state_schema.fieldNames()
    out_schema = StructType([*[df.schema[c] for c in emit if c not in keys], *key_fields, *state_schema.fields])

    def run(key, chunks, state):
        pdf = pd.concat(list(chunks)).sort_values(order)
        current = tuple(_native(v) for v in state.get) if state.exists else zero
        out = []
        for r in pdf.to_dict("records"):
            r = {k: _native(v) for k, v in r.items()}
            current = step(current, r)
            row = {c: r[c] for c in emit if c not in keys}
            row.update({k: r[k] for k in keys})
            row.update(dict(zip(state_names, current)))
            out.append(row)
        state.update(current)
        yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return df.groupBy(*keys).applyInPandasWithState(
        run, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


# The group functions run in Python workers; ship them by value so
# executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
