"""Downloaded files of JSON arrays written back to back.

A dump holds arrays separated only by optional JSON white space, such as
``[{"a":1}]\\n[{"a":2},{"a":3}]``. Spark's multi-line JSON reader would keep
only the first array, so each file is cut into its elements by one forward
pass that keeps every element as it was written. A file that isn't a sequence
of arrays is rejected whole. Work is parallel across files; one file is one row.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BATCH = 10_000
_SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def array_elements(content: str | None) -> list[str] | None:
    """The texts of all array elements in order, each on one line; None if
    ``content`` isn't a sequence of JSON arrays."""
    if content is None:
        return None
    decode = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_constant).raw_decode
    skip = lambda at: _SPACE.match(content, at).end()
    found, at = [], skip(0)
    try:
        while at < len(content):
            if content[at] != "[":
                return None
            at = skip(at + 1)
            more = content[at] != "]"
            while more:
                _, end = decode(content, at)
                # a line end inside an element can only be white space between tokens
                found.append(content[at:end].replace("\r", " ").replace("\n", " "))
                at = skip(end)
                if content[at] not in ",]":
                    return None
                more = content[at] == ","
                at = skip(at + 1) if more else at
            at = skip(at + 1)
    except (ValueError, IndexError, RecursionError):
        return None
    return found


def file_elements(df: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per element of accepted files: the kept columns, position
    (0-based over the whole file) and the element's text."""
    rows = df.select(*keep, F.col(content).alias("_content"))
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField("position", T.IntegerType()), T.StructField("text", T.StringType())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                texts = array_elements(batch.column("_content")[row].as_py()) or []
                for first in range(0, len(texts), ROWS_PER_BATCH):
                    part = texts[first : first + ROWS_PER_BATCH]
                    same = pa.array([row] * len(part))
                    columns = [batch.column(c).take(same) for c in keep]
                    places = pa.array(range(first, first + len(part)), pa.int32())
                    yield pa.RecordBatch.from_arrays([*columns, places, pa.array(part, pa.string())], [*keep, "position", "text"])

    return rows.mapInArrow(split, schema)


def rejected_files(df: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id", "file_name")) -> DataFrame:
    """Files that are not a sequence of JSON arrays."""

    @F.arrow_udf(T.BooleanType())
    def is_sequence(contents: pa.Array) -> pa.Array:
        return pa.array([array_elements(c.as_py()) is not None for c in contents], pa.bool_())

    return df.where(~is_sequence(content)).select(*keep, F.lit("not_json_arrays").alias("reason"))


def element_lines(df: DataFrame) -> DataFrame:
    """file_id, position and each element as one line of JSON."""
    return file_elements(df).select("file_id", "position", F.col("text").alias("line"))


# Ship these functions to Python workers by value, so executors need only
# pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
