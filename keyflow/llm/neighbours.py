"""Nearest neighbours by cosine over a forest of hash prefixes.

Every vector gets one long hash string per tree, a bit for the side of a
random plane on which it lies. Each part of the table keeps its strings in one
sorted array per tree. A search goes down to the longest prefixes that its
strings share with any others, then up in all trees at once, one bit at a
time: shorter prefixes bring more candidates. It stops when a vector nearer
than those found would, with high probability, have shown up already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyflow.session import materialize, new_run_dir, read_table

TREES = 64
BITS = 24
MISS = 0.02
QUERIES_PER_BLOCK = 4096

_PARTS = "ids binary, vectors binary, codes binary, places binary"
_FOUND = "query_id long, vec_id long, score double"


def _planes(size: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((size, TREES * BITS)).astype(np.float32)


def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Hash strings as numbers, the first bit highest: one row per tree."""
    sides = (vectors.astype(np.float32) @ planes > 0).reshape(len(vectors), TREES, BITS)
    return (sides @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).astype(np.uint32).T


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that have a direction.

    Left out: null keys and vectors, vectors that are all zero or hold null or
    non-finite components, and those that are not as long as most are.
    """
    typed = rows.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).filter("vec_id is not null and vector is not null")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    fit = typed.filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    usual = fit.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fit.filter(F.size("vector") == (usual["size"] if usual else 0))


def _as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_forest(vectors: DataFrame) -> DataFrame:
    """Index every vector: rows of at most one Arrow batch of vectors each,
    with the sorted hash strings of all trees, written to the shared folder."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _as_matrix(batch.column("vector"))
                codes = _strings(matrix, _planes(matrix.shape[1]))
                places = np.argsort(codes, axis=1, kind="stable").astype(np.int32)
                parts = (batch.column("vec_id").to_numpy(), matrix, np.take_along_axis(codes, places, axis=1), places)
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["ids", "vectors", "codes", "places"])

    return materialize(vectors.mapInArrow(build, _PARTS), "hash-forest")


def _nearest(query: np.ndarray, query_id: int, ranges: np.ndarray, ids: np.ndarray, matrix: np.ndarray, norms: np.ndarray, places: np.ndarray, k: int, level: int):
    """Candidates under the prefixes of one level: the ``k`` nearest and whether to stop here."""
    low, n = ranges[:, 0], ranges[:, 1] - ranges[:, 0]
    at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    seen = np.zeros(len(ids), dtype=bool)
    seen[places[np.repeat(np.arange(len(n)), n), at]] = True
    rows = np.flatnonzero(seen & (ids != query_id))
    scores = (matrix[rows] * query).sum(axis=1) / (norms[rows] * np.sqrt((query * query).sum()))
    best = np.lexsort((ids[rows], -scores))[:k]
    if level == 0:
        return ids[rows[best]], scores[best], True
    if len(best) < k:
        return ids[rows[best]], scores[best], False
    same_side = 1 - np.arccos(np.clip(scores[best[-1]], -1, 1)) / np.pi
    return ids[rows[best]], scores[best], (1 - same_side**level) ** TREES <= MISS


def search_forest(forest: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best candidates of every part of the forest for a block of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes_of = _strings(queries, _planes(queries.shape[1]))
        for batch in batches:
            for part in batch.to_pylist():
                ids = np.frombuffer(part["ids"], dtype=np.int64)
                matrix = np.frombuffer(part["vectors"], dtype=np.float64).reshape(len(ids), -1)
                codes = np.frombuffer(part["codes"], dtype=np.uint32).reshape(TREES, -1)
                places = np.frombuffer(part["places"], dtype=np.int32).reshape(TREES, -1)
                norms = np.sqrt((matrix * matrix).sum(axis=1))
                open_, out = np.arange(len(query_ids)), []
                for level in range(min(BITS, len(ids).bit_length() + 2), -1, -1):
                    tail = np.uint32((1 << (BITS - level)) - 1)
                    low = np.stack([np.searchsorted(codes[t], codes_of[t, open_] & ~tail) for t in range(TREES)], axis=1)
                    high = np.stack([np.searchsorted(codes[t], codes_of[t, open_] | tail, side="right") for t in range(TREES)], axis=1)
                    left = []
                    for i, q in enumerate(open_.tolist()):
                        found, scores, done = _nearest(queries[q], query_ids[q], np.column_stack([low[i], high[i]]), ids, matrix, norms, places, k, level)
                        if done:
                            out.append((np.full(len(found), query_ids[q]), found, scores))
                        else:
                            left.append(q)
                    open_ = np.array(left, dtype=np.int64)
                    if not left:
                        break
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return forest.mapInArrow(search, _FOUND)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = QUERIES_PER_BLOCK) -> DataFrame:
    """The ``k`` vectors nearest to each query by cosine, other than itself.

    Both inputs come from :func:`usable_vectors`. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores go by the smaller
    ``vec_id``. Queries visit the forest in blocks of about ``block``, so
    neither the driver nor a task ever holds more of them.
    """
    forest = build_forest(vectors)
    asked = queries.dropDuplicates(["vec_id"])
    n_blocks = -(-asked.count() // block)
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "neighbours")
    for number in range(max(n_blocks, 1)):
        mine = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1))) == number).toArrow().combine_chunks()
        ids = mine["vec_id"].to_numpy()
        matrix = _as_matrix(mine["vector"].combine_chunks()) if len(ids) else np.zeros((0, 1))
        search_forest(forest, ids, matrix, k).write.parquet(f"{folder}/{number}")
    found = spark.read.schema(_FOUND).parquet(*[f"{folder}/{n}" for n in range(max(n_blocks, 1))])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all of them."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
