"""Whitens embeddings: uncorrelated components of variance one.

Vectors are taken on a grid (64 steps to the unit), so their sums are whole
numbers and exact in any order. Every distinct grid vector counts once. The
cluster adds up the covariance around a centre near the mean; its size depends
on the number of dimensions only, so its eigenvectors are found in one place:
first in 32-bit precision, then corrected by Ogita and Aishima's iteration in
extended precision. Eigenvalues too close for that iteration to tell apart form
clusters, whose eigenvectors are found anew within the space they span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import materialize, read_table

STEPS_PER_UNIT, GRID_ORIGIN = 64, 1_000_000
COMPONENTS = 16
REFINEMENTS = 8


def grid_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector on the grid as an array of longs.

    Left out: vectors that are null, empty, or hold null or non-finite entries,
    and those that are not as long as most are.
    """
    values = F.col(vector).cast("array<double>")
    typed = rows.select(F.col(key).cast("long").alias("vec_id"), values.alias("vector")).filter("size(vector) > 0")
    fit = typed.filter(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    usual = fit.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    on_grid = F.transform("vector", lambda c: F.floor(c * STEPS_PER_UNIT).cast("long") + GRID_ORIGIN)
    return fit.filter(F.size("vector") == (usual["size"] if usual else 0)).select("vec_id", on_grid.alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def column_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors (array column ``x``) and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _matrices(batches, "x"):
            yield pa.RecordBatch.from_arrays([pa.array(range(x.shape[1]), pa.int32()), pa.array(x.sum(axis=0)), pa.array(np.full(x.shape[1], len(x)))], ["i", "s", "n"])

    sums = vectors.select("x").mapInArrow(add, "i int, s long, n long").groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n"))
    found = sums.orderBy("i").collect()
    return (int(found[0]["n"]), [int(r["s"]) for r in found]) if found else (0, [])


def covariance(vectors: DataFrame, centre: np.ndarray, project: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the array column ``x``, or of ``(x - centre) @ project``.

    Products are taken of the differences from ``centre``, which should be near
    the mean; what the mean still differs from it is taken off at the end.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _matrices(batches, "x"):
            y = (x - centre).astype(np.float64)
            y = np.column_stack([np.ones(len(y)), y if project is None else y @ project])
            total = y.T @ y if total is None else total + y.T @ y
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "s"])

    sums = vectors.select("x").mapInArrow(add, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect()
    size = 1 + (len(centre) if project is None else project.shape[1])
    moments = np.zeros((size, size), dtype=np.longdouble)
    for r in sums:
        moments[r["i"], r["j"]] = moments[r["j"], r["i"]] = r["s"]
    moments /= moments[0, 0] or 1
    return (moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])).astype(np.float64)


def _clusters(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Groups of two or more eigenvalues with at most ``gap`` from one to the next."""
    order = np.argsort(values)
    for group in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(group) > 1:
            yield group


def eigenvectors(matrix: np.ndarray, refinements: int = REFINEMENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    Each refinement measures how far the columns are from unit length, from
    right angles and from being eigenvectors, and corrects all at once with
    matrix products. Within a cluster the correction would divide by almost
    nothing: there only lengths and angles are mended, and the matrix
    restricted to the cluster, less its middle value, is solved for directions.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(refinements):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(np.diag(s))
        gap = 2 * (np.linalg.norm(off.astype(np.float64)) + np.linalg.norm(r.astype(np.float64)))
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= gap
        x = x + x @ np.where(near, r / 2, (s + values * r) / np.where(near, 1, apart))
        for group in _clusters(values, gap):
            part = x[:, group]
            middle = values[group].mean()
            within = part.T @ (a @ part - middle * part)
            size = np.abs(within).max()
            if size > 0:
                x[:, group] = part @ np.linalg.eigh((within / size).astype(np.float64))[1].astype(np.longdouble)
    for _ in range(2):  # a turn within a cluster leaves right angles to the first order only
        x = x + x @ (one - x.T @ x) / 2
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values)
    return (values[order] * scale).astype(np.float64), x[:, order].astype(np.float64)


@dataclass
class Whitening:
    """``n`` and ``sums`` of the distinct vectors; each column of ``directions``
    turns a centred vector into one component of variance one."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct values of ``x``; None if there are none.

    Components without variance, beyond rounding, are left out: with few distinct
    vectors there are fewer than ``components``. ``identity_error`` is measured by a further pass.
    """
    distinct = materialize(vectors.select("x").distinct(), "distinct-vectors")
    n, sums = column_sums(distinct)
    if not n:
        return None
    centre = np.array([s // n for s in sums], dtype=np.int64)
    values, axes = eigenvectors(covariance(distinct, centre))
    kept = values[:components] > values.max() * len(values) * 1e-14
    values_kept = values[:components][kept]
    directions = axes[:, :components][:, kept] / np.sqrt(values_kept)
    of_result = covariance(distinct, centre, directions) if kept.any() else np.zeros((0, 0))
    error = float(np.abs(of_result - np.eye(len(of_result))).max(initial=0))
    return Whitening(n, sums, directions, values_kept / (values.sum() or 1), error)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact sum of ``(n * x - sum) ** 2`` per row; null where it passes 64 bits."""
    centre = np.array([s // n for s in sums], dtype=np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    bound = n * (int(np.abs(x - centre).max()) + 1)
    if bound * bound * len(sums) < 1 << 63:
        return pa.array((((x - centre) * n - np.array(rest)) ** 2).sum(axis=1))
    exact = (sum((int(d) * n - r) ** 2 for d, r in zip(row, rest)) for row in x - centre)
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


_WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row for each vector and component; repeated rows stay."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = 0 if fitted is None else len(fitted.explained)
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = next(_matrices([batch], "x"))
            centre = np.array([s // fitted.n for s in fitted.sums], dtype=np.int64)
            rest = np.array([(s - fitted.n * int(c)) / fitted.n for s, c in zip(fitted.sums, centre)])
            whitened = ((x - centre) - rest) @ fitted.directions
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(rows)),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(rows), fitted.n)),
                _deviations(x, fitted.n, fitted.sums).take(pa.array(rows)),
                pa.array(whitened.ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(len(rows), fitted.identity_error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, _WHITENED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of every embedding."""
    vectors = grid_vectors(read_table(spark, data_dir, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))
