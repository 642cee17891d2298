"""Whitening against plain matrix algebra, with exact and with odd inputs."""

import numpy as np
import pytest

from keyflow.llm.whitening import eigenvectors, fit_whitening, grid_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def _rows(vectors, first=0):
    return [(first + i, None if v is None else [c if c is None else float(c) for c in v], "other", "columns") for i, v in enumerate(vectors)]


def _whitened(spark, rows):
    vectors = grid_vectors(spark.createDataFrame(rows, SCHEMA))
    return whiten(vectors, fit_whitening(vectors)).orderBy("vec_id", "component").collect()


def test_matches_plain_matrix_algebra(spark):
    values = np.random.default_rng(3).normal(size=(200, 6)).astype(np.float32)
    values[50:90] = values[0]  # repeated vectors count once
    rows = _whitened(spark, _rows(values))
    x = np.floor(values.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    lengths, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(lengths[::-1])
    got = np.array([r["whitened"] for r in rows]).reshape(200, 6)
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose([r["explained"] for r in rows[:6]], lengths[::-1] / lengths.sum())
    assert {r["n"] for r in rows} == {n}
    assert [r["deviation"] for r in rows[::6]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert max(r["identity_error"] for r in rows) < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 3, 1, 1e-3], [4, 4 - 1e-9, 2, 2, 1, 0], [1, 1 + 1e-13, 1 - 1e-13, 0.5, 0.5, 0.25], [0] * 6])
def test_eigenvectors_of_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((6, 6)))[0]
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, axes = eigenvectors(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14)
    assert np.abs(axes.T @ axes - np.eye(6)).max() < 1e-15
    assert np.abs(matrix @ axes - axes * found).max() < 2e-15


def test_odd_vectors(spark):
    usable = [[1, 2], [2, 1], [0, 0], [0, 0]]
    unusable = [None, [], [1, None], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]]
    rows = _whitened(spark, _rows(usable + unusable))
    assert [r["vec_id"] for r in rows] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert rows[4]["whitened"] == rows[6]["whitened"]


def test_too_few_vectors_for_a_component(spark):
    assert _whitened(spark, _rows([[1, 2]] * 3)) == []
    assert _whitened(spark, _rows([None])) == []
    assert len(_whitened(spark, _rows([[1, 2], [2, 4]]))) == 2


def test_deviations_beyond_64_bits_are_null(spark):
    rows = _whitened(spark, _rows([[1e9, 0], [-1e9, 1], [0, 5]]))
    assert rows[0]["deviation"] is None and np.isfinite(rows[0]["whitened"])
