"""Document quality by a regularised quadratic discriminant.

A document becomes a short vector of transformed text statistics. Each class
is a Gaussian whose covariance is shrunk towards the pooled one; the score is
the posterior of the good class, from Mahalanobis distances under Cholesky
factors that are computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.text_blocks import LOWER, SPACED_WORDS, Block, blocks, find_words, hash_spans
from keyflow.session import materialize, read_table, temporary_folder

FEATURES = ("length", "symbols", "capitals", "digits", "bare_signs", "repeats", "distinct", "word_length", "exclamations")
GOOD_FROM = 0.3

_CODES = np.arange(256)
_LETTER = ((_CODES | 32) >= 97) & ((_CODES | 32) <= 122) | (_CODES > 127)
_CAPITAL = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SYMBOL = np.isin(_CODES, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"])
_EXCLAMATION = _CODES == ord("!")


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _rate(count: np.ndarray, total: np.ndarray, usual: float, weight: float = 20.0) -> np.ndarray:
    """Log-odds of a share, drawn towards ``usual`` where there is little text."""
    share = (count + weight * usual) / (total + weight)
    return np.log(share / np.maximum(1.0 - share, 1e-3))


def block_features(block: Block) -> np.ndarray:
    """One row of :data:`FEATURES` per document of the block."""
    words = find_words(block, SPACED_WORDS)
    hashes = hash_spans(LOWER[block.data], words.starts, words.ends)
    rows, n = words.rows, np.diff(words.of_row)
    letters = _per_row(_LETTER[block.data], block.bounds)
    has_letter = np.concatenate([[0], np.cumsum(_LETTER[block.data], dtype=np.int64)])
    bare = has_letter[words.ends] == has_letter[words.starts]
    again = np.zeros(len(hashes), dtype=bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    order = np.lexsort((hashes, rows))
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    distinct = np.bincount(rows[order][new], minlength=block.rows)
    return np.column_stack([
        np.log1p(n),
        _rate(_per_row(_SYMBOL[block.data], block.bounds), n + letters, 0.001),
        _rate(_per_row(_CAPITAL[block.data], block.bounds), letters, 0.03),
        _rate(_per_row(_DIGIT[block.data], block.bounds), n + letters, 0.001),
        _rate(np.bincount(rows[bare], minlength=block.rows), n, 0.005),
        _rate(np.bincount(rows[again], minlength=block.rows), n, 0.005),
        np.log((distinct + 10.0) / (np.maximum(n, 0) ** 0.85 + 10.0)),
        np.log((letters + 100.0) / (n + 20.0)),
        _rate(_per_row(_EXCLAMATION[block.data], block.bounds), n, 0.005),
    ])


def column_features(column: pa.Array) -> np.ndarray:
    """:data:`FEATURES` of each text, a row each; null and empty texts get those of no words."""
    return np.concatenate([np.zeros((0, len(FEATURES))), *[block_features(b) for b in blocks(column)]])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A column of :func:`column_features`."""
    for column in texts:
        values = column_features(column)
        yield pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES), values.ravel())


@dataclass
class Discriminant:
    """Gaussians of the two classes (0 poor, 1 good) with their Cholesky factors."""

    means: np.ndarray
    inverse_factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, means: np.ndarray, covariances: np.ndarray, shrinkage: float, ridge: float) -> Discriminant:
        pooled = np.tensordot(counts / counts.sum(), covariances, axes=1)
        pooled += ridge * np.diag(np.diag(pooled)) + ridge * np.eye(len(pooled))
        factors = np.linalg.cholesky((1 - shrinkage) * covariances + shrinkage * pooled)
        log_det = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - log_det / 2)

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        logs = [c - (((x - m) @ f.T) ** 2).sum(axis=1) / 2 for m, f, c in zip(self.means, self.inverse_factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1, ridge: float = 0.01) -> Discriminant | None:
    """Fit on all rows of ``labelled`` (``features``, ``quality`` 0 or 1).

    Means and covariances are aggregated on the cluster; two rows reach the
    driver. With rows of one class only there is nothing to tell apart: None.
    """
    d = len(FEATURES)
    x = [F.col("features")[i] for i in range(d)]
    sums = [F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    stats = labelled.filter("quality in (0, 1)").groupBy("quality").agg(F.count("*").alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(x)], *sums).orderBy("quality").collect()
    if len(stats) < 2:
        return None
    covariances = np.array([[[r[f"c{min(i, j)}_{max(i, j)}"] for j in range(d)] for i in range(d)] for r in stats])
    return Discriminant.fit(np.array([float(r["n"]) for r in stats]), np.array([[r[f"m{i}"] for i in range(d)] for r in stats]), covariances, shrinkage, ridge)


def _scores(model: Discriminant | None, x: np.ndarray) -> pa.Array:
    return pa.array(np.full(len(x), 0.5) if model is None else model.posterior(x))


def quality_score(model: Discriminant | None):
    """A column function: features to the probability that a document is good (0.5 without a model)."""

    @F.arrow_udf(T.DoubleType())
    def score(features: pa.Array) -> pa.Array:
        return _scores(model, features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(FEATURES)))

    return score


def text_score(model: Discriminant | None):
    """:func:`quality_score` of texts. Describing and scoring them in one
    function takes one Python worker for each task instead of two."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield _scores(model, column_features(column))

    return score


def _held_out(key: str):
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def fit_from_labels(described: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit on the labelled rows of ``described`` (``doc_id``, ``features``) that aren't held out."""
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality is not null")
    return fit_quality(described.select("doc_id", "features").join(known, "doc_id").filter(~_held_out("doc_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model of the labelled ones; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", text_features("text").alias("features"))
    described = materialize(docs, "quality-features")
    model = fit_from_labels(described, read_table(spark, data_dir, "labels"))
    scored = described.select("doc_id", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), quality_score(model)("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier doesn't reject, columns unchanged."""
    with temporary_folder(docs.sparkSession, "quality") as folder:
        described = materialize(docs.select("doc_id", text_features("text").alias("features")), "features", folder)
        model = fit_from_labels(described, labels)
    return docs.filter(text_score(model)("text") >= GOOD_FROM)
