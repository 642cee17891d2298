"""Toxicity severity by cumulative-link ordinal regression.

A text is a sparse set of terms typical of toxic documents. One weight per
term serves all severity thresholds: P(grade > k) = sigmoid(x.w - threshold_k)
with ordered thresholds, and the expected grade is the sum over k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.sampling import sample_per_class
from keyflow.llm.text_blocks import ALNUM_WORDS, LOWER, Block, blocks, find_words, hash_spans
from keyflow.session import materialize, read_table

TRAINING_TEXTS = 4000
MOST_TERMS = 2000
LEAST_EVIDENCE = 30.0
SEVERE_SHARE = 0.02

#: A term is a whole word (0) or its first so many bytes: inflected languages vary their insults' ends.
PREFIXES = (0, 4, 5, 6, 7, 8)
#: How common a term is in a text: present at all, or at least one in so many words.
ONE_IN = (0, 400, 100, 25)

SEVERITY = T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType()), T.StructField("n_terms", T.LongType())])
_FREQUENCIES = "term long, level int, in_toxic long, in_clean long"


@dataclass
class TermCounts:
    """How often terms occur in the texts of a block: ``rows`` and ``terms``
    name the pairs, ``levels`` tells which of :data:`ONE_IN` hold for each."""

    rows: np.ndarray
    terms: np.ndarray
    levels: np.ndarray
    n_words: np.ndarray
    n_hits: np.ndarray


def count_terms(block: Block, known: np.ndarray | None = None) -> TermCounts:
    """Terms of every text: all as hashes, or only the sorted hashes ``known``, as their numbers."""
    words = find_words(block, ALNUM_WORDS)
    data, of_word = LOWER[block.data], words.rows
    rows, terms, hit = [], [], np.zeros(len(of_word), dtype=bool)
    for length in PREFIXES:
        fits = np.flatnonzero(words.ends - words.starts > length)
        starts = words.starts[fits]
        hashes = hash_spans(data, starts, starts + length if length else words.ends[fits]) ^ np.uint64(length)
        if known is not None:
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            found = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
            fits, hashes = fits[found], at[found].astype(np.uint64)
            hit[fits] = True
        rows.append(of_word[fits])
        terms.append(hashes)
    rows, terms = np.concatenate(rows), np.concatenate(terms)
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    counts, n_words = np.diff(np.append(first, len(rows))), np.diff(words.of_row)
    rows = rows[first]
    levels = np.column_stack([counts * (one_in or n_words[rows]) >= n_words[rows] for one_in in ONE_IN])
    return TermCounts(rows, terms[first], levels, n_words, np.bincount(of_word[hit], minlength=block.rows))


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
        for block in blocks(batch.column("text")):
            found = count_terms(block)
            terms, at = np.unique(found.terms, return_inverse=True)
            bad = toxic[block.first + found.rows]
            for level in range(len(ONE_IN)):
                has = found.levels[:, level]
                counts = [np.bincount(at[has & which], minlength=len(terms)) for which in (bad, ~bad)]
                some = counts[0] > 0
                some |= counts[1] > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[some].view(np.int64)), pa.array(np.full(some.sum(), level, dtype=np.int32)), pa.array(counts[0][some]), pa.array(counts[1][some])],
                    ["term", "level", "in_toxic", "in_clean"],
                )


def toxic_terms(sample: DataFrame) -> np.ndarray:
    """Hashes, sorted, of the terms that toxic texts of ``sample`` (``text``,
    ``toxic``) hold significantly more often: a log-likelihood ratio of at
    least :data:`LEAST_EVIDENCE`, the :data:`MOST_TERMS` strongest at most."""
    totals = sample.agg(F.sum(F.col("toxic")).alias("bad"), F.sum(1 - F.col("toxic")).alias("fine")).first()
    if not totals["bad"] or not totals["fine"]:
        return np.zeros(0, np.uint64)
    bad, fine = F.lit(float(totals["bad"])), F.lit(float(totals["fine"]))
    counts = sample.mapInArrow(_document_frequencies, _FREQUENCIES).groupBy("term", "level").agg(F.sum("in_toxic").alias("a"), F.sum("in_clean").alias("b"))
    expected = (F.col("a") + F.col("b")) / (bad + fine)
    part = lambda n, of: F.when(n > 0, n * F.ln(n / (of * expected))).otherwise(0.0)
    gain = 2 * (part(F.col("a"), bad) + part(F.col("b"), fine))
    typical = counts.filter((F.col("a") / bad > 4 * F.col("b") / fine) & (gain >= LEAST_EVIDENCE))
    strongest = typical.groupBy("term").agg(F.max(gain).alias("gain")).orderBy(F.desc("gain"), "term").limit(MOST_TERMS)
    return np.sort(strongest.select("term").toArrow()["term"].to_numpy().view(np.uint64))


@dataclass
class OrdinalModel:
    """One weight per term, and ascending thresholds between the grades."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each k, from scores x.w."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds, -500, 500)))


def fit_ordinal(texts: np.ndarray, features: np.ndarray, size: int, grades: np.ndarray, terms: np.ndarray, penalty: float = 0.0002, steps: int = 1500, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood of the cumulative logit model with an L2 penalty.

    Text ``texts[i]`` has feature ``features[i]`` of ``size``; ``grades`` has
    each text's grade, 0 to K. Thresholds are a first
    value and positive gaps, so they stay ordered. Adam over all rows.
    """
    levels = max(int(grades.max()), 1) if len(grades) else 1
    shares = np.clip([(grades > k).mean() if len(grades) else 0.5 for k in range(levels)], 1e-3, 1 - 1e-3)
    cuts = np.log((1 - shares) / shares)
    raw = np.concatenate([np.zeros(size), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.05))])
    first, second, d = np.zeros_like(raw), np.zeros_like(raw), size
    for step in range(1, steps + 1 if len(grades) else 1):
        gaps = np.exp(raw[d + 1 :])
        cuts = raw[d] + np.concatenate([[0.0], np.cumsum(gaps)])
        above = 1 / (1 + np.exp(-np.clip(np.bincount(texts, weights=raw[features], minlength=len(grades))[:, None] - cuts, -500, 500)))
        edges = np.column_stack([np.ones(len(grades)), above, np.zeros(len(grades))])
        slopes = edges * (1 - edges)
        rows = np.arange(len(grades))
        mass = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        by_score = -(slopes[rows, grades] - slopes[rows, grades + 1]) / mass / len(grades)
        by_cut = np.zeros(levels)
        for k in range(levels):
            by_cut[k] = ((grades == k + 1) * slopes[:, k + 1] / mass - (grades == k) * slopes[:, k + 1] / mass).sum() / len(grades)
        by_gap = gaps * np.cumsum(by_cut[::-1])[::-1][1:]
        gradient = np.concatenate([np.bincount(features, weights=by_score[texts], minlength=size) + penalty * raw[:d], [by_cut.sum()], by_gap])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        raw -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(terms, raw[:d], raw[d] + np.concatenate([[0.0], np.cumsum(np.exp(raw[d + 1 :]))]))


def _feature_numbers(found: TermCounts) -> tuple[np.ndarray, np.ndarray]:
    """Block row and feature number (term by level) of all that holds."""
    pair, level = np.nonzero(found.levels)
    return found.rows[pair], found.terms[pair].astype(np.int64) * len(ONE_IN) + level


def text_terms(terms: np.ndarray):
    """A column function: the features of a text and the share of its words that match ``terms``."""

    @F.arrow_udf(T.StructType([T.StructField("features", T.ArrayType(T.IntegerType())), T.StructField("share", T.DoubleType())]))
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            n, share, features = np.zeros(len(column), dtype=np.int32), np.zeros(len(column)), [np.zeros(0, np.int64)]
            for block in blocks(column):
                found = count_terms(block, terms)
                rows, numbers = _feature_numbers(found)
                order = np.argsort(rows, kind="stable")
                features.append(numbers[order])
                part = slice(block.first, block.first + block.rows)
                n[part] = np.bincount(rows, minlength=block.rows)
                share[part] = found.n_hits / np.maximum(found.n_words, 1)
            values = np.concatenate(features).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), values)
            yield pa.StructArray.from_arrays([lists, pa.array(share)], ["features", "share"])

    return find


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_TEXTS, severe_share: float = SEVERE_SHARE) -> OrdinalModel:
    """Learn from about ``per_class`` toxic and as many clean texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1), or also ``grade`` (0 to K). Labels are sampled before
    their texts are looked up, so that join moves no texts. Without grades, clean texts are grade 0, toxic ones 1,
    and those with a ``severe_share`` of toxic words 2.
    """
    graded = "grade" in labels.columns
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic", *["grade"] * graded)
    chosen = sample_per_class(known, "toxic", "doc_id", per_class)
    texts = docs.filter("text is not null").select("doc_id", "text")
    sample = materialize(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-sample")
    terms = toxic_terms(sample.select("text", "toxic"))
    rows = sample.select("toxic", text_terms(terms)("text").alias("t"), *["grade"] * graded).select("*", "t.*").drop("t").toArrow()
    lists = rows["features"].combine_chunks()
    texts = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    grades = rows["grade"].to_numpy().astype(np.int64) if graded else toxic * (1 + (rows["share"].to_numpy() >= severe_share))
    return fit_ordinal(texts, lists.flatten().to_numpy().astype(np.int64), len(terms) * len(ONE_IN), grades, terms)


def severity_of(model: OrdinalModel):
    """A column function: text to ``severity`` (expected grade), ``grade``
    (the highest that is likelier than not) and ``n_terms``, the number of
    words that match toxic terms. Null and empty texts count as without any."""

    @F.arrow_udf(SEVERITY)
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sums, n = np.zeros(len(column)), np.zeros(len(column), dtype=np.int64)
            for block in blocks(column):
                found = count_terms(block, model.terms)
                rows, numbers = _feature_numbers(found)
                part = slice(block.first, block.first + block.rows)
                sums[part] = np.bincount(rows, weights=model.weights[numbers], minlength=block.rows)
                n[part] = found.n_hits
            above = model.above(sums)
            yield pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array((above > 0.5).sum(axis=1).astype(np.int32)), pa.array(n)], ["severity", "grade", "n_terms"])

    return score


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document (0 clean to 2 severe), learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").select("doc_id", "toxic"))
    scored = docs.select("doc_id", severity_of(model)("text").alias("s")).select("doc_id", "s.*")
    return scored.select("doc_id", (F.col("grade") > 0).alias("toxic"), "severity", "grade", "n_terms")
