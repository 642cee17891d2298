"""Scores texts with a hashed maximum-entropy language model.

The model gives every word a probability from the words before it, in two
steps: a softmax over word classes, then one over the words of the class. Both
see hashed features of the context: the previous word (an n-gram), the latest
very common word before that (a skip feature that tells language and register)
and the two together.

The commonest words each belong to a class and are predicted one by one.
All other words fall into classes by their last two characters; within such a
class a word's share is its smoothed count, so words never seen have one too.

Training counts each hashed context with its outcomes over the whole corpus.
That table is as large as the number of hashed contexts allows, not as the
corpus; each step computes the gradient on the cluster, part by part.
Words are told apart by 60-bit hashes of their lower-cased bytes (A-Z only).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.text_blocks import LOWER, SPACED_WORDS, Piece, find_words, hash_spans, mix, pieces
from keyflow.session import materialize, read_table, temporary_folder

OUTCOMES = 64
SPELLINGS = 16
WORD_CLASSES = OUTCOMES - SPELLINGS
COMMON = WORD_CLASSES * OUTCOMES
CUES = 63
#: Bits of the previous word's hash that choose a class, and a word within its class.
CLASS_BITS, WORD_BITS = 8, 5
FEATURES = 1 << 14
STEPS, RATE, PRIOR = 8, 0.5, 5.0
#: Most words whose counts go to every task; rarer ones are looked up by a join.
KNOWN_WORDS = 1 << 20
#: Tasks that share a training step, and the parts in which their sums travel.
SLICES = 4
_COUNTED_AT_ONCE = 1 << 20

_END = np.uint64(1 << 60)
_U = np.uint64


@dataclass
class Tokens:
    """Words of a piece, each finished row closed by an end token: ``ids``, the
    piece's row of each (``rows``), and whether it opens its text (``opens``)."""

    ids: np.ndarray
    rows: np.ndarray
    opens: np.ndarray


def tokens_of(piece: Piece) -> Tokens:
    words, low = find_words(piece, SPACED_WORDS), LOWER[piece.data]
    last, before = low[words.ends - 1].astype(_U), low[np.maximum(words.ends - 2, words.starts)].astype(_U)
    spelling = mix(last * _U(257) + before) & _U(SPELLINGS - 1)
    ids = (hash_spans(low, words.starts, words.ends) & ~_U(SPELLINGS - 1)) | spelling
    closed = piece.rows - int(piece.unfinished)
    ids = np.insert(ids, words.of_row[1 : closed + 1], _END)
    per_row = np.diff(words.of_row) + (np.arange(piece.rows) < closed)
    opens = np.zeros(len(ids), dtype=bool)
    starts = np.cumsum(per_row) - per_row
    opens[starts[per_row > 0]] = True
    if piece.continues and len(opens):
        opens[0] = False
    return Tokens(ids, np.repeat(np.arange(piece.rows), per_row), opens)


def _tallies(values: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Distinct values with their number, summed over large stretches of the input."""
    kept, size = [], 0
    for ended, part in _with_end(values):
        if not ended:
            kept.append(part)
            size += len(part)
        if kept and (ended or size >= _COUNTED_AT_ONCE):
            ids, n = np.unique(np.concatenate(kept), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids.astype(np.int64)), pa.array(n)], ["id", "n"])
            kept, size = [], 0


def _with_end(values):
    for part in values:
        yield False, part
    yield True, None


def _pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    for batch in batches:
        yield from pieces(batch.column("text"), SPACED_WORDS)


def count_words(texts: DataFrame) -> DataFrame:
    """``id`` and ``n`` of every distinct token of the ``text`` column."""

    def count(batches):
        return _tallies(tokens_of(p).ids for p in _pieces_of(batches))

    return texts.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """What every task knows of the words: the commonest ones in order of their
    ids with their class and place in it, and which of them serve as cues."""

    ids: np.ndarray
    classes: np.ndarray
    places: np.ndarray
    cues: np.ndarray

    @classmethod
    def of_commonest(cls, ids: np.ndarray) -> Vocabulary:
        """``ids`` come by falling count; neighbours in rank go to different classes."""
        rank, order = np.arange(len(ids)), np.argsort(ids)
        cues = np.where(rank < CUES, rank + 1, 0)
        return cls(ids[order], (rank % WORD_CLASSES)[order], (rank // WORD_CLASSES)[order], cues[order])

    def look_up(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class, place in the class (-1 for words known by spelling only) and cue of each token."""
        spelling = WORD_CLASSES + (ids & _U(SPELLINGS - 1)).astype(np.int64)
        if not len(self.ids):
            return spelling, np.full(len(ids), -1), np.zeros(len(ids), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        common = self.ids[at] == ids
        return np.where(common, self.classes[at], spelling), np.where(common, self.places[at], -1), np.where(common, self.cues[at], 0)


class Contexts:
    """Turns tokens into hashed contexts, carrying the last words from piece to piece."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.last, self.cue_before, self.cue = vocabulary, _U(0), 0, 0

    def of(self, tokens: Tokens) -> tuple[np.ndarray, ...]:
        """Class and place of each token, its context for the class and for the place."""
        classes, places, cues = self.vocabulary.look_up(tokens.ids)
        n = len(cues)
        if not n:
            return classes, places, classes, places
        previous = np.concatenate([[self.last], tokens.ids[:-1]])
        previous[tokens.opens] = 0
        # the latest cue up to the word before the previous one, in the same text
        opened = np.maximum.accumulate(np.where(tokens.opens, np.arange(n), -1))
        seen = np.maximum.accumulate(np.where(cues > 0, np.arange(n), -1))
        latest = np.where(seen >= np.maximum(opened, 0), cues[np.maximum(seen, 0)], np.where(opened < 0, self.cue, 0))
        cue = np.concatenate([[self.cue_before, self.cue], latest[:-2]])[:n]
        at_start = tokens.opens.copy()
        at_start[1:] |= tokens.opens[:-1]
        cue[at_start] = 0
        self.last, self.cue = tokens.ids[-1], int(latest[-1])
        self.cue_before = int(latest[-2]) if n > 1 else self.cue_before
        hashed = mix(previous)
        of_class = _context(0, hashed & _U((1 << CLASS_BITS) - 1), cue)
        return classes, places, of_class, _context(classes + 1, hashed & _U((1 << WORD_BITS) - 1), cue)


def _context(group, previous: np.ndarray, cue: np.ndarray) -> np.ndarray:
    return (np.asarray(group, dtype=np.int64) << 16) | (previous.astype(np.int64) << 8) | cue


def count_contexts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``id`` (a context and its outcome) and ``n`` over all texts."""

    def cells(batches):
        contexts = Contexts(vocabulary)
        for piece in _pieces_of(batches):
            classes, places, of_class, of_place = contexts.of(tokens_of(piece))
            single = places >= 0
            yield np.concatenate([of_class * OUTCOMES + classes, of_place[single] * OUTCOMES + places[single]])

    def count(batches):
        return _tallies(cells(batches))

    return texts.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _features(contexts: np.ndarray) -> np.ndarray:
    """Rows of the weight table that are active in each context: the group's
    own row, then hashed rows for the previous word, the cue and both."""
    group, previous, cue = contexts >> 16, (contexts >> 8) & 255, contexts & 255
    hashed = [(group << 16 | previous) * 4 + 1, (group << 16 | cue) * 4 + 2, contexts * 4 + 3]
    free = _U(FEATURES - OUTCOMES)
    return np.stack([group, *[OUTCOMES + (mix(h.astype(_U)) % free).astype(np.int64) for h in hashed]], axis=1)


def _probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        logits += weights[features[:, k]]
    logits -= logits.max(axis=1, keepdims=True, initial=-np.inf)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _add_by_feature(rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    total = np.zeros((FEATURES, OUTCOMES))
    for k in range(features.shape[1]):
        order = np.argsort(features[:, k], kind="stable")
        sorted_ = features[order, k]
        firsts = np.flatnonzero(np.concatenate([[True], sorted_[1:] != sorted_[:-1]]))
        total[sorted_[firsts]] += np.add.reduceat(rows[order], firsts, axis=0)
    return total


def _sum_tables(tables: DataFrame) -> np.ndarray:
    """Add up weight-shaped tables that tasks return in slices."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v, dtype=np.float32) for v in table["part"].to_pylist())
        return pa.table({"slice": pa.array([table["slice"][0].as_py()], pa.int32()), "part": pa.array([total.tobytes()], pa.binary())})

    parts = tables.groupBy("slice").applyInArrow(add, "slice int, part binary").collect()
    total = np.zeros((SLICES, FEATURES // SLICES * OUTCOMES))
    for r in parts:
        total[r["slice"]] = np.frombuffer(r["part"], dtype=np.float32)
    return total.reshape(FEATURES, OUTCOMES)


def train(cells: DataFrame, steps: int = STEPS) -> np.ndarray:
    """Weights from the counted contexts (``id``, ``n``).

    Each step adds up observed minus expected counts, the gradient of the
    log-likelihood, over all parts of the table and moves every weight by its
    share of the larger of the two.
    """
    with temporary_folder(cells.sparkSession, "contexts") as folder:
        whole = materialize(cells.repartition(SLICES, F.shiftright("id", 6)), "contexts", folder)

        def totals(weights: np.ndarray | None) -> np.ndarray:
            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                got = [(b.column("id").to_numpy(), b.column("n").to_numpy()) for b in batches if b.num_rows]
                if not got:
                    return
                ids, n = (np.concatenate(c) for c in zip(*got))
                contexts, row = np.unique(ids >> 6, return_inverse=True)
                seen = np.zeros((len(contexts), OUTCOMES))
                seen[row, ids & 63] = n
                features = _features(contexts)
                if weights is not None:
                    seen = _probabilities(weights, features) * seen.sum(axis=1, keepdims=True)
                parts = _add_by_feature(seen, features).astype(np.float32).reshape(SLICES, -1)
                yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slice", "part"])

            return _sum_tables(whole.mapInArrow(add, "slice int, part binary"))

        observed = totals(None)
        weights = np.zeros((FEATURES, OUTCOMES), dtype=np.float32)
        weights[:OUTCOMES] = np.log(observed[:OUTCOMES] + 1e-6)
        for _ in range(steps):
            expected = totals(weights)
            weights += (RATE * (observed - expected) / (np.maximum(observed, expected) + PRIOR)).astype(np.float32)
    return weights


@dataclass
class LanguageModel:
    """A trained model with the counts of the most frequent words."""

    tokens: int
    distinct: int
    spelling_totals: np.ndarray
    vocabulary: Vocabulary
    weights: np.ndarray
    known_ids: np.ndarray
    known_counts: np.ndarray


def _frequent_words(words: DataFrame, at_most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and counts of the words above the lowest count that at most ``at_most`` words reach."""
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    reached = np.cumsum([r["count"] for r in levels])
    fitting = [r["level"] for r, n in zip(levels, reached) if n <= at_most]
    rows = words.filter(level >= (fitting[-1] if fitting else 1 << 20)).select("id", "n").toArrow()
    return rows["id"].to_numpy().astype(_U), rows["n"].to_numpy()


def fit(texts: DataFrame, known_words: int = KNOWN_WORDS) -> tuple[LanguageModel, DataFrame]:
    """Count the words and contexts of all texts and train on them. Returns the
    model and the written table of all word counts."""
    words = materialize(count_words(texts), "model-words")
    ids, counts = _frequent_words(words, known_words)
    order = np.lexsort((ids, -counts))[:COMMON]
    vocabulary = Vocabulary.of_commonest(ids[order])
    by_spelling = words.groupBy(F.col("id").bitwiseAND(SPELLINGS - 1).alias("s")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    n, v = np.zeros(SPELLINGS), np.zeros(SPELLINGS)
    for r in by_spelling:
        n[r["s"]], v[r["s"]] = r["n"], r["v"]
    common = (ids[order] & _U(SPELLINGS - 1)).astype(np.int64)
    rare = n - np.bincount(common, counts[order], SPELLINGS) + 0.1 * (v - np.bincount(common, minlength=SPELLINGS) + 1)
    by_id = np.argsort(ids)
    weights = train(count_contexts(texts, vocabulary))
    return LanguageModel(int(n.sum()), int(v.sum()), rare, vocabulary, weights, ids[by_id], counts[by_id]), words


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, others array<struct<id: long, times: long>>"


def _score_piece(model: LanguageModel, piece: Piece, contexts: Contexts) -> tuple[np.ndarray, ...]:
    """Per row: tokens, known ones, sums of both scores without the words that
    aren't among the frequent ones; then the rows and ids of those words."""
    tokens = tokens_of(piece)
    classes, places, of_class, of_place = contexts.of(tokens)
    distinct, which = np.unique(np.concatenate([of_class, of_place]), return_inverse=True)
    logs = np.log10(np.maximum(_probabilities(model.weights, _features(distinct)), 1e-30))
    n = len(classes)
    score = logs[which[:n], classes].astype(np.float64)
    score += np.where(places >= 0, logs[which[n:], np.maximum(places, 0)], -np.log10(model.spelling_totals[(tokens.ids & _U(SPELLINGS - 1)).astype(np.int64)]))
    ids, which = np.unique(tokens.ids, return_inverse=True)
    at = np.minimum(np.searchsorted(model.known_ids, ids), max(len(model.known_ids) - 1, 0))
    found = model.known_ids[at] == ids if len(model.known_ids) else np.zeros(len(ids), dtype=bool)
    share = np.log10(np.where(found, model.known_counts[at] if len(model.known_ids) else 0, 0) + 0.1)[which]
    found = found[which]
    share[~found] = 0
    score += np.where(places < 0, share, 0)
    sums = [np.bincount(tokens.rows, w, piece.rows) for w in (None, found, share, score)]
    return *sums, tokens.rows[~found], tokens.ids[~found]


def score_texts(docs: DataFrame, model: LanguageModel, words: DataFrame) -> DataFrame:
    """Log10 probabilities of each row's ``text``.

    Takes ``doc_id``, ``held_out`` and ``text``, and what :func:`fit` returned. Returns ``doc_id``,
    ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that
    training saw), ``train_tokens``, ``base_score`` (smoothed word counts only)
    and ``score`` (the model). A null text reads as empty; repeated rows stay.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = Contexts(model.vocabulary)
        for batch in batches:
            sums, rows, ids = np.zeros((4, batch.num_rows)), [], []
            for piece in pieces(batch.column("text"), SPACED_WORDS):
                *parts, other_rows, other_ids = _score_piece(model, piece, contexts)
                sums[:, piece.first : piece.first + piece.rows] += parts
                pairs, times = np.unique(np.stack([other_rows.astype(_U), other_ids]), axis=1, return_counts=True) if len(other_ids) else (np.zeros((2, 0), _U), np.zeros(0, np.int64))
                rows.append(pairs[0].astype(np.int64) + piece.first)
                ids.append(np.stack([pairs[1].astype(np.int64), times]))
            rows, ids = np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(ids or [np.zeros((2, 0), np.int64)], axis=1)
            others = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(ids[0]), pa.array(ids[1])], ["id", "times"]),
            )
            whole = [pa.array(s.astype(np.int64)) for s in sums[:2]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *whole, pa.array(sums[2]), pa.array(sums[3]), others], ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "others"])

    inputs = docs.select(F.col("doc_id").cast("long"), "held_out", "text")
    scored = materialize(inputs.mapInArrow(score, _SCORED).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.inline("others")).join(words, "id", "left")
    share = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1))
    by_row = rare.groupBy("row").agg(share.alias("share"), F.coalesce(F.sum(F.when(F.col("n").isNotNull(), F.col("times"))), F.lit(0)).alias("more"))
    more = F.coalesce("share", F.lit(0.0))
    every = F.log10(F.lit(model.tokens + 0.1 * (model.distinct + 1)))
    return scored.join(by_row, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of nine tenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, *fit(docs.filter(~F.col("held_out"))))
