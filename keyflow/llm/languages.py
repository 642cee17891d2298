"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts (up to three bytes long) holds how
often each next byte followed. A text costs, per language, the code length
that a compressor with these frozen statistics would need: the longest known
context predicts the next byte, and where the byte is new there, an escape is
paid and the next shorter context is asked. The cheapest language wins.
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
from keyflow.llm.text_blocks import Block, blocks
from keyflow.session import read_table

LONGEST = 4  # bytes of the longest context and the byte that follows
UNDETERMINED = "und"
TRAINING_TEXTS = 2000

PREDICTION = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
_GRAMS = T.StructType([T.StructField("lang", T.StringType()), T.StructField("gram", T.LongType()), T.StructField("n", T.LongType())])


def _grams(block: Block) -> np.ndarray:
    """For each byte, the last :data:`LONGEST` bytes up to it as one number.
    A text starts after line feeds."""
    data = block.data.astype(np.uint32)
    out = data.copy()
    starts = block.bounds[:-1][np.diff(block.bounds) > 0]
    for back in range(1, LONGEST):
        before = np.full(len(data), 10, dtype=np.uint32)
        before[back:] = data[:-back]
        for i in range(back):
            at = starts + i
            before[at[at < len(data)]] = 10
        out |= before << np.uint32(8 * back)
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
        for block in blocks(batch.column("text")):
            lang = np.repeat(codes[block.first : block.first + block.rows], np.diff(block.bounds))
            keys, n = np.unique(lang << np.uint64(32) | _grams(block), return_counts=True)
            names = langs.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([names, pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])


@dataclass
class ContextTrees:
    """Code lengths in bits of a byte after its context, for all languages.

    ``index[k]`` leads from a known run of k bytes and a next byte to the known
    run of k + 1 bytes (0: unknown); ``cost[k]`` has the code length of the
    last byte of each known run, ``escape[k]`` what it costs to give up on a
    run as a context.
    """

    languages: list[str]
    classes: np.ndarray
    index: list[np.ndarray]
    cost: list[np.ndarray]
    escape: list[np.ndarray]

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, counts: np.ndarray) -> ContextTrees:
        """``grams``: distinct runs of :data:`LONGEST` bytes; ``counts``: how often each language has them."""
        classes = np.zeros(256, dtype=np.int64)
        seen = np.unique(np.concatenate([(grams >> (8 * k)) & 0xFF for k in range(LONGEST)]))
        classes[seen] = np.arange(1, len(seen) + 1)
        width, n_lang = len(seen) + 1, len(languages)
        index, cost, escape = [], [np.full((1, n_lang), 8.0)], []
        contexts = np.zeros(1, dtype=np.int64)
        for order in range(1, LONGEST + 1):
            runs, of = np.unique(grams & ((1 << 8 * order) - 1), return_inverse=True)
            seen_n = np.zeros((len(runs), n_lang))
            np.add.at(seen_n, of, counts)
            context = np.searchsorted(contexts, runs >> 8)
            total, kinds = np.zeros((len(contexts), n_lang)), np.zeros((len(contexts), n_lang))
            np.add.at(total, context, seen_n)
            np.add.at(kinds, context, seen_n > 0)
            known = total > 0
            give_up = np.where(known, -np.log2(np.where(known, kinds, 1) / np.where(known, total + kinds, 1)), 0.0)
            if order == 1:
                shorter = np.full((len(runs), n_lang), 8.0)
            else:
                shorter = cost[-1][np.searchsorted(last_runs, runs & ((1 << 8 * (order - 1)) - 1)) + 1]
            direct = -np.log2(np.where(seen_n > 0, seen_n, 1) / np.where(seen_n > 0, (total + kinds)[context], 1))
            bits = np.where(seen_n > 0, direct, give_up[context] + shorter)
            table = np.zeros((len(contexts) + (order > 1), width), dtype=np.int32)
            table[context + (order > 1), classes[runs & 0xFF]] = np.arange(1, len(runs) + 1)
            index.append(table)
            escape.append(np.vstack([np.zeros((1, n_lang)), give_up]) if order > 1 else give_up)
            cost.append(np.vstack([np.zeros((1, n_lang)), bits]))
            # a run is a context by its own bytes, the newest lowest
            contexts, last_runs = runs, runs
        return cls(languages, classes, index, [c.astype(np.float32) for c in cost], [e.astype(np.float32) for e in escape])

    def bits(self, block: Block) -> np.ndarray:
        """Code length of each row of the block in each language."""
        out = np.zeros((block.rows, len(self.languages)))
        if not len(block.data):
            return out
        grams = _grams(block)
        byte = [self.classes[(grams >> np.uint32(8 * k)) & np.uint32(0xFF)] for k in range(LONGEST)]
        total = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        open_ = np.arange(len(grams))
        for order in range(LONGEST, 0, -1):
            context = np.zeros(len(open_), dtype=np.int64)
            for k in range(order - 1, 0, -1):
                found = self.index[order - 1 - k][context, byte[k][open_]]
                context = np.where((context > 0) | (k == order - 1), found, 0)
            run = self.index[order - 1][context, byte[0][open_]]
            hit = (run > 0) & ((context > 0) | (order == 1))
            total[open_[hit]] += self.cost[order][run[hit]]
            open_, context = open_[~hit], context[~hit]
            if not len(open_):
                break
            total[open_] += self.escape[order - 1][context]
        total[open_] += 8.0
        filled = np.diff(block.bounds) > 0
        out[filled] = np.add.reduceat(total, block.bounds[:-1][filled], axis=0, dtype=np.float64)
        return out


def fit_languages(texts: DataFrame, per_language: int = TRAINING_TEXTS) -> ContextTrees | None:
    """Count byte contexts of about ``per_language`` texts of every language.

    ``texts`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or
    language teach nothing. Without any rows there is no model: None.
    """
    known = texts.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sample = sample_per_class(known, "lang", "doc_id", per_language).select("lang", "text")
    counted = sample.mapInArrow(_count_grams, _GRAMS).groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return None
    languages = sorted(counted["lang"].unique().to_pylist())
    grams, at = np.unique(counted["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at, np.searchsorted(languages, counted["lang"].to_numpy())] = counted["n"].to_numpy()
    return ContextTrees.build(languages, grams, counts)


def language_of(model: ContextTrees | None):
    """A column function: text to ``lang_pred`` and its probability ``score``.

    The probability compares the code lengths of the languages. Null texts,
    texts without a letter and every text without a model are ``und`` at 0.
    """

    @F.arrow_udf(PREDICTION)
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            best, score = np.full(len(column), -1), np.zeros(len(column))
            for block in blocks(column) if model else ():
                bits = model.bits(block)
                rows = slice(block.first, block.first + block.rows)
                best[rows] = bits.argmin(axis=1)
                score[rows] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
            names = pa.array(model.languages if model else [], pa.string()).take(pa.array(best, mask=best < 0))
            yield pa.StructArray.from_arrays([names, pa.array(score)], ["lang_pred", "score"])

    def column(text):
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
        has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
        return F.when(has_letter, predict(text)).otherwise(nothing)

    return column


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(model)("text").alias("p")).select("doc_id", "held_out", "p.*")
