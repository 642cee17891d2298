"""Find benchmark items in training documents with a positional inverted index.

The index keeps, for each part of the corpus, where every word stands. A
phrase is looked up from its rarest word: each of that word's places says
where the others would have to stand, and the next rarer list strikes out the
places that don't fit. Allowing each word a few places of slack gives
proximity matches in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.text_blocks import ALNUM_WORDS, LOWER, blocks, find_words, hash_spans
from keyflow.operators.joins import split_by_match
from keyflow.session import materialize, read_table, temporary_folder

PHRASE_WORDS = 13
SLACK = 2
ONE_WORD_IN = 20
WORDS_PER_PART = 750_000
ITEM_BYTES_PER_BLOCK = 4 << 20
PLACES_AT_ONCE = 1 << 20

_INDEX = "doc_ids array<long>, keys array<long>, bounds binary, terms binary, lists binary, places binary"
_MATCHES = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("starts", T.ArrayType(T.IntegerType())),
    T.StructField("ends", T.ArrayType(T.IntegerType())),
    T.StructField("near", T.BooleanType()),
])


def row_key(key: str = "doc_id", text: str = "text") -> Column:
    """Names a document by its id and text; only equal rows share it."""
    return F.xxhash64(key, text)


def _word_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, words per row and word hashes of each block of a text column."""
    for block in blocks(column):
        words = find_words(block, ALNUM_WORDS)
        yield block.first, np.diff(words.of_row), hash_spans(LOWER[block.data], words.starts, words.ends)


def _pack(values: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes ahead, then all second ones and so
    on. The upper bytes are mostly zeros, which then take no space on disk."""
    return values.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel().astype(np.int64)


def _invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, hashes, first, ready = [], [], 0, 0
        for start, n, found in _word_hashes(batch.column("text")):
            counts.append(n)
            hashes.append(found)
            ready += len(found)
            end = start + len(n)
            if ready >= WORDS_PER_PART or end == batch.num_rows:
                words = np.concatenate(hashes)
                places = np.argsort(words, kind="stable").astype(np.int32)
                terms, lists = np.unique(words[places], return_index=True)
                bounds = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
                parts = [pa.array([x], pa.binary()) for x in (bounds.astype(np.int32).tobytes(), terms.tobytes(), _pack(np.append(lists, len(words))), _pack(places))]
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([pa.array([rows.column(c).to_pylist()], pa.list_(pa.int64())) for c in ("doc_id", "key")] + parts, ["doc_ids", "keys", "bounds", "terms", "lists", "places"])
                counts, hashes, first, ready = [], [], end, 0


def build_index(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Postings of every word of ``docs`` (``doc_id``, ``text``), about a million
    words to a row, written to ``folder`` or else the shared folder. Null texts
    have no words."""
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text")
    return materialize(rows.mapInArrow(_invert, _INDEX), "word-index", folder)


@dataclass
class Phrases:
    """The distinct phrases of all items. Their words are places in
    ``vocabulary``, the hashes of all words; what stands beyond a phrase's length
    has no meaning. Phrase i stands in the items ``holders[first[i]:first[i + 1]]``."""

    items: list[str]
    holders: np.ndarray
    first: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(cls, items: pa.Table, width: int) -> Phrases:
        """Every ``width`` consecutive words of each item, or all words of a shorter one."""
        table = items.combine_chunks()
        of_item, rows = [], []
        text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
        for first, counts, hashes in _word_hashes(text):
            ends = np.cumsum(counts)
            for i, (n, end) in enumerate(zip(counts.tolist(), ends.tolist())):
                for start in range(end - n, max(end - width, end - n) + 1 if n else 0):
                    rows.append(hashes[start : min(start + width, end)])
                    of_item.append(first + i)
        words = np.zeros((len(rows), width), dtype=np.uint64)
        for i, row in enumerate(rows):
            words[i, : len(row)] = row
        vocabulary, places = np.unique(words, return_inverse=True)
        lengths = np.array([len(r) for r in rows], dtype=np.int64)
        distinct, number = np.unique(np.column_stack([places.reshape(words.shape), lengths]), axis=0, return_inverse=True)
        held = np.unique(np.column_stack([number.ravel(), np.array(of_item, dtype=np.int64)]), axis=0)
        first = np.searchsorted(held[:, 0], np.arange(len(distinct) + 1))
        return cls(table["item_id"].to_pylist(), held[:, 1], first, vocabulary, distinct[:, :-1].astype(np.int32), distinct[:, -1])


def _look_up(phrases: Phrases, part: dict, slack: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Document, phrase, first word and exactness of each match in one part of the
    index, for some phrases at a time: about :data:`PLACES_AT_ONCE` places are tried at once."""
    terms, lists = np.frombuffer(part["terms"], np.uint64), _unpack(part["lists"])
    places, bounds = _unpack(part["places"]), np.frombuffer(part["bounds"], np.int32).astype(np.int64)
    if not len(terms) or not len(phrases.words):
        return
    width, n_words = phrases.words.shape[1], int(bounds[-1])
    known = np.minimum(np.searchsorted(terms, phrases.vocabulary), len(terms) - 1)
    occurrences = np.where(terms[known] == phrases.vocabulary, lists[known + 1] - lists[known], 0)
    used = np.arange(width) < phrases.lengths[:, None]
    # a phrase can stand here only if all of its words do
    candidates = np.flatnonzero(((occurrences > 0)[phrases.words] | ~used).all(axis=1))
    fewest = np.where(used[candidates], occurrences[phrases.words[candidates]], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
    # the lists of all words, one after the other: a place in a word's list is one number
    keys = np.repeat(np.arange(len(terms)), np.diff(lists)) * n_words + places
    for alive in np.split(candidates, np.flatnonzero(np.diff(np.cumsum(fewest) // PLACES_AT_ONCE)) + 1):
        words = phrases.words[alive]
        term, sizes = known[words], np.where(used[alive], occurrences[words], np.iinfo(np.int64).max)
        order = np.argsort(sizes, axis=1, kind="stable")
        rarest = term[np.arange(len(alive)), order[:, 0]]
        n = lists[rarest + 1] - lists[rarest]
        at = np.repeat(lists[rarest] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        which = np.repeat(np.arange(len(alive)), n)
        starts = places[at] - order[which, 0]
        doc = np.searchsorted(bounds, places[at], side="right") - 1
        exact = np.ones(len(which), dtype=bool)
        fits = (starts >= bounds[doc]) & (starts + phrases.lengths[alive[which]] <= bounds[doc + 1])
        for rank in range(1, width):
            which, starts, doc, exact = which[fits], starts[fits], doc[fits], exact[fits]
            column = order[which, rank]
            in_use = column < phrases.lengths[alive[which]]
            base, expected = term[which, column] * n_words, starts + column
            low, high = np.maximum(expected - slack, bounds[doc]), np.minimum(expected + slack, bounds[doc + 1] - 1)
            found = keys[np.minimum(np.searchsorted(keys, base + low), len(keys) - 1)]
            fits = ~in_use | (found >= base + low) & (found <= base + high)
            there = keys[np.minimum(np.searchsorted(keys, base + expected), len(keys) - 1)] == base + expected
            exact &= ~in_use | there
        yield doc[fits], alive[which[fits]], starts[fits] - bounds[doc[fits]], exact[fits]


def _covered(phrases: Phrases, doc: np.ndarray, phrase: np.ndarray, starts: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Matches of one phrase that touch, put together: rows of document, phrase,
    start and end. A phrase with near matches only has one row whose start is -1."""
    order = np.lexsort((starts, phrase, doc, ~exact))
    doc, phrase, starts, exact = doc[order], phrase[order], starts[order], exact[order]
    ends = starts + phrases.lengths[phrase]
    new = np.ones(len(doc), dtype=bool)
    same = (doc[1:] == doc[:-1]) & (phrase[1:] == phrase[:-1]) & (exact[1:] == exact[:-1])
    new[1:] = ~same | exact[1:] & (starts[1:] > ends[:-1])
    lasts = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1) if len(doc) else np.zeros(0, np.int64)
    return np.column_stack([doc[new], phrase[new], np.where(exact[new], starts[new], -1), np.where(exact[new], ends[lasts], -1)])


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Union of intervals that ascend by start."""
    reach = np.maximum.accumulate(ends)
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new].tolist(), reach[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()


def find_phrases(index: DataFrame, phrases: Phrases, slack: int = SLACK) -> DataFrame:
    """Where documents hold the phrases of items: a row per document and item
    with the word ranges covered by exact matches; ``near`` if there are only
    matches with words up to ``slack`` places off."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                found = [_covered(phrases, *matches) for matches in _look_up(phrases, part, slack)]
                doc, phrase, starts, ends = np.concatenate([np.zeros((0, 4), np.int64), *found]).T
                # every item that holds the phrase
                n = phrases.first[phrase + 1] - phrases.first[phrase]
                item = phrases.holders[np.repeat(phrases.first[phrase] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
                doc, starts, ends = (np.repeat(x, n) for x in (doc, starts, ends))
                order = np.lexsort((starts, item, doc))
                doc, item, starts, ends = (x[order] for x in (doc, item, starts, ends))
                edges = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]), [True]])) if len(doc) else [0]
                out = []
                for a, b in zip(edges[:-1], edges[1:]):
                    hit = starts[a:b] >= 0
                    low, high = _runs(starts[a:b][hit], ends[a:b][hit]) if hit.any() else ([], [])
                    out.append({"key": part["keys"][doc[a]], "item_id": phrases.items[item[a]], "starts": low, "ends": high, "near": not hit.any()})
                if out:
                    yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("key", pa.int64()), ("item_id", pa.string()), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("near", pa.bool_())]))

    return index.mapInArrow(search, _MATCHES)


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int = PHRASE_WORDS, one_in: int = ONE_WORD_IN) -> DataFrame:
    """How much of each document stands in ``items`` (``item_id``, ``text``).

    Returns ``doc_id``, ``key`` (see :func:`row_key`), ``n_words``, ``n_hit``
    (words inside an exact phrase), ``items`` and ``near_items`` (sorted ids of
    items with exact and with only near matches) and ``contaminated``: at
    least one word in ``one_in`` is hit. Items visit the index in blocks
    of about 4 MB of text. Documents and items without words match nothing.
    """
    with temporary_folder(docs.sparkSession, "benchmark-overlap") as folder:
        found = _overlap(build_index(docs, folder), items, width, one_in, folder)
        return materialize(found, "benchmark-overlap")


def _overlap(index: DataFrame, items: DataFrame, width: int, one_in: int, folder: str) -> DataFrame:
    asked = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    n_blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES_PER_BLOCK
    for number in range(n_blocks):
        block = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number)
        find_phrases(index, Phrases.cut(block.toArrow(), width)).write.parquet(f"{folder}/matches/{number}")
    found = index.sparkSession.read.schema(_MATCHES).parquet(*[f"{folder}/matches/{n}" for n in range(n_blocks)])
    by_doc = found.groupBy("key").agg(
        F.array_sort(F.flatten(F.collect_list(F.arrays_zip("starts", "ends")))).alias("runs"),
        F.array_sort(F.collect_set(F.when(~F.col("near"), F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("near"), F.col("item_id")))).alias("near_items"),
    )
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).alias("to"), F.lit(0).alias("n")),
        lambda s, r: F.struct(F.greatest(s["to"], r["ends"]).alias("to"), (s["n"] + F.greatest(F.lit(0), r["ends"] - F.greatest(s["to"], r["starts"]))).alias("n")),
        lambda s: s["n"].cast("long"),
    )
    hits = by_doc.select("key", covered.alias("n_hit"), "items", "near_items")
    none = F.array().cast("array<string>")
    rows = index.select(F.explode(F.arrays_zip("doc_ids", "keys", _words_per_doc("bounds").alias("n_words"))).alias("d"))
    rows = rows.select(F.col("d.doc_ids").alias("doc_id"), F.col("d.keys").alias("key"), F.col("d.n_words").alias("n_words")).join(hits, "key", "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.select(
        "doc_id", "key", "n_words", n_hit.alias("n_hit"), F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
        ((n_hit > 0) & (one_in * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def _words_per_doc(bounds: pa.Array) -> pa.Array:
    return pa.array([np.diff(np.frombuffer(b, np.int32)).astype(np.int64) for b in bounds.to_pylist()], pa.list_(pa.int64()))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated", F.size("near_items").cast("long").alias("n_near_items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold less of the benchmark than the limit, columns unchanged."""
    bad = benchmark_overlap(docs.select("doc_id", "text"), items).filter("contaminated").select(F.col("key").alias("bad_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), row_key().alias("row_key"))
    clean, likely = split_by_match(keyed, "row_key", bad, "bad_key")
    return clean.union(likely.join(bad, F.col("row_key") == F.col("bad_key"), "left_anti")).select("row.*")
