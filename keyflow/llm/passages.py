"""Remove passages that repeat across a corpus.

A window of 50 words rolls over the lines of a document, and the line with the
smallest hash in it starts a chunk. These cuts depend on the lines around them
alone, so an insertion moves only those nearby, and every passage of 50 words or
more is cut at the same line wherever it stands. Chunks whose first line starts
another chunk elsewhere are candidates; only around them are runs of lines
compared, to find the true ends of what repeats. Such runs are removed
everywhere but at their first place, after the lines behind equal hashes were
compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.text_blocks import LINES, SPACED_WORDS, Block, blocks, find_words, hash_runs, hash_spans
from keyflow.operators.joins import split_by_match
from keyflow.session import materialize, read_table, temporary_folder

LEAST_WORDS = 50

_PROFILE = T.StructType([T.StructField("lines", T.BinaryType()), T.StructField("words", T.BinaryType()), T.StructField("starts", T.ArrayType(T.LongType()))])
_RUNS = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_LINES = T.ArrayType(T.StructType([T.StructField("hash", T.LongType()), T.StructField("line", T.BinaryType())]))
_CLEANED = T.StructType([T.StructField("text", T.StringType()), T.StructField("removed_lines", T.LongType()), T.StructField("removed_words", T.LongType())])


class _Lines:
    """Non-empty lines of a block: byte spans, hashes, word counts, bounds by row."""

    def __init__(self, block: Block):
        found, words = find_words(block, LINES), find_words(block, SPACED_WORDS)
        self.starts, self.ends, self.of_row = found.starts, found.ends, found.of_row
        self.hashes = hash_spans(block.data, found.starts, found.ends)
        self.n_words = np.searchsorted(words.starts, found.ends) - np.searchsorted(words.starts, found.starts)


def _least_runs(of_row: np.ndarray, n_words: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest runs of ``least_words`` that start or
    end at each line, inside its row. Together they cover every line of any
    passage of that many words."""
    words = np.concatenate([[0], np.cumsum(n_words)])
    n_lines = np.diff(of_row)
    line, low, high = np.arange(len(n_words)), np.repeat(of_row[:-1], n_lines), np.repeat(of_row[1:], n_lines)
    last = np.searchsorted(words, words[:-1] + least_words)
    first = np.searchsorted(words, words[1:] - least_words, side="right") - 1
    ahead, back = last <= high, first >= low
    both = np.concatenate([line[ahead], first[back]]) * len(words) + np.concatenate([last[ahead], line[back] + 1])
    return np.divmod(np.unique(both), len(words))


def _chunk_starts(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The line with the smallest hash in each run, the first of equal ones."""
    best, out = np.arange(len(hashes)), np.zeros(len(first), np.int64)
    smaller = lambda a, b: np.where(hashes[b] < hashes[a], b, a)
    size, longest = 1, int((last - first).max(initial=0))
    while size <= longest:
        # best[i] is the smallest of the ``size`` lines from i; two such stretches cover a run
        fits = np.flatnonzero((last - first >= size) & (last - first < 2 * size))
        out[fits] = smaller(best[first[fits]], best[last[fits] - size])
        best = smaller(best[:-size], best[size:])
        size *= 2
    return out


def line_profile(least_words: int):
    """A column function: text to the hashes and word counts of its lines, and
    the hash of the first line of each chunk."""

    @F.arrow_udf(_PROFILE)
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            hashes, words, starts = [], [], []
            for block in blocks(column):
                lines = _Lines(block)
                at = np.unique(_chunk_starts(lines.hashes, *_least_runs(lines.of_row, lines.n_words, least_words)))
                cuts, n_words = np.searchsorted(at, lines.of_row), lines.n_words.astype(np.int32)
                for i, (a, b) in enumerate(zip(lines.of_row[:-1], lines.of_row[1:])):
                    hashes.append(lines.hashes[a:b].tobytes())
                    words.append(n_words[a:b].tobytes())
                    starts.append(lines.hashes[at[cuts[i] : cuts[i + 1]]].view(np.int64))
            yield pa.StructArray.from_arrays([pa.array(hashes, pa.binary()), pa.array(words, pa.binary()), pa.array(starts, pa.list_(pa.int64()))], _PROFILE.names)

    return cut


def candidate_runs(least_words: int):
    """A column function: line hashes, word counts and the chunk starts that
    occur elsewhere too, to the shortest runs of ``least_words`` cut there."""

    @F.arrow_udf(_RUNS)
    def list_runs(lines: pa.Array, words: pa.Array, repeated: pa.Array) -> pa.Array:
        hashes = np.frombuffer(b"".join(lines.to_pylist()), dtype=np.uint64)
        n_words = np.frombuffer(b"".join(words.to_pylist()), dtype=np.int32).astype(np.int64)
        of_row = np.concatenate([[0], np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False) // 8)]).astype(np.int64)
        first, last = _least_runs(of_row, n_words, least_words)
        use = np.isin(hashes[_chunk_starts(hashes, first, last)].view(np.int64), repeated.flatten().to_numpy(zero_copy_only=False))
        first, last = first[use], last[use]
        row = np.searchsorted(of_row, first, side="right") - 1
        values = [hash_runs(hashes, first, last).view(np.int64), (first - of_row[row]).astype(np.int32), (last - of_row[row]).astype(np.int32)]
        runs = pa.StructArray.from_arrays([pa.array(v) for v in values], ["hash", "start", "end"])
        return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(of_row))).astype(np.int32), runs)

    return list_runs


def _marked(runs: list[dict] | None, n: int, also_first: bool) -> np.ndarray:
    marks = np.zeros(n, dtype=bool)
    for run in runs or ():
        if also_first or not run["first"]:
            marks[run["start"] : run["end"]] = True
    return marks


@F.arrow_udf(_LINES)
def repeated_lines(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Hash and bytes of every line in the repeated ``runs`` of each text."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    listed = runs.to_pylist()
    for block in blocks(texts):
        lines = _Lines(block)
        for i in range(block.rows):
            if listed[block.first + i]:
                a, b = lines.of_row[i : i + 2]
                for k in (np.flatnonzero(_marked(listed[block.first + i], b - a, True)) + a).tolist():
                    out[block.first + i].append({"hash": int(lines.hashes[k].astype(np.int64)), "line": block.data[lines.starts[k] : lines.ends[k]].tobytes()})
    return pa.array(out, pa.list_(pa.struct([("hash", pa.int64()), ("line", pa.binary())])))


def without_runs(least_words: int, clashing: list[int]):
    """A column function: text and repeated runs to the text without them.

    Adjoining runs of fewer than ``least_words`` words stay, as do lines whose
    hash is in ``clashing``. A text that loses nothing is returned as it is.
    """

    @F.arrow_udf(_CLEANED)
    def clean(texts: pa.Array, runs: pa.Array) -> pa.Array:
        listed, out = runs.to_pylist(), texts.to_pylist()
        n_lines, n_words = np.zeros(len(out), np.int64), np.zeros(len(out), np.int64)
        doubtful = np.array(clashing, dtype=np.int64).view(np.uint64)
        for block in blocks(texts):
            lines = _Lines(block)
            for i in range(block.rows):
                at = block.first + i
                if not listed[at]:
                    continue
                a, b = lines.of_row[i : i + 2]
                gone = _marked(listed[at], b - a, False) & ~np.isin(lines.hashes[a:b], doubtful)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(np.int8), [0]]))).reshape(-1, 2)
                kept, place = [], int(block.bounds[i])
                for first, last in edges:
                    words = int(lines.n_words[a + first : a + last].sum())
                    if words >= least_words:
                        kept.append(block.data[place : lines.starts[a + first]].tobytes())
                        place = int(lines.starts[a + last]) if a + last < b else int(block.bounds[i + 1])
                        n_lines[at] += last - first
                        n_words[at] += words
                if kept:
                    out[at] = (b"".join(kept) + block.data[place : block.bounds[i + 1]].tobytes()).decode("utf-8", "replace")
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(n_lines), pa.array(n_words)], ["text", "removed_lines", "removed_words"])

    return clean


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove repeated passages of at least ``least_words`` words.

    Returns a row per document: ``row`` (the document as a struct) and
    ``cleaned`` (``text``, ``removed_lines``, ``removed_words``). The place with
    the smallest ``doc_id`` keeps a passage; rows equal in id and text count as
    one place and are treated alike. Null and empty texts stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    place = F.struct("doc_id", "key", "start")
    with temporary_folder(docs.sparkSession, "line-chunks") as folder:
        # generated columns: a filter on them doesn't run the Python function again, in a second worker
        profiles = rows.select(F.col("doc_id").cast("long"), "key", F.inline(F.array(line_profile(least_words)("text"))))
        profiles = materialize(profiles.filter(F.size("starts") > 0), "line-profiles", folder)
        chunks = profiles.select(F.col("key").alias("chunk_key"), F.explode("starts").alias("start"))
        common = chunks.groupBy("start").count().filter("count > 1").select(F.col("start").alias("common"))
        candidates = chunks.join(common, F.col("start") == F.col("common")).groupBy("chunk_key").agg(F.collect_set("common").alias("common"))
        listed = profiles.join(candidates, F.col("key") == F.col("chunk_key")).select("doc_id", "key", F.explode(candidate_runs(least_words)("lines", "words", "common")).alias("r"))
        found = materialize(listed.select("doc_id", "key", "r.*"), "candidate-runs", folder)
        repeated = found.groupBy("hash").agg(F.count("*").alias("n"), F.min(place).alias("place")).filter("n > 1").select(F.col("hash").alias("repeated"), "place")
        runs = found.join(repeated, F.col("hash") == F.col("repeated")).select(F.col("key").alias("run_key"), "start", "end", (place == F.col("place")).alias("first"))
        by_doc = materialize(runs.groupBy("run_key").agg(F.collect_set(F.struct("start", "end", "first")).alias("runs")), "repeated-runs")
    # only documents that may hold repeated runs are shuffled and written
    untouched, likely = split_by_match(rows.select("row", "key"), "key", by_doc, "run_key")
    marked = materialize(likely.join(by_doc, F.col("key") == F.col("run_key"), "left").select("row", "runs"), "marked-documents")
    lines = marked.filter("runs is not null").select(F.explode(repeated_lines("row.text", "runs")).alias("l")).select("l.*")
    # different lines with one 64-bit hash: about n * n / 2 ** 65 among n lines, none in practice
    clashing = [r["hash"] for r in lines.groupBy("hash").agg(F.min("line").alias("a"), F.max("line").alias("b")).filter("a <> b").select("hash").collect()]
    none = F.lit(0).cast("long")
    whole = untouched.select("row", F.struct(F.col("row.text").alias("text"), none.alias("removed_lines"), none.alias("removed_words")).alias("cleaned"))
    return whole.union(marked.select("row", F.explode(F.array(without_runs(least_words, clashing)("row.text", "runs"))).alias("cleaned")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds already."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "cleaned.*")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Documents without repeated passages, columns unchanged. A document of
    which nothing is left goes; one that had no words before stays."""
    found = remove_repeats(docs)
    left = found.filter((F.col("cleaned.removed_lines") == 0) | F.col("cleaned.text").rlike(r"[^\x20\x09-\x0D]"))
    return left.select(*[F.col("cleaned.text").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
