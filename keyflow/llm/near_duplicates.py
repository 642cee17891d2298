"""Near-duplicate documents by circulant MinHash and exact comparison.

One permutation scatters the word shingles of a document over a ring; a second
one, shifted by one place for each coordinate, orders them, and the smallest
value is the coordinate. Documents that agree in a whole band of coordinates
are candidates. Every link between candidates is confirmed on their full
shingle sets, and links are followed to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.llm.components import connected_components
from keyflow.llm.text_blocks import LOWER, SPACED_WORDS, Block, blocks, find_words, hash_runs, hash_spans, mix, windows
from keyflow.operators.joins import split_by_match
from keyflow.session import materialize, read_table, temporary_folder

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: Two documents with 80 % of their shingles in common share no band once in two million times.
BANDS = 48
BAND_ROWS = 6
SHINGLES_PER_TASK = 1_000_000

_SIGNATURE = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_id", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])
_EDGES = "a long, b long"


def shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all rows, ascending in each, and the rows' bounds.
    A text of fewer than ``width`` words is one shingle; one without words has none."""
    words = find_words(block, SPACED_WORDS)
    hashes, n = hash_spans(LOWER[block.data], words.starts, words.ends), np.diff(words.of_row)
    row = words.rows
    inside = np.arange(len(hashes)) + width <= words.of_row[row + 1]
    short = np.flatnonzero((n > 0) & (n < width))
    shingles = np.concatenate([windows(hashes, width)[inside[: max(len(hashes) - width + 1, 0)]], hash_runs(hashes, words.of_row[short], words.of_row[short + 1])])
    row = np.concatenate([row[inside], short])
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(block.rows + 1))


def circulant_minhash(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each set ``shingles[bounds[i]:bounds[i + 1]]``, none of them empty."""
    ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, size), dtype=np.uint32)
    value, part = np.empty_like(ring), np.empty_like(ring)
    for shift in range(size):
        np.add(ring, np.uint32(shift), out=value)
        for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(value, np.uint32(bits), out=part)
            np.bitwise_xor(value, part, out=value)
            np.multiply(value, np.uint32(factor), out=value)
        np.right_shift(value, np.uint32(16), out=part)
        np.bitwise_xor(value, part, out=value)
        out[:, shift] = np.minimum.reduceat(value, bounds[:-1])
    return out


def signatures(width: int):
    """A column function: text to the size, the identity and the bands of its shingle set."""

    @F.arrow_udf(_SIGNATURE)
    def sign(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            sizes, ids, some, bands = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64), np.zeros(len(column), bool), []
            for block in blocks(column):
                shingles, bounds = shingle_sets(block, width)
                n = np.diff(bounds)
                filled, part = n > 0, slice(block.first, block.first + block.rows)
                sizes[part], some[part] = n, filled
                if filled.any():
                    edges = np.append(bounds[:-1][filled], bounds[-1])
                    ids[part][filled] = mix(np.add.reduceat(mix(shingles), edges[:-1]) + n[filled].astype(np.uint64)).view(np.int64)
                    minima = circulant_minhash(shingles, edges, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                    band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), minima.shape[:2]).copy()
                    for k in range(BAND_ROWS):
                        band = mix(band * np.uint64(31) + minima[:, :, k])
                    bands.append(band.ravel().view(np.int64))
            values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32), values)
            yield pa.StructArray.from_arrays([pa.array(sizes), pa.array(ids, mask=~some), lists], _SIGNATURE.names)

    return sign


def shingle_bytes(width: int):
    """A column function: text to its sorted shingle set."""

    @F.arrow_udf(T.BinaryType())
    def collect(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = []
            for block in blocks(column):
                shingles, bounds = shingle_sets(block, width)
                out += [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.array(out, pa.binary())

    return collect


def confirmed_links(set_ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links between sets with at least ``percent`` of their union in common,
    as few as connect all that are linked. With ``sides``, only between sets of
    different sides.

    A postings list per shingle counts what a set has in common with all others at once.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    posted, first = owner[order], np.concatenate([[0], np.cumsum(np.bincount(code))])
    starts, group, links = np.concatenate([[0], np.cumsum(sizes)]), np.arange(len(sets)), []
    for a in range(len(sets)) if sides is None else np.flatnonzero(sides == sides.min()).tolist():
        own = code[starts[a] : starts[a + 1]]
        low, n = first[own], first[own + 1] - first[own]
        at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        common = np.bincount(posted[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[a] - common)
        near &= group != group[a]
        if sides is not None:
            near &= sides != sides[a]
        others = np.flatnonzero(near)
        for root, b in zip(*np.unique(group[others], return_index=True)):
            links.append((int(set_ids[a]), int(set_ids[others[b]])))
            group[group == root] = group[a]
    return links


def _link_task(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        ids, at = np.unique(table["set_id"].to_numpy(), return_index=True)
        rows = table.take(at)
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"].to_pylist()]
        crossing = rows["low"][0].as_py() != rows["high"][0].as_py()
        links = confirmed_links(ids, sets, rows["side"].to_numpy() if crossing else None, percent)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return link


def _confirm(members: DataFrame, percent: int) -> DataFrame:
    """Links among ``members`` (``cluster``, ``set_id``, ``n_shingles``, ``shingles``).

    A task compares sets of about two million shingles. Small clusters share a
    task; a larger one is dealt over sides, and every two sides meet in a task.
    """
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    total = weights.agg(F.sum("weight")).first()[0] or 0
    shared = 1 + total // SHINGLES_PER_TASK
    dealt = weights.select(F.col("cluster").alias("dealt_cluster"), F.ceil(F.col("weight") / SHINGLES_PER_TASK).cast("int").alias("sides"))
    placed = members.join(dealt, F.col("cluster") == F.col("dealt_cluster"))
    side = F.pmod(F.xxhash64("set_id"), F.col("sides")).cast("int")
    place = F.when(F.col("sides") > 1, F.col("cluster")).otherwise(F.pmod(F.xxhash64("cluster"), F.lit(shared)))
    met = placed.select((F.col("sides") > 1).alias("large"), place.alias("place"), "set_id", "shingles", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
    met = met.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
    return met.groupBy("large", "place", "low", "high").applyInArrow(_link_task(percent), _EDGES)


def group_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT, rank: Column | None = None) -> DataFrame:
    """Groups of documents linked by at least ``percent`` of common shingles.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``key`` (names a
    document by id and text), ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (this is that document). Texts
    without words are linked with nothing. Equal shingle sets are one node of
    the graph, so thousands of copies cost no more comparisons than one.
    ``rank``, computed once for each row, takes the place of ``doc_id`` in the
    result; ``key`` stays the same.
    """
    with temporary_folder(docs.sparkSession, "near-duplicates") as folder:
        return materialize(_groups(docs, width, percent, F.col("doc_id") if rank is None else rank, folder), "near-duplicates")


def _groups(docs: DataFrame, width: int, percent: int, rank: Column, folder: str) -> DataFrame:
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    signed = materialize(keyed.select(rank.alias("doc_id"), "key", signatures(width)("text").alias("s")).select("doc_id", "key", "s.*"), "signatures", folder)
    sets = signed.filter("set_id is not null").groupBy("set_id").agg(F.min("key").alias("set_key"), F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("set_first"))
    sets = materialize(sets, "sets", folder)
    banded = signed.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).filter("a <> last").select(F.col("band").alias("shared_band"), "a")
    candidates = banded.join(shared, F.col("band") == F.col("shared_band")).select("a", F.col("set_id").alias("b"))
    clusters = connected_components(candidates, folder).select("node", F.col("root").alias("cluster"))
    members = materialize(sets.join(clusters, F.col("set_id") == F.col("node")).select("set_id", "set_key", "n_shingles", "cluster"), "members", folder)
    _, likely = split_by_match(keyed.select("text", "key"), "key", members, "set_key")
    texts = likely.join(members, F.col("key") == F.col("set_key"))
    full = materialize(texts.select("cluster", "set_id", "n_shingles", shingle_bytes(width)("text").alias("shingles")), "shingle-sets", folder)
    roots = connected_components(_confirm(full, percent), folder)
    # only sets with links are looked up by group; copies of one text share a row here
    linked = sets.join(roots, F.col("set_id") == F.col("node")).select("set_id", "root", "set_first")
    firsts = linked.groupBy("root").agg(F.min("set_first").alias("group_first")).withColumnRenamed("root", "first_of")
    moved = linked.join(firsts, F.col("root") == F.col("first_of")).select(F.col("set_id").alias("moved_set"), "group_first")
    first_ids = sets.select("set_id", "set_first").join(moved, F.col("set_id") == F.col("moved_set"), "left")
    first_ids = first_ids.select(F.col("set_id").alias("first_set"), F.coalesce("group_first", "set_first").alias("first_id"))
    out = signed.join(first_ids, F.col("set_id") == F.col("first_set"), "left")
    first = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    return out.select("doc_id", "key", "n_shingles", first.alias("component_id"), F.col("doc_id").eqNullSafe(first).alias("kept"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs, width=4).drop("key")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, columns unchanged: that with the
    smallest ``doc_id``, the first such row if the id repeats. Rows without words
    are in no group; of those with one ``doc_id``, one stays."""
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("number"))
    found = group_near_duplicates(docs, rank=rank)
    # rows equal in id and text share a key
    keys = found.groupBy("key").agg(
        F.first("doc_id.id").alias("id"), F.min("doc_id.number").alias("number"), F.count("*").alias("copies"), F.bool_or("kept").alias("kept"), (F.max("n_shingles") == 0).alias("blank"),
    )
    doubtful = materialize(keys.filter("not kept or copies > 1 or blank"), "repeated-documents")
    blank = doubtful.filter("blank")
    first = blank.groupBy("id").agg(F.min_by("key", "number").alias("first_blank")).select("first_blank")
    again = blank.join(first, F.col("key") == F.col("first_blank"), "left_anti")
    dropped = doubtful.filter("not kept").union(again).select(F.col("key").alias("dropped"))
    rows = docs.select(F.monotonically_increasing_id().alias("number"), F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    single, likely = split_by_match(rows, "key", doubtful, "key")
    left = likely.join(dropped, F.col("key") == F.col("dropped"), "left_anti").groupBy("key").agg(F.min_by("row", "number").alias("row"))
    return single.select("row.*").union(left.select("row.*"))
