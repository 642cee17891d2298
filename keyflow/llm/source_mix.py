"""Mix document sources to target shares by hash thresholds.

Each document has a fixed hash, and a source's budget becomes a threshold on
it: documents below the threshold are taken once more than those above. Sizes
are summed per source and hash bucket; the bucket in which the budget runs out
is split into finer buckets until its documents are told apart. Nothing is
sorted, reruns give the same mix, and a larger budget keeps all that a smaller
one took.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from keyflow.session import materialize, read_table, temporary_folder

WORD = r"[^\x20\x09-\x0D]+"
LEVEL_BITS = 12
HASH_BITS = 60
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)


def text_size(text: Column) -> Column:
    """Number of words separated by spaces, tabs or line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float, most: float) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all words, split by weight.

    Sources in code point order, null last, get the weights in turn. A source
    stops at ``most`` times its size, and what it can't give is shared out
    among the others by weight, until none is above its limit.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8"))
    names += [None] if None in sizes else []
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), {}
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * unit >= most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left = max(0.0, left - sum(most * sizes[s] for s in full))
        open_ -= full
    return targets


def _bucket(hashed: str, level: int) -> Column:
    return F.shiftright(hashed, HASH_BITS - LEVEL_BITS * (level + 1))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = 1.5, most: float = 2.0,
                source: str = "source", key: str = "doc_id", size: Column | None = None) -> DataFrame:
    """Decide how often each document is taken; ``size`` defaults to the words of ``text``.

    Returns one row per document: ``row`` (the document as a struct),
    ``size``, ``source_size``, ``target`` (of its source) and ``copies``.
    Every document of a source is taken ``floor(target / source size)`` times,
    and those below the source's hash threshold once more; so a source misses
    its target by less than the documents that share its last hash.

    Null texts have size 0, null sources form a source of their own, and rows
    with the same key and source share a hash and are taken alike. The number
    of sources, not of documents, bounds what the driver sees.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(key)), 64 - HASH_BITS)
    sized = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), hashed.alias("hash"), (text_size(F.col("text")) if size is None else size).alias("size"))
    with temporary_folder(docs.sparkSession, "mix") as folder:
        light = materialize(sized.select("source", "hash", "size"), "sizes", folder)
        totals = {r["source"]: r["size"] for r in light.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        plan = _thresholds(light, totals, source_targets(totals, weights, share, most))
    joined = sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["source"])).drop(plan["source"])
    copies = F.col("base") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    return joined.select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def _small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a table. As Arrow data they need no Python workers on the executors."""
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    return spark.createDataFrame(pa.table([pa.array(c) for c in columns], schema.names), schema)


def _thresholds(light: DataFrame, totals: dict, targets: dict) -> DataFrame:
    """Per source: whole copies of all documents, and the hash below which one more is taken."""
    spark = light.sparkSession
    schema = T.StructType([
        T.StructField("source", light.schema["source"].dataType), T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType()),
        T.StructField("base", T.IntegerType()), T.StructField("threshold", T.LongType()),
    ])
    found, state = [], {}
    for name, size in totals.items():
        base = int(targets[name] // size) if size else 0
        rest = targets[name] - base * size
        # the budget left inside the boundary bucket, and that bucket's number at the level before
        state[name] = (base, rest, 0) if rest > 0 else None
        if rest <= 0:
            found.append((name, size, float(targets[name]), base, 0))
    state = {k: v for k, v in state.items() if v}
    for level in range(HASH_BITS // LEVEL_BITS):
        if not state:
            break
        edges = _small_table(spark, [(k, v[1], v[2]) for k, v in state.items()], T.StructType([schema["source"], T.StructField("rest", T.DoubleType()), T.StructField("parent", T.LongType())]))
        own = light.join(F.broadcast(edges), light["source"].eqNullSafe(edges["source"])).drop(edges["source"])
        inside = own.filter(_bucket("hash", level - 1) == F.col("parent")) if level else own
        counts = inside.groupBy("source", "rest", _bucket("hash", level).alias("bucket")).agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        ahead = counts.withColumn("before", so_far - F.col("size")).filter(F.col("before") <= F.col("rest"))
        edge = ahead.groupBy("source").agg(F.max_by(F.struct("bucket", "before", "size"), "bucket").alias("edge"))
        hit = {r["source"]: r["edge"] for r in edge.collect()}
        state = {k: (v[0], v[1] - hit[k]["before"], hit[k]["bucket"], hit[k]["size"]) for k, v in state.items()}
    for name, (base, rest, bucket, size) in state.items():
        # one hash is left: take its documents if that comes closer to the target
        found.append((name, totals[name], float(targets[name]), base, bucket + (2 * rest >= size)))
    return _small_table(spark, found, schema)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the production mix takes of every document: sources
    weigh 3, 1 and 2 in turn, share one and a half times all words, and no
    document is taken more than twice."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", text_size(F.col("text")).alias("size"))
    mixed = mix_sources(materialize(docs, "document-sizes"), size=F.col("size"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    taken = mix_sources(docs).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
