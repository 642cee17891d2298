"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node of ``edges`` (``a`` and ``b``, long).

    Each round merges every node into its smallest neighbour, which at least
    halves the nodes of a component, and keeps only edges between what is left.
    Rounds are written to ``folder`` (else to the shared folder), so lost
    executors cost one round.
    """
    left = materialize(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges", folder)
    roots = None
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")).select(F.col("a").alias("node"), "to"), "merged-nodes", folder)
        to = lambda name: merged.select(F.col("node").alias(f"{name}_node"), F.col("to").alias(f"{name}_to"))
        moved = left.join(to("a"), F.col("a") == F.col("a_node")).join(to("b"), F.col("b") == F.col("b_node"))
        left = materialize(moved.filter("a_to <> b_to").select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "edges", folder)
        if roots is None:
            roots = merged.withColumnRenamed("to", "root")
        else:
            followed = roots.join(merged.withColumnRenamed("node", "merged_node"), F.col("root") == F.col("merged_node"), "left")
            roots = materialize(followed.select("node", F.coalesce("to", "root").alias("root")), "roots", folder)
    return roots if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))
