"""Connected components of articles linked by shared text, as iterative DataFrame joins.

Links come from groups of equal keys. Each group is turned into a star from its smallest member,
so a group of ``g`` articles gives ``g - 1`` edges, never all ``g * (g - 1) / 2`` pairs. The graph is
then shrunk: every node is merged into its first neighbour in a random order, which leaves a fraction
of the nodes, until no edge is left. The rounds grow with the logarithm of the longest chain. Every
round is checkpointed to the shared checkpoint folder, which cuts the lineage and survives lost
executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from article_lake.session import checkpoint_root


def star_edges(nodes: DataFrame, keys: Sequence[Column], node: str = "id") -> DataFrame:
    """Undirected edges ``(a, b)`` linking every member of an equal-key group to its smallest
    member; null keys link nothing."""
    edges = None
    for i, key in enumerate(keys):
        keyed = nodes.select(F.col(node).alias("a"), key.alias("_k")).where(F.col("_k").isNotNull())
        heads = keyed.groupBy("_k").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        part = keyed.join(heads.drop("_n"), "_k").where(F.col("a") != F.col("b")).select("a", "b")
        edges = part if edges is None else edges.unionByName(part)
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of the edges ``(a, b)``: label is the smallest node of its component."""
    checkpoint_root(edges.sparkSession)
    rounds: list[DataFrame] = []
    left = edges.select("a", "b").where("a != b").checkpoint(eager=True)
    while not left.isEmpty():
        ends = left.unionAll(left.select("b", "a"))
        # Hashes as the order keep chains of ever smaller ids from shrinking by one node a round.
        first = F.min(F.struct(F.xxhash64("b").alias("h"), "b"))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("b"))
        merged = ends.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["b"].alias("into"))
        merged = merged.checkpoint(eager=True)
        rounds.append(merged)
        for end in ("a", "b"):
            left = left.join(merged, left[end] == merged["node"]).drop(end, "node").withColumnRenamed("into", end)
        left = left.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint(eager=True)
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).where("false")
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("into"), F.col("into").alias("root"))
        roots = rounds.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    roots = roots.checkpoint(eager=True)
    labels = roots.groupBy("into").agg(F.min("node").alias("label"))
    return roots.join(labels, "into").select("node", "label")
