"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_tables import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "least-neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these neighbours."""
    least = stored(edges.groupBy("a").agg(F.min("b").alias("root")), "least-neighbours")
    inner = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b")
    return inner.unionByName(least.select("a", F.col("root").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b): root is the smallest node reachable.

    Alternates two star operations until the edges stay the same; they then form
    one star per component. No node's neighbours ever meet in one task: each
    round is grouped minima and joins, and as the minima are stored first,
    adaptive execution can split the join at a busy node. Every round is stored in the shared
    folder, so a lost executor costs one round at most. Edges of a node to
    itself or to null are ignored; no edges give no rows.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = edges.agg(state).first()[0]
    while before[0]:
        edges = stored(_small_star(_large_star(edges)).distinct(), "links")
        now = edges.agg(state).first()[0]
        if now == before:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
