"""Sums over every subtree of a forest too large for one machine, by parallel tree contraction.

Two steps alternate until only roots are left. Compress: every chain of nodes with a single child is
cut out by pointer doubling, which halves the steps still to go in each join, and the node below
takes the chain's place. Rake: all leaves go, and their sums are added to their parents.
After a compress every inner node but a root has two children or more, so each rake removes at least half of the nodes.
The chains are then put back in reverse order: what lies below a chain is known by then.

Sums are formed before they are shuffled and joins have unique keys on one side, so a node may
have any number of children. Each step is stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_tables import stored

IN_CHAIN = "children = 1 and parent is not null"


def _chains(live: DataFrame, values: list[str]) -> DataFrame:
    """Every node of a chain, with the first node below the chain (``end``) and the sums from the node down to there."""
    child = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.min("node").alias("end"), F.max(F.expr("children = 1")).alias("open"), *[F.max(f"above_{v}").alias(f"up_{v}") for v in values])
    chains = stored(live.where(IN_CHAIN).join(child, "node").select(
        "node", "parent", "end", "open", F.lit(1).cast("bigint").alias("length"), *[f"above_{v}" for v in values],
        *[(F.col(v) + F.col(f"up_{v}")).alias(v) for v in values]), "chains")
    while not chains.where("open").isEmpty():
        further = chains.select(F.col("node").alias("end"), F.col("end").alias("next"), F.col("open").alias("still"),
                                *[F.col(v).alias(f"more_{v}") for v in ("length", *values)])
        jumped = chains.where("open").join(further, "end").select(
            "node", "parent", F.col("next").alias("end"), F.col("still").alias("open"), (F.col("length") + F.col("more_length")).alias("length"),
            *[f"above_{v}" for v in values], *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values])
        chains = stored(chains.where("not open").unionByName(jumped), "chains")
    return chains


def _compress(live: DataFrame, chains: DataFrame, values: list[str]) -> DataFrame:
    """Hang the node below each chain on the chain's parent; ``above_*`` holds the sums between a node and its parent."""
    top = F.struct("parent", *[(F.col(v) + F.col(f"above_{v}")).alias(v) for v in values])
    tops = chains.groupBy(F.col("end").alias("node")).agg(F.max_by(top, "length").alias("top"))
    return live.where(f"not ({IN_CHAIN})").join(tops, "node", "left").select(
        "node", F.coalesce("top.parent", "parent").alias("parent"), "children", *values,
        *[F.coalesce(f"top.{v}", f"above_{v}").alias(f"above_{v}") for v in values])


def _rake(live: DataFrame, values: list[str]) -> DataFrame:
    """Remove the leaves and add their sums to their parents."""
    leaf = "children = 0 and parent is not null"
    raked = live.where(leaf).groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("gone"), *[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"add_{v}") for v in values])
    return live.where(f"not ({leaf})").join(raked, "node", "left").select(
        "node", "parent", (F.col("children") - F.coalesce("gone", F.lit(0))).alias("children"),
        *[(F.col(v) + F.coalesce(f"add_{v}", F.lit(0))).alias(v) for v in values], *[f"above_{v}" for v in values])


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """(node, the sums of ``values`` over its subtree) for every node.

    ``tree`` has one row per node: node, parent (null for a root), children (their number)
    and the bigint columns ``values``, free of nulls. A node counts to its own subtree.
    """
    live = stored(tree.select("node", "parent", "children", *values, *[F.lit(0).cast("bigint").alias(f"above_{v}") for v in values]), "tree")
    cut, known = [], []
    while not live.where("parent is not null").isEmpty():
        cut.append(_chains(live, values))
        live = stored(_compress(live, cut[-1], values), "tree")
        known.append(live.where("children = 0 and parent is not null").select("node", *values))
        live = stored(_rake(live, values), "tree")
    totals = live.select("node", *values)
    for chains, leaves in zip(reversed(cut), reversed(known)):
        totals = stored(totals.unionByName(leaves), "totals")
        below = totals.select(F.col("node").alias("end"), *[F.col(v).alias(f"below_{v}") for v in values])
        totals = totals.unionByName(chains.join(below, "end").select("node", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values]))
    return totals
