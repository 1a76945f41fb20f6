"""Approximate nearest neighbours through learned partitions of a neighbour graph.

On a bounded, hash-chosen sample of vectors the graph of nearest neighbours is built
and cut into parts of equal size with few neighbours apart: each cut orders the nodes
by a slowly changing function of the graph and splits in the middle. A small neural
network learns from a vector where its neighbours lie. Every vector of the table is
put into its most probable part; a query visits its most probable parts, whose members
are compared exactly, by cosine in double precision. How many parts it visits is set on
sample vectors that the network did not see: as many as hold the wanted share of their
neighbours. Clustered vectors need few, shapeless ones many.

Equal vectors are one member that carries its smallest ids, so copies cost nothing and
are never dropped. Members and queries of a part are dealt over blocks of bounded size,
so that no task meets a whole part. There are LEAST_PARTS to MOST_PARTS parts, by the table's
size; a table of more than MOST_PARTS * MEMBERS_PER_PART distinct vectors has larger parts.

Vectors that are null, zero, of another length than most, or that hold null or
non-finite components take no part, nor do rows without an id. Repeated rows count
once. Ties go to the smaller id. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_tables import stored

SAMPLE = 8192
BLOCK = 4096
MEMBERS_PER_PART = 1024
LEAST_PARTS = 32
MOST_PARTS = 128
GRAPH_NEIGHBOURS = 10


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def neighbour_graph(units: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every row, in blocks."""
    near = [np.zeros((0, k), int)]
    for i in range(0, len(units), 128):
        far = -units[i:i + 128] @ units.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        near.append(np.argpartition(far, k - 1, axis=1)[:, :k].copy())
    return np.concatenate(near)


def balanced_parts(near: np.ndarray, parts: int, seed: int = 1) -> np.ndarray:
    """Cut the graph into ``parts`` (a power of two) equal parts by repeated halving."""
    rng, part = np.random.default_rng(seed), np.zeros(len(near), int)
    for _ in range(parts.bit_length() - 1):
        value = rng.normal(size=len(near))
        same = part[near] == part[:, None]
        degree = same.sum(axis=1) + 1
        back = np.bincount(near[same], minlength=len(near))
        groups = np.bincount(part)
        for _ in range(60):  # averages over neighbours in both directions keep only slow changes
            pushed = np.bincount(near[same], np.repeat(value, near.shape[1]).reshape(near.shape)[same], len(near))
            value = ((value[near] * same).sum(axis=1) + value + pushed) / (degree + back)
            value -= (np.bincount(part, value) / groups)[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / groups + 1e-300)[part]
        order = np.lexsort((value, part))
        place = np.empty(len(near), int)
        place[order] = np.arange(len(near)) - np.repeat(np.cumsum(groups) - groups, groups)
        part = 2 * part + (place >= (groups[part] + 1) // 2)
    return part


@dataclass
class Router:
    """A network with one hidden layer that gives every part a score."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, units: np.ndarray) -> np.ndarray:
        return np.maximum(units @ self.hidden + self.hidden_bias, 0) @ self.output + self.output_bias

    def best(self, units: np.ndarray, probes: int) -> np.ndarray:
        return np.argsort(-self.scores(units), axis=1, kind="stable")[:, :probes].astype(np.int32)

    @classmethod
    def train(cls, units: np.ndarray, goal: np.ndarray, width: int = 128, epochs: int = 40, seed: int = 1) -> Router:
        """Fit the parts' shares ``goal`` by gradient descent with momentum over small batches."""
        rng = np.random.default_rng(seed)
        dims, parts = units.shape[1], goal.shape[1]
        net = [rng.normal(size=(dims, width)) * (2 / dims) ** 0.5 * dims ** 0.5 / 2, np.zeros(width),
               rng.normal(size=(width, parts)) * (1 / width) ** 0.5, np.zeros(parts)]
        speed = [np.zeros_like(w) for w in net]
        for epoch in range(epochs):
            order = rng.permutation(len(units))
            for i in range(0, len(units), 128):
                x, y = units[order[i:i + 128]], goal[order[i:i + 128]]
                inner = np.maximum(x @ net[0] + net[1], 0)
                logits = inner @ net[2] + net[3]
                chance = np.exp(logits - logits.max(axis=1, keepdims=True))
                error = (chance / chance.sum(axis=1, keepdims=True) - y) / len(x)
                back = (error @ net[2].T) * (inner > 0)
                for w, v, slope in zip(net, speed, (x.T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0))):
                    v *= 0.9
                    v -= 0.2 * (1 - epoch / epochs) * slope
                    w += v
        return cls(*net)


def fit_router(vectors: np.ndarray, parts: int, recall: float) -> tuple[Router, int]:
    """Learn the parts from sample vectors; also how many parts a query visits to find ``recall`` of its neighbours.

    Fewer vectors than a graph of neighbours needs teach nothing; all vectors and queries then go to the first part.
    """
    if len(vectors) <= 8 * GRAPH_NEIGHBOURS:
        dims = vectors.shape[1] if len(vectors) else 1
        return Router(np.zeros((dims, 1)), np.zeros(1), np.zeros((1, parts)), np.zeros(parts)), 1
    units = unit_rows(vectors)
    near = neighbour_graph(units, GRAPH_NEIGHBOURS)
    part = balanced_parts(near, parts)
    goal = np.zeros((len(units), parts))
    np.add.at(goal, (np.repeat(np.arange(len(units)), near.shape[1]), part[near].ravel()), 1 / (near.shape[1] + 2))
    goal[np.arange(len(units)), part] += 2 / (near.shape[1] + 2)
    seen = len(units) * 3 // 4
    router = Router.train(units[:seen], goal[:seen])
    order = router.best(units, parts)
    rank = np.argsort(order[seen:], axis=1)
    asked = np.take_along_axis(rank, order[near[seen:], 0], axis=1)
    return router, int(np.quantile(asked, recall, method="higher")) + 1


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, finite throughout and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _members(rows: DataFrame, ids: int) -> DataFrame:
    """Distinct vectors with their ``ids`` smallest ids; the ids beyond are cut off before the shuffle."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    return (rows.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= ids)
            .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))


def _search(k: int):
    """The k + 1 best members of a block for each query vector (one may be the query itself)."""

    def search(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if members.empty or queries.empty:
            return pd.DataFrame({"query": [], "score": [], "ids": pd.Series([], dtype=object)})
        own, asked = (np.stack(list(x.vector)).astype(np.float64) for x in (members, queries))
        own, asked = unit_rows(own), unit_rows(asked)
        out, most = [], min(k + 1, len(own))
        ids, first = members.ids.to_numpy(), np.array([x[0] for x in members.ids])
        for i in range(0, len(asked), 512):
            score = asked[i:i + 512] @ own.T
            least = -np.partition(-score, most - 1, axis=1)[:, most - 1] - 1e-12
            row, member = np.nonzero(score >= least[:, None])
            exact = np.einsum("ij,ij->i", asked[i + row], own[member])
            order = np.lexsort((first[member], -exact, row))
            row, member, exact = row[order], member[order], exact[order]
            top = np.arange(len(row)) - np.searchsorted(row, row) < most
            out.append(pd.DataFrame({"query": queries.number.to_numpy()[i + row[top]], "score": exact[top], "ids": ids[member[top]]}))
        return pd.concat(out)

    return search


def nearest(vectors: DataFrame, queries: Column, k: int = 5, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest other vectors of every query row, as (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` marks the rows to search for;
    ``recall`` is the share of neighbours that the visited parts should hold.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("vector"))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (length.n if length else 0))
    members = stored(_members(rows, k + 1).withColumn("number", F.xxhash64("vector")), "neighbour-members")
    total = members.count()
    parts = 1 << min(MOST_PARTS, max(LEAST_PARTS, total // MEMBERS_PER_PART)).bit_length() - 1
    sample = members.orderBy("number").select("vector").limit(SAMPLE).toArrow().column("vector").combine_chunks()
    router, visited = fit_router(sample.flatten().to_numpy().reshape(len(sample), -1) if len(sample) else np.zeros((0, 1)),
                                 parts, recall)
    shared = members.sparkSession.sparkContext.broadcast(router)

    @F.pandas_udf("array<int>")
    def route(column: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.best(unit_rows(np.stack(list(column))), visited)))

    placed = stored(members.withColumn("parts", route("vector")), "neighbour-parts")
    asked = rows.where(queries).select("vec_id", "vector")
    wanted = asked.select("vector").distinct().join(placed, "vector").select("number", "vector", F.explode("parts").alias("part"))
    wanted = stored(wanted, "neighbour-queries")
    blocks = {}
    for name, table in (("m", placed.select(F.col("parts")[0].alias("part"))), ("q", wanted)):
        sizes = {r.part: -(-r["count"] // BLOCK) for r in table.groupBy("part").count().collect()}
        blocks[name] = F.element_at(F.array(*[F.lit(sizes.get(i, 1)) for i in range(parts)]), F.col("part") + 1)
    split = lambda name: F.pmod(F.xxhash64("number", F.lit(name)), blocks[name]).cast("int").alias(name)
    every = lambda name: F.explode(F.sequence(F.lit(0), blocks[name] - 1)).alias(name)
    keys = ["part", "m", "q"]
    left = placed.withColumn("part", F.col("parts")[0]).select("part", "vector", "ids", split("m"), every("q"))
    right = wanted.select("part", "vector", "number", split("q"), every("m"))
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(_search(k), "query long, score double, ids array<long>")
    first = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    best = (found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
            .select("query", F.explode("ids").alias("vec_id"), "score")
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near")))
    own = F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))
    return (asked.select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query")).distinct().join(best, "query")
            .select("query_id", F.posexplode(F.slice(own, 1, k)).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))
