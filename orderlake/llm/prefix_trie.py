"""The trie of shared conversation beginnings, and what sharing them saves.

A node is a distinct sequence of first turns (role and text); the root is the empty one.
Conversations that begin with the sequence are its members. A node is known by a 128-bit
BLAKE2 hash over its turns, which runs along each conversation.

Null roles and texts are empty, turns without a number come first, equal rows are repeated turns,
and columns other than conv_id, turn, role and text are ignored. No conversations give no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared_tables import stored
from .tree_totals import subtree_totals
from .turns import ORDER, plain_turns, stream

NO_TURNS = hashlib.blake2b(digest_size=16).digest()
EMPTY_SHA256 = hashlib.sha256().hexdigest()

HOT_SHARE = 1000
"""A node with more than one in HOT_SHARE of all nodes as its children is joined by broadcast; there are fewer than HOT_SHARE of them."""


def _prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
    current = None
    for conv_id, _, role, text in rows:
        if conv_id != current:
            current, depth, node, hashed = conv_id, 0, NO_TURNS, hashlib.blake2b(digest_size=16)
        said = text.encode()
        hashed.update(f"{len(role)}:{role}{len(said)}:".encode() + said)
        parent, node, depth = node, hashed.digest(), depth + 1
        yield conv_id, depth, node, parent, len(said)


def _id_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, digest = None, None
    for node, conv_id in rows:
        if node != current:
            if current is not None:
                yield current, digest.hexdigest()
            current, digest = node, hashlib.sha256(str(conv_id).encode())
        else:
            digest.update(f",{conv_id}".encode())
    if current is not None:
        yield current, digest.hexdigest()


def _with_parent_conv(nodes: DataFrame) -> DataFrame:
    """Add parent_conv_id. Parents of very many nodes, few as they must be, are broadcast; the rest is shuffled."""
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    most = nodes.count() / HOT_SHARE
    hot = parents.where(F.col("n_children") > most).drop("n_children")
    found = nodes.join(F.broadcast(hot), "parent", "left")
    rest = found.where("parent_conv_id is null").drop("parent_conv_id")
    return found.where("parent_conv_id is not null").unionByName(
        rest.join(parents.where(F.col("n_children") <= most).drop("n_children"), "parent", "left"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns``.

    conv_id, the smallest member; depth; parent_conv_id, the parent's smallest member (null for
    the root); n_convs, the members; n_children; n_leaves, the childless nodes of the node's
    subtree; saved_tokens, over its subtree the UTF-8 bytes of each node's last text times its
    members but one; ends_sha256, the SHA-256 (hex) of the ids of members that end here,
    ascending and joined by commas. ``conversations`` lists the conv_id of conversations that may have no turns.
    """
    steps = stored(stream(plain_turns(turns), "conv_id", ORDER, _prefixes, "conv_id bigint, depth int, node binary, parent binary, size bigint"), "prefixes")
    ids = (turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))).select("conv_id").distinct()
    roots = ids.select("conv_id", F.lit(0).alias("depth"), F.lit(NO_TURNS).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("size"))
    steps = stored(steps.unionByName(roots), "prefixes")
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                      *[F.max(c).alias(c) for c in ("depth", "parent", "size")])
    children = steps.where("depth > 0").select("parent", "node").distinct().groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie_nodes")

    leaf = (F.col("n_children") == 0).cast("bigint")
    totals = subtree_totals(nodes.select("node", "parent", F.col("n_children").alias("children"), leaf.alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = steps.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")).select("node", "conv_id")
    digests = stream(ends, "node", ["conv_id"], _id_digests, "node binary, ends_sha256 string")
    return (_with_parent_conv(nodes).join(totals, "node").join(digests, "node", "left").fillna(EMPTY_SHA256, ["ends_sha256"])
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
