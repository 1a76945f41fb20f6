"""Fraud rings: all customers joined by cards that they shared.

Rings are the connected components of a graph that may hold one very large ring or a
customer with very many cards. Each round links every customer to the least customer
seen so far, by grouped minima and joins, and is stored in the shared folder. The minima
are stored before they are joined, so adaptive execution knows their size and can split a customer with many links
over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored
from .signals import shared_cards


def with_least(links: DataFrame) -> DataFrame:
    """Links (a, b) with ``least``: the smallest of a and everything that a is linked to."""
    least = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least_links")
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b); root is the least node that can be reached.

    Two steps alternate until nothing changes: the larger neighbours of a node move to its least
    neighbour, then the node and its smaller neighbours do. Both keep every component in one piece, and end in one star each.
    """
    state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, links.agg(state).first()
    while now != before:
        both = links.union(links.select("b", "a"))
        down = stored(with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        near = with_least(down)
        links = stored(near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", "least")).where("a <> b").distinct(), "links")
        before, now = now, links.agg(state).first()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def fraud_rings(current: DataFrame, width_minutes: int = 10, min_customers: int = 6) -> DataFrame:
    """Every customer of every ring: the ring's least customer id, and the customer's orders and spend in shared-card windows.

    Customers belong to one ring when they used the same card in windows that :func:`shared_cards` finds, directly or through others.
    """
    windows = shared_cards(current, width_minutes, min_customers).select("card_id", "window_start")
    orders = current.where("customer_id is not null and order_ts is not null").select(
        "card_id", "customer_id", "amount", F.window("order_ts", f"{int(width_minutes)} minutes")["start"].alias("window_start"))
    used = stored(orders.join(windows, ["card_id", "window_start"], "left_semi").groupBy("card_id", "customer_id").agg(
        F.count("*").alias("orders"), F.sum("amount").alias("spend")), "shared_card_use")
    first = stored(used.groupBy("card_id").agg(F.min("customer_id").alias("b")), "first_customers")
    rings = components(used.join(first, "card_id").select(F.col("customer_id").alias("a"), "b"))
    totals = used.groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("spend").cast("decimal(20,2)").alias("spend"))
    return totals.join(rings, totals["customer_id"] == rings["node"]).select("customer_id", F.col("root").alias("ring_id"), "orders", "spend")
