"""Fraud rings and gold history on small made-up feeds."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from orderlake.functions import LANDING_FIELDS
from orderlake.operators.history import gold_history
from orderlake.operators.metrics import daily_revenue
from orderlake.operators.rings import components, with_least
from orderlake.operators.versions import current_orders

FEED = ", ".join(f"{c} {'double' if c == 'amount' else 'string'}" for c in [*LANDING_FIELDS, "batch", "source_file"])


def test_intervals_give_the_gold_of_every_batch(spark):
    rng = random.Random(2)
    rows = []
    for i in range(250):
        day, update, batch = rng.choice([1, 1, 2]), rng.randrange(1, 9), rng.randrange(1, 9)
        rows.append((rng.choice([None, *"abcdefgh"]), "C1", None, "K1", rng.choice(["Z", None]), rng.choice([None, 1.0, 2.5, -1.0]),
                     rng.choice(["placed", "delivered", "delivered", "refunded"]), rng.choice([f"2025-01-0{day}T10:00:00Z", "junk"]),
                     f"2025-01-0{update}T00:00:00Z", f"2025010{batch}T000000Z", "f"))
    feed = spark.createDataFrame(rows + rows[:20], FEED)
    spans = [tuple(r) for r in gold_history(feed).collect()]
    for batch in sorted({r[9] for r in rows}):
        shown = {(d, z, n, v) for d, z, start, end, n, v in spans if start <= batch and (end is None or batch <= end)}
        assert shown == {tuple(r) for r in daily_revenue(current_orders(feed.where(F.col("batch") <= batch))).collect()}
    assert gold_history(feed.where("false")).count() == 0


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(7)
    links = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(200)] + [("s", f"s{i}") for i in range(300)] + [("x", "x"), ("y", None)]
    links += [(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(90)]
    root = {v: v for link in links if None not in link and link[0] != link[1] for v in link}

    def find(v):
        return v if root[v] == v else find(root[v])
    for a, b in links:
        if a in root and b in root:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    assert {(r.node, r.root) for r in components(spark.createDataFrame(links, "a string, b string")).collect()} == {(v, find(v)) for v in root}


def test_a_customer_with_very_many_links_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}
    old = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.col("id").cast("string")).alias("a"),
                                                     F.sha2(F.col("id").cast("string"), 256).alias("b"))
        joined = with_least(links)
        assert len(joined.collect()) == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in old.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
