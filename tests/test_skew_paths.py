"""Row numbers and previous rows equal the plain window, for one huge key as for many small ones."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators import sequence
from orderlake.operators.sequence import number_rows, with_previous
from orderlake.operators.signals import shared_cards_approx
from orderlake.operators.versions import rank_versions


@pytest.fixture
def no_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    yield
    spark.conf.unset("spark.sql.exchange.reuse")


def test_one_key_with_a_million_rows(spark, no_exchange_reuse):
    n = 1_000_000
    rows = spark.range(n).select(F.lit("k").alias("k"), (F.col("id") * 7919 % n).alias("v"), F.current_timestamp().alias("at"))
    numbered = number_rows(rows.repartition(7), ["k"], [F.col("v")], "n")
    assert numbered.where("n <> v + 1").count() == 0 and numbered.count() == n
    previous = with_previous(rows.repartition(7), ["k"], [F.col("v")], "v", "prev")
    assert previous.where("(v > 0 and (prev is null or prev <> v - 1 or not has_prev)) or (v = 0 and has_prev)").count() == 0


@pytest.mark.parametrize("most_rows", [0, sequence.ONE_TASK_ROWS])
def test_many_keys_with_nulls_and_ties(spark, monkeypatch, most_rows):
    monkeypatch.setattr(sequence, "ONE_TASK_ROWS", most_rows)
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("k"), (F.col("id") % 11).alias("a"), "id")
    order = [F.col("a"), F.col("id")]
    plain = rows.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert sorted(map(str, plain.collect())) == sorted(map(str, number_rows(rows, ["k"], order, "n").collect()))
    lagged = rows.withColumn("p", F.lag("a").over(Window.partitionBy("k").orderBy(*order)))
    found = with_previous(rows, ["k"], order, "a", "p").drop("has_p")
    assert sorted(map(str, lagged.collect())) == sorted(map(str, found.collect()))


def test_version_ranks_of_one_order_have_no_gaps(spark):
    text = [F.lit("x").alias(c) for c in ("customer_id", "customer_email", "card_id", "zone", "status", "order_ts", "source_file")]
    feed = spark.range(200_000).select(F.lit("one").alias("order_id"), *text, F.col("id").cast("double").alias("amount"),
                                       F.lit("2025-01-01T00:00:00Z").alias("updated_at"),
                                       (F.col("id") % 50).cast("string").alias("batch"), F.current_timestamp().alias("ingested_at"))
    ranks = rank_versions(feed).agg(F.count_distinct("version_rank"), F.min("version_rank"), F.max("version_rank")).first()
    assert tuple(ranks) == (200_000, 1, 200_000)


def test_card_estimates_stay_within_five_percent(spark):
    sizes = spark.range(20_000).select("id", F.when(F.col("id") % 4000 == 0, 3000).otherwise(F.col("id") % 13 + 7).alias("size"))
    orders = sizes.select(F.concat(F.lit("K"), "id").alias("card_id"), "size",
                          F.explode(F.sequence(F.lit(1), F.col("size").cast("int"))).alias("c")).select(
        "card_id", "size", F.concat_ws("-", "card_id", "c").alias("customer_id"),
        F.lit("2025-01-01 00:00:00").cast("timestamp").alias("order_ts"), F.lit(1).cast("decimal(10,2)").alias("amount"))
    found = shared_cards_approx(orders).join(orders.select("card_id", "size").distinct(), "card_id")
    assert found.where("abs(customers_estimate - size) > 0.05 * size").count() <= 5
    assert found.count() == 20_000
