"""Fraud signals over current orders: card rings, refund abuse and velocity per time window.

Windows are tumbling and aligned to the UTC clock (``F.window`` counts from
the epoch), holding ``order_ts`` in ``[window_start, window_end)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window(width_minutes: int) -> Column:
    return F.window("order_ts", f"{int(width_minutes)} minutes")


def _per_window(current: DataFrame, entity: str, width_minutes: int, *aggs: Column) -> DataFrame:
    rows = current.where(F.col(entity).isNotNull() & F.col("order_ts").isNotNull())
    return (rows.groupBy(entity, _window(width_minutes).alias("w")).agg(*aggs)
            .withColumn("window_start", F.col("w.start")).withColumn("window_end", F.col("w.end")).drop("w"))


def shared_cards(current: DataFrame, width_minutes: int = 10, min_customers: int = 6) -> DataFrame:
    """Cards used by at least ``min_customers`` distinct customers inside one window."""
    w = _per_window(current, "card_id", width_minutes,
                    F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("orders"))
    return (w.where(F.col("customers") >= min_customers)
            .select("card_id", "window_start", "window_end", "customers", "orders"))


def shared_cards_approx(current: DataFrame, width_minutes: int = 10, min_customers: int = 6,
                        precision: int = 16) -> DataFrame:
    """Like :func:`shared_cards` with an estimate of distinct customers from a sketch.

    The sketch merges partially before the shuffle and stays a few bytes while
    a window has few customers. It keeps 2 ** ``precision`` registers at most.
    """
    w = _per_window(current, "card_id", width_minutes,
                    F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)), F.lit(0)).alias("customers_estimate"),
                    F.count(F.lit(1)).alias("orders"))
    return (w.where(F.col("customers_estimate") >= min_customers)
            .select("card_id", "window_start", "window_end", "customers_estimate", "orders"))


def card_velocity(current: DataFrame, width_minutes: int = 10) -> DataFrame:
    """Orders, exact spend and distinct customers per card per window."""
    w = _per_window(current, "card_id", width_minutes, F.count(F.lit(1)).alias("orders"),
                    F.sum("amount").alias("spend"), F.count_distinct("customer_id").alias("customers"))
    return w.select("card_id", "window_start", "window_end", "orders", "spend", "customers")


def customer_velocity(current: DataFrame, width_minutes: int = 10) -> DataFrame:
    """Orders, exact spend and distinct cards per customer per window."""
    w = _per_window(current, "customer_id", width_minutes, F.count(F.lit(1)).alias("orders"),
                    F.sum("amount").alias("spend"), F.count_distinct("card_id").alias("cards"))
    return w.select("customer_id", "window_start", "window_end", "orders", "spend", "cards")


def refund_abuse(current: DataFrame, min_refunds: int = 4, min_rate: float = 0.5) -> DataFrame:
    """Customers with at least ``min_refunds`` refunded current orders and a refund share of ``min_rate``."""
    per = (current.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == "refunded").alias("refunds"))
           .withColumn("refund_rate", F.col("refunds") / F.col("orders")))
    return per.where((F.col("refunds") >= min_refunds) & (F.col("refund_rate") >= min_rate))


def fraud_signals(shared: DataFrame, abusers: DataFrame) -> DataFrame:
    """One table of signals: shared-card windows and refund-abusing customers."""
    cards = shared.select(F.lit("shared_card").alias("signal_type"), F.col("card_id").alias("entity"),
                          "window_start", "window_end", F.col("customers").cast("bigint").alias("measure"))
    ts = F.lit(None).cast("timestamp")
    abuse = abusers.select(F.lit("refund_abuse").alias("signal_type"), F.col("customer_id").alias("entity"),
                           ts.alias("window_start"), ts.alias("window_end"),
                           F.col("refunds").cast("bigint").alias("measure"))
    return cards.unionByName(abuse)
