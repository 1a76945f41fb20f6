"""Every figure that gold ever showed, from one pass over the landed versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import CURRENT_COLUMNS, VERSION_ORDER, typed_versions, utc_date

FIGURES = ("n", "amounts", "amount")


def _changes(feed: DataFrame) -> DataFrame:
    """What each batch took from and added to each day and zone: delivered orders, non-null amounts and their sum.

    An order has at most one row per batch before its versions are put in order, so no order is too large for a task.
    """
    typed = typed_versions(feed).select(*CURRENT_COLUMNS)
    landed = typed.groupBy("order_id", "batch").agg(F.max(F.struct(*VERSION_ORDER)).alias("v"))
    by_batch = Window.partitionBy("order_id").orderBy("batch")
    delivered = F.when(F.col("v.status") == "delivered", F.struct(utc_date("v.order_ts").alias("order_date"), "v.zone", "v.amount"))
    steps = (landed.withColumn("v", F.max("v").over(by_batch)).withColumn("now", delivered)
             .withColumn("before", F.lag("now").over(by_batch)).where(~F.col("now").eqNullSafe(F.col("before"))))
    sides = F.explode(F.array(F.struct(F.lit(-1).alias("sign"), F.col("before").alias("o")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("o"))))
    moved = steps.select("batch", sides.alias("s")).where(F.col("s.o").isNotNull())
    return moved.groupBy("s.o.order_date", "s.o.zone", "batch").agg(
        F.sum("s.sign").alias("n"), F.sum(F.when(F.col("s.o.amount").isNotNull(), F.col("s.sign")).otherwise(0)).alias("amounts"),
        F.sum(F.coalesce("s.o.amount", F.lit(0).cast("decimal(10,2)")) * F.col("s.sign").cast("decimal(1,0)")).alias("amount"))


def gold_history(feed: DataFrame) -> DataFrame:
    """Gold's figures per day and zone with the first and last batch they held for.

    ``to_batch`` is NULL while a figure still holds. A day and zone without a delivered order has no row for that time.
    """
    group = ["order_date", "zone"]
    until_now = Window.partitionBy(*group).orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy(*group).orderBy("batch")
    totals = _changes(feed).select(*group, "batch", *[F.sum(c).over(until_now).alias(c) for c in FIGURES])
    shown = totals.withColumn("figure", F.struct(F.col("n").alias("orders"), F.when(F.col("amounts") > 0, F.col("amount")).alias("revenue")))
    new = shown.withColumn("last", F.lag("figure").over(in_order)).where(~F.col("figure").eqNullSafe(F.col("last")))
    spans = new.withColumn("next_batch", F.lead("batch").over(in_order)).where("n > 0")
    # One row per batch of the calendar, so one task can put them in order.
    calendar = feed.select("batch").distinct().select(F.col("batch").alias("next_batch"), F.lag("batch").over(Window.orderBy("batch")).alias("to_batch"))
    return spans.join(calendar, "next_batch", "left").select(
        *group, F.col("batch").alias("from_batch"), "to_batch", "figure.orders", F.col("figure.revenue").cast("decimal(20,2)").alias("revenue"))
