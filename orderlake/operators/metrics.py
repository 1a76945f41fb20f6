"""Revenue figures: daily revenue by zone, its cube, restatements and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import utc_date

GOLD_COLUMNS = ["order_date", "zone", "orders", "revenue"]


def daily_revenue(current: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Delivered orders and revenue per UTC order day and zone.

    Only rows whose status is exactly ``delivered`` count. NULL days and zones
    are groups of their own; a NULL amount counts as an order but adds nothing,
    and a group of only NULL amounts has NULL revenue. Partial aggregation runs
    before the shuffle on (day, zone), so the shuffle carries one row per group
    per map task. ``by`` adds leading grouping columns (for example a
    snapshot tag, to compute several gold versions in one aggregate).
    """
    return (current.where(F.col("status") == "delivered")
            .groupBy(*by, utc_date("order_ts").alias("order_date"), "zone")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue")))


def zone_load(current: DataFrame) -> DataFrame:
    """Deliveries per zone and UTC hour of the order time, over all days; orders without a time have a NULL hour."""
    hour = F.pmod(F.floor(F.unix_seconds("order_ts") / 3600), F.lit(24)).cast("int")
    return current.where(F.col("status") == "delivered").groupBy("zone", hour.alias("hour")).agg(F.count("*").alias("deliveries"))


def revenue_cube(gold: DataFrame) -> DataFrame:
    """Totals by (day, zone), by day, by zone and overall; ``grouping_id`` tells totals from NULL keys."""
    return (gold.cube("order_date", "zone")
            .agg(F.grouping_id().cast("int").alias("grouping_id"),
                 F.sum("orders").alias("orders"),
                 F.sum("revenue").cast("decimal(30,2)").alias("revenue"))
            .select("order_date", "zone", "grouping_id", "orders", "revenue"))


def restatements_of_snapshots(tagged: DataFrame, tag: str = "snapshot", old: str = "then",
                              new: str = "now") -> DataFrame:
    """Restated (day, zone) figures from current orders of two snapshots tagged in one table.

    Old and new figures are conditional aggregates of one ``groupBy`` on
    (day, zone), so both gold versions and their comparison take a single
    aggregation and no join.
    """
    is_old, is_new = F.col(tag) == old, F.col(tag) == new
    g = (tagged.where(F.col("status") == "delivered")
         .groupBy(utc_date("order_ts").alias("order_date"), "zone")
         .agg(F.count_if(is_old).alias("_old_n"), F.count_if(is_new).alias("_new_n"),
              F.sum(F.when(is_old, F.col("amount"))).alias("_old_rev"),
              F.sum(F.when(is_new, F.col("amount"))).alias("_new_rev")))
    in_old, in_new = F.col("_old_n") > 0, F.col("_new_n") > 0
    change = F.when(~in_old, "added").when(~in_new, "removed").otherwise("changed")
    differs = ~in_old | ~in_new | (F.col("_old_n") != F.col("_new_n")) | ~F.col("_old_rev").eqNullSafe(F.col("_new_rev"))
    return g.where(differs).select(
        "order_date", "zone",
        F.when(in_old, F.col("_old_n")).alias("old_orders"), F.when(in_new, F.col("_new_n")).alias("new_orders"),
        F.when(in_old, F.col("_old_rev")).alias("old_revenue"), F.when(in_new, F.col("_new_rev")).alias("new_revenue"),
        change.alias("change"))


def reconcile(current: DataFrame, gold: DataFrame) -> DataFrame:
    """One row comparing delivered current orders with gold totals; ``ok`` when both pairs match.

    Both sides are stacked into one input and summed by a single global
    aggregate, so no join is needed to put the four figures side by side.
    """
    none_long, none_dec = F.lit(None).cast("bigint"), F.lit(None).cast("decimal(30,2)")
    silver = current.where(F.col("status") == "delivered").select(
        F.lit(1).cast("bigint").alias("s_n"), F.col("amount").cast("decimal(30,2)").alias("s_amt"),
        none_long.alias("g_n"), none_dec.alias("g_amt"))
    gold_side = gold.select(none_long.alias("s_n"), none_dec.alias("s_amt"),
                            F.col("orders").alias("g_n"), F.col("revenue").cast("decimal(30,2)").alias("g_amt"))
    totals = silver.unionByName(gold_side).agg(
        F.count("s_n").alias("silver_orders"),
        F.coalesce(F.sum("g_n"), F.lit(0)).cast("bigint").alias("gold_orders"),
        F.sum("s_amt").cast("decimal(30,2)").alias("silver_revenue"),
        F.sum("g_amt").cast("decimal(30,2)").alias("gold_revenue"))
    ok = (F.col("silver_orders") == F.col("gold_orders")) & F.col("silver_revenue").eqNullSafe(F.col("gold_revenue"))
    return totals.select("silver_orders", "gold_orders", "silver_revenue", "gold_revenue", ok.alias("ok"))


def touched_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Order days of every order whose current row changed or appeared, before and after the change.

    These are the days whose rows are not the same before and after. Rows are compared
    whole, NULL equal to NULL, by their number and two sums of hashes per day, so no
    order is sent anywhere.
    """
    cols = before.columns
    row = [*cols, *[F.col(c).isNull() for c in cols]]
    sides = before.withColumn("_sign", F.lit(-1)).unionByName(after.select(*cols).withColumn("_sign", F.lit(1)))
    sums = [F.sum(F.col("_sign") * h.cast("decimal(20,0)")) for h in (F.xxhash64(*row), F.xxhash64(F.lit("again"), *row))]
    return (sides.groupBy(utc_date("order_ts").alias("order_date"))
            .agg(F.sum("_sign").alias("_n"), sums[0].alias("_a"), sums[1].alias("_b"))
            .where("_n != 0 or _a != 0 or _b != 0").select("order_date"))


def refresh_days(gold: DataFrame, current: DataFrame, days: DataFrame) -> DataFrame:
    """Gold with the given order days recomputed from current orders; other rows are kept as they are.

    ``days`` is a one-column table of ``order_date`` values (NULL may be one).
    A chosen day without deliveries left has no row afterwards.
    """
    d = days.select("order_date").distinct()
    kept = gold.join(d, gold["order_date"].eqNullSafe(d["order_date"]), "left_anti")
    fresh = daily_revenue(current)
    redone = fresh.join(d, fresh["order_date"].eqNullSafe(d["order_date"]), "left_semi")
    return kept.select(*GOLD_COLUMNS).unionByName(redone.select(*GOLD_COLUMNS))
