"""Versioned order feeds: picking, merging, numbering and profiling order versions.

The feed is a change log without deletes: every row is a full image of one
order (``order_id``) at one version (``updated_at``). Rows arrive in no order,
may be re-sent exactly, and an older version may land after a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    CURRENT_COLUMNS,
    LANDING_FIELDS,
    VERSION_ORDER,
    batch_time,
    safe_amount,
    safe_instant,
    typed_versions,
    utc_date,
)
from .sequence import number_rows, with_previous


def _present(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def latest_versions(typed: DataFrame, key: str = "order_id") -> DataFrame:
    """Keep the whole latest row per key from already-typed versions.

    The version order compares ``VERSION_ORDER`` descending with NULL last,
    which is exactly the maximum of a struct of those columns (Spark orders
    NULL lowest inside a struct). A grouped ``max`` aggregates partially before
    the shuffle, so each map task sends at most one row per key, however hot
    the key (all NULL keys form one order and collapse the same way).
    """
    order = _present(typed, VERSION_ORDER)
    rest = [c for c in typed.columns if c != key and c not in order]
    best = typed.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_v"))
    cols = [key] + [c for c in typed.columns if c != key]
    return best.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in cols])


def current_orders(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Current orders: the latest version of each order, email dropped, values safely cast.

    A winning row is kept whole; its NULLs are never filled from older
    versions, and bad values are kept rather than rejected.
    """
    typed = typed_versions(feed)
    cols = _present(typed, CURRENT_COLUMNS)
    return latest_versions(typed.select(*cols), key)


def current_orders_then_and_now(feed: DataFrame, as_of_batch: str, key: str = "order_id",
                                tag: str = "snapshot") -> DataFrame:
    """Current orders as of ``as_of_batch`` and now, from one grouped pass, told apart by ``tag``.

    One aggregate keeps two maxima per order: over all versions (``now``),
    and over the versions that landed in batches up to ``as_of_batch``
    (``then``). Both come out of the same shuffle as two tagged rows.
    """
    typed = typed_versions(feed)
    cols = _present(typed, CURRENT_COLUMNS)
    typed = typed.select(*cols)
    order = _present(typed, VERSION_ORDER)
    rest = [c for c in cols if c != key and c not in order]
    version = F.struct(*order, *rest)
    both = typed.groupBy(key).agg(F.max(version).alias("_now"),
                                  F.max(F.when(F.col("batch") <= F.lit(as_of_batch), version)).alias("_then"))
    rows = both.select(key, F.explode(F.array(
        F.struct(F.lit("then").alias("t"), F.col("_then").alias("v")),
        F.struct(F.lit("now").alias("t"), F.col("_now").alias("v")))).alias("_s")).where(F.col("_s.v").isNotNull())
    return rows.select(F.col("_s.t").alias(tag),
                       *[F.col(key) if c == key else F.col(f"_s.v.{c}").alias(c) for c in cols])


def upsert_current(current: DataFrame, changes: DataFrame, key: str = "order_id", one_pass: bool = False) -> DataFrame:
    """Merge newly landed versions into current orders.

    Only orders that appear in the changes can change. Current rows are
    tagged against the distinct change keys (a join adaptive execution
    broadcasts when the key set is small, so the current table is not
    shuffled); untouched rows pass through as they are, and only the touched
    orders are re-aggregated together with their new versions. The result
    equals a full rebuild, an older version landing late never replaces a
    newer one, and merging the same changes twice gives the same table.

    With ``one_pass`` all current rows are aggregated together with the changes. That
    moves less data when the changes are as many as the current rows.
    """
    cols = _present(current, CURRENT_COLUMNS)
    typed = typed_versions(changes).select(*cols)
    if one_pass:
        return latest_versions(current.select(*cols).unionByName(typed), key)
    keys = typed.select(F.col(key).alias("_change_key")).distinct().withColumn("_touched", F.lit(True))
    tagged = current.select(*cols).join(keys, F.col(key).eqNullSafe(F.col("_change_key")), "left")
    untouched = tagged.where(F.col("_touched").isNull()).select(*cols)
    touched = tagged.where(F.col("_touched").isNotNull()).select(*cols)
    return untouched.unionByName(latest_versions(touched.unionByName(typed), key))


def version_order_desc(df: DataFrame) -> list[Column]:
    """Version order, latest first, on landed rows (values cast for the comparison).

    After the compared columns, the landed texts of the cast values and the
    email break the remaining ties, so rows that tie only after the casts
    still get a reproducible order.
    """
    cast = {"amount": safe_amount("amount"), "order_ts": safe_instant("order_ts"),
            "updated_at": safe_instant("updated_at")}
    order = [cast.get(c, F.col(c)).desc_nulls_last() for c in VERSION_ORDER if c in df.columns]
    ties = [F.col(c).desc_nulls_last() for c in ("updated_at", "order_ts", "amount", "customer_email")
            if c in df.columns]
    return order + ties


def version_order_asc(df: DataFrame) -> list[Column]:
    """Version order, oldest first, as plain columns (ascending, NULL first)."""
    cast = {"amount": safe_amount("amount"), "order_ts": safe_instant("order_ts"),
            "updated_at": safe_instant("updated_at")}
    return [cast.get(c, F.col(c)) for c in VERSION_ORDER if c in df.columns] + [
        F.col(c) for c in ("updated_at", "order_ts", "amount", "customer_email") if c in df.columns]


def rank_versions(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Every landed row with ``version_rank``: 1 for the latest version of its order, counting up."""
    return number_rows(feed, [key], version_order_desc(feed), "version_rank")


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in two or more rows, with their row counts (NULL is one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def latest_batch(feed: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row: the greatest batch not above ``as_of`` (any when NULL); NULL when none."""
    b = F.col("batch")
    eligible = b if as_of is None else F.when(b <= F.lit(as_of), b)
    return feed.agg(F.max(eligible).alias("latest_batch"))


def open_orders(feed: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rows still ``placed`` in the newest batch at or before ``as_of``, as landed."""
    newest = latest_batch(feed, as_of).withColumnRenamed("latest_batch", "batch")
    placed = feed.where(F.col("status") == "placed")
    # One-row right side: broadcasting it is always within bounds.
    return placed.join(F.broadcast(newest), "batch", "left_semi").select(*feed.columns)


def resend_profile(feed: DataFrame) -> DataFrame:
    """Per batch: rows, distinct nine-field payloads and exact re-sends (rows minus payloads)."""
    per_payload = feed.groupBy("batch", *LANDING_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (per_payload.groupBy("batch")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("payloads"))
            .withColumn("resends", F.col("rows") - F.col("payloads")))


def status_transitions(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Counts of (from_status, to_status) over successive versions of each order, oldest first."""
    rows = feed.where(F.col(key).isNotNull())
    prev = with_previous(rows, [key], version_order_asc(rows), "status", "from_status")
    changed = F.col("has_from_status") & ~F.col("from_status").eqNullSafe(F.col("status"))
    return (prev.where(changed)
            .groupBy("from_status", F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def late_arrivals(feed: DataFrame, max_lag_seconds: int = 24 * 3600, key: str = "order_id") -> DataFrame:
    """Orders whose first batch landed more than ``max_lag_seconds`` after the order was placed."""
    lag = F.unix_seconds(batch_time("first_batch")) - F.unix_seconds(F.col("order_ts"))
    return (_first_landing(feed, key).where(F.col("order_ts").isNotNull())
            .withColumn("lag_seconds", lag)
            .where(F.col("lag_seconds") > max_lag_seconds)
            .select(key, "order_ts", "first_batch", "lag_seconds"))


def _first_landing(feed: DataFrame, key: str) -> DataFrame:
    return (feed.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.min("batch").alias("first_batch"), F.min(safe_instant("order_ts")).alias("order_ts")))


def landing_lag_profile(feed: DataFrame, max_lag_seconds: int = 24 * 3600, key: str = "order_id") -> DataFrame:
    """Per landing batch, the orders that first landed in it and how late they were.

    An order's lag is its first batch's time minus its earliest parsable
    order time; orders without one are left out. ``late_orders`` counts lags
    above ``max_lag_seconds``.
    """
    lag = F.unix_seconds(batch_time("first_batch")) - F.unix_seconds(F.col("order_ts"))
    return (_first_landing(feed, key).where(F.col("order_ts").isNotNull())
            .withColumn("lag", lag)
            .groupBy(F.col("first_batch").alias("batch"))
            .agg(F.count(F.lit(1)).alias("new_orders"),
                 F.count_if(F.col("lag") > max_lag_seconds).alias("late_orders"),
                 F.min("lag").alias("min_lag_seconds"), F.max("lag").alias("max_lag_seconds")))


def refund_latency(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Per UTC day of refund: refunded orders and seconds from first delivered to first refunded version.

    Only orders with both a ``delivered`` and a later (or same-time)
    ``refunded`` version with parsable update times count.
    """
    u = safe_instant("updated_at")
    per_order = (feed.where(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.min(F.when(F.col("status") == "delivered", u)).alias("delivered_at"),
                      F.min(F.when(F.col("status") == "refunded", u)).alias("refunded_at")))
    latency = F.unix_seconds(F.col("refunded_at")) - F.unix_seconds(F.col("delivered_at"))
    return (per_order.where(F.col("delivered_at").isNotNull() & F.col("refunded_at").isNotNull()
                            & (F.col("refunded_at") >= F.col("delivered_at")))
            .withColumn("latency", latency)
            .groupBy(utc_date("refunded_at").alias("refund_date"))
            .agg(F.count(F.lit(1)).alias("refunds"), F.min("latency").alias("min_latency_seconds"),
                 F.max("latency").alias("max_latency_seconds"),
                 F.sum("latency").alias("total_latency_seconds")))


def version_conflicts(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """Orders whose newest versions share one update time but differ in content."""
    content = ["customer_id", "card_id", "zone", "amount", "status", "order_ts"]
    typed = feed.where(F.col(key).isNotNull()).withColumn("_u", safe_instant("updated_at"))
    newest = typed.groupBy(key).agg(F.max("_u").alias("_u"))
    tied = typed.join(newest, [key, "_u"], "left_semi")
    per_variant = tied.groupBy(key, "_u", *content).agg(F.count(F.lit(1)).alias("n"))
    return (per_variant.groupBy(key, F.col("_u").alias("updated_at"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .where(F.col("variants") >= 2))


def order_history(feed: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per order: versions, distinct payloads, first/last batch, batches, first and latest status."""
    rows = feed.where(F.col(key).isNotNull())
    order = F.struct(*version_order_asc(rows))
    per_payload = rows.groupBy(key, *LANDING_FIELDS[1:]).agg(F.count(F.lit(1)).alias("n"))
    payloads = per_payload.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_versions"))
    summary = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        F.count_distinct("batch").alias("batches"),
        F.min_by("status", order).alias("first_status"),
        F.max_by("status", order).alias("latest_status"),
    )
    return summary.join(payloads, key).select(
        key, "versions", "distinct_versions", "first_batch", "last_batch", "batches",
        "first_status", "latest_status")


def batch_calendar(feed: DataFrame) -> DataFrame:
    """One row per batch: its UTC time, rows, distinct files and distinct non-NULL orders."""
    return (feed.groupBy("batch")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("source_file").alias("files"),
                 F.count_distinct("order_id").alias("orders"))
            .select("batch", batch_time("batch").alias("batch_time"), "rows", "files", "orders"))


def never_completed(feed: DataFrame, current: DataFrame | None = None, key: str = "order_id") -> DataFrame:
    """Current orders still ``placed`` although newer batches have landed since.

    ``batches_since`` counts the distinct batches above the order's batch: the
    distinct batches (one row each, a small table) are ranked once, and each
    order looks its batch up in that ranking.
    """
    current = current if current is not None else current_orders(feed)
    batches = feed.select("batch").where(F.col("batch").isNotNull()).distinct()
    ranked = batches.withColumn("batches_since",
                                F.count(F.lit(1)).over(Window.orderBy(F.col("batch").desc())) - 1)
    placed = current.where(F.col(key).isNotNull() & (F.col("status") == "placed"))
    return (placed.join(ranked, "batch")
            .where(F.col("batches_since") > 0)
            .select(key, "customer_id", "zone", "order_ts", "batch", F.col("batches_since").cast("bigint")))
