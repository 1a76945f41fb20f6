"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

The input folder holds one Parquet table per name: ``order_feed`` (landed
order versions), ``landing_json`` (raw landing lines of the web channel),
``run_log``, ``erasure_requests`` and ``column_classes``. Jobs that write
tables write them to a fresh run folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they published, read back.

Where a job needs a split point in the batch calendar (merge tests, restated
gold), it uses the middle batch: the lower middle of the distinct batches in
stamp order. Default parameters are module constants below.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import (CURRENT_COLUMNS, LANDING_FIELDS, batch_stamp, batch_time, record_variant, safe_amount,
                         safe_instant, utc_date)
from ..operators import history, landing_checks, metrics, privacy, quality, rings, runlog, signals, versions
from ..sources import TableStore, batch_range, configure, parse_lines, read_or_none, run_dir
from ..sources.tables import stored
from ..streaming.live import FEED_SCHEMA
from . import pipeline
from .lasting import OrderTables
from .merges import merge_by_day, orders_by_day
from .published import publish_orders

# Default parameters of the jobs.
LATE_MAX_LAG_SECONDS = 24 * 3600
QUALITY_MAX_SHARE = 0.05
RETAIN_KEEP_DAYS = 30
RUN_HEALTH_MAX_AGE_SECONDS = 24 * 3600
WINDOW_MINUTES = 10
MIN_SHARED_CUSTOMERS = 6
MIN_REFUNDS = 4
MIN_REFUND_RATE = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _feed(spark, data_dir):
    return _table(configure(spark), data_dir, "order_feed")


def _lines(spark, data_dir):
    return _table(configure(spark), data_dir, "landing_json")


def _landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of the landing lines; source files are named under the input folder."""
    return parse_lines(_lines(spark, data_dir), source_root=data_dir)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, run_dir(spark, job))


def _batches(df: DataFrame) -> list[str]:
    """The distinct batch stamps, ascending (a calendar, so a small list)."""
    return [r[0] for r in df.select("batch").where(F.col("batch").isNotNull()).distinct().orderBy("batch").collect()]


def middle_batch(df: DataFrame) -> str | None:
    """Lower middle of the distinct batch stamps."""
    stamps = _batches(df)
    return stamps[(len(stamps) - 1) // 2] if stamps else None


# Ingestion and the pipeline ---------------------------------------------------

def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing line into bronze with lineage, replace bronze and log its size."""
    store = _store(spark, "bronze_ingest")
    pipeline.ingest_bronze(store, _landing_records(spark, data_dir))
    return pipeline.read_bronze(store)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and revenue per order day and zone, computed without publishing anything."""
    return metrics.daily_revenue(versions.current_orders(_feed(spark, data_dir)))


def silver_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current-orders table from the order feed, replace it and log its size."""
    store = _store(spark, "silver_current_orders")
    pipeline.build_current(store, _feed(spark, data_dir))
    return store.read(pipeline.CURRENT).select(*CURRENT_COLUMNS)


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build current orders, check them, publish daily revenue by zone, and return it sorted for preview.

    Current orders are written once and both the checks and gold read that
    table, so the latest-version pick runs a single time.
    """
    store = _store(spark, "gold_daily_revenue")
    pipeline.build_current(store, _feed(spark, data_dir))
    pipeline.publish_gold(store, store.read(pipeline.CURRENT), _table(spark, data_dir, "column_classes"))
    return store.read(pipeline.GOLD).orderBy("order_date", "zone")


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pre-publish checks of current orders; fail once naming every failed check."""
    current = versions.current_orders(_feed(spark, data_dir))
    report = quality.silver_checks(current, _table(spark, data_dir, "column_classes"))
    rows = quality.enforce_checks(report)
    return spark.createDataFrame(rows, "check_name string, ok boolean, detail string")


def orders_end_to_end(spark: SparkSession, data_dir: str, run_id: str = "manual") -> DataFrame:
    """Landing lines to checked gold in one run, logging every step under one run id."""
    store = _store(spark, "orders_end_to_end")
    return pipeline.run_orders(store, _landing_records(spark, data_dir),
                               _table(spark, data_dir, "column_classes"), run_id)


def publish_catalog(spark: SparkSession, data_dir: str, run_id: str = "manual") -> DataFrame:
    """Landing lines to checked gold as catalog tables; returns their columns with meaning, class and table size."""
    records = _landing_records(spark, data_dir)
    return publish_orders(spark, run_dir(spark, "publish_catalog"), records, _table(spark, data_dir, "column_classes"), run_id)


def run_log_append(spark: SparkSession, data_dir: str, run_id: str = "manual") -> DataFrame:
    """Append a silver step's row to an existing run log; earlier rows stay as they were."""
    store = _store(spark, "run_log_append")
    store.append(pipeline.RUN_LOG, _table(configure(spark), data_dir, "run_log")
                 .select("logged_at", "run_id", "step", "rows", "note"))
    pipeline.build_current(store, _feed(spark, data_dir), run_id)
    return store.read(pipeline.RUN_LOG)


def incremental_bronze(spark: SparkSession, data_dir: str, high_water: str | None = "middle") -> DataFrame:
    """Append the landing batches above the high-water mark to bronze; return the appended rows.

    ``"middle"`` uses the middle batch of the landing lines as the mark.
    """
    lines = _lines(spark, data_dir)
    mark = middle_batch(lines) if high_water == "middle" else high_water
    store = _store(spark, "incremental_bronze")
    fresh = lines if mark is None else lines.where(F.col("batch") > F.lit(mark))
    return pipeline.ingest_bronze_incremental(store, parse_lines(fresh, source_root=data_dir), mark)


def _split_feed(spark, data_dir):
    feed = _feed(spark, data_dir)
    x = middle_batch(feed)
    return feed, x, feed.where(F.col("batch") <= F.lit(x)), feed.where(F.col("batch") > F.lit(x))


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batches after the middle batch into current orders built up to it."""
    _, _, old, new = _split_feed(spark, data_dir)
    store = _store(spark, "silver_upsert")
    pipeline.build_current(store, old)
    pipeline.merge_changes(store, new)
    return store.read(pipeline.CURRENT).select(*CURRENT_COLUMNS)


def _loaded(spark: SparkSession, data_dir: str, job: str, feed: DataFrame) -> OrderTables:
    """Lasting tables that hold the given landed versions."""
    tables = OrderTables(spark, run_dir(spark, job))
    tables.load(feed, _batches(feed), _table(spark, data_dir, "column_classes"))
    return tables


def incremental_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches after the middle batch into existing tables, rewriting only the gold days they touch."""
    _, _, old, new = _split_feed(spark, data_dir)
    tables = _loaded(spark, data_dir, "incremental_gold", old)
    tables.load(new, _batches(new), _table(spark, data_dir, "column_classes"))
    return tables.gold()


def withdraw_batch(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Take a batch back out of bronze, current orders and gold; returns what became of its orders.

    Without a ``batch`` it is the one with most rows, the newest of several.
    """
    feed = _feed(spark, data_dir)
    if batch is None:
        largest = feed.groupBy("batch").count().agg(F.max(F.struct("count", "batch")).alias("b")).first()["b"]
        batch = largest["batch"] if largest else ""
    return _loaded(spark, data_dir, "withdraw_batch", feed).withdraw(batch, _table(spark, data_dir, "column_classes"))


def backfill_dates(feed: DataFrame, after: str) -> DataFrame:
    """The order days that batches after ``after`` touched, plus the NULL day."""
    days = (feed.where(F.col("batch") > F.lit(after))
            .select(utc_date(safe_instant("order_ts")).alias("order_date")))
    return days.unionByName(feed.sparkSession.createDataFrame([(None,)], "order_date date")).distinct()


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold days touched by later batches into a gold built from earlier ones."""
    feed, x, old, _ = _split_feed(spark, data_dir)
    return _loaded(spark, data_dir, "gold_backfill", old).backfill(backfill_dates(feed, x), feed)


def replay_batches(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild current orders by merging the landed batches one at a time, in batch order.

    The feed is first laid out by batch (as bronze is), so each merge reads
    only its own batch folder, and current orders by day, so each merge
    rewrites only the days its orders are on. Every merge is published as a
    snapshot named by its batch, which is also the high-water mark: a replay
    restarted on the same ``root`` continues after the last published batch.
    """
    work = root or run_dir(spark, "replay_batches")
    current = orders_by_day(spark, f"{work}/current_orders")
    by_batch = f"{work}/feed_by_batch"
    if read_or_none(spark, by_batch) is None:
        _feed(spark, data_dir).hint("rebalance", "batch").write.partitionBy("batch").parquet(by_batch)
    feed = spark.read.schema(FEED_SCHEMA).parquet(by_batch)
    mark = current.latest_version()
    pending = feed.select("batch").distinct()
    if mark is not None:
        pending = pending.where(F.col("batch") > F.lit(mark))
    for (b,) in pending.orderBy("batch").collect():
        merge_by_day(current, feed.where(F.col("batch") == F.lit(b)), b)
    return current.read(current.latest_version()).select(*CURRENT_COLUMNS)


# Privacy and retention ------------------------------------------------------

def _subjects(spark, data_dir):
    feed, records = _feed(spark, data_dir), _landing_records(spark, data_dir)
    ids, emails = privacy.subject_keys(_table(spark, data_dir, "erasure_requests"), feed, records)
    return feed, records, ids, emails


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase requested customers from the landed versions; rebuild current orders and gold without them."""
    feed, _, ids, emails = _subjects(spark, data_dir)
    store = _store(spark, "erase_subjects")
    _erase_lines(spark, data_dir, store, ids, emails)
    kept = privacy.erase(feed, ids, emails)
    store.replace("order_feed", kept)
    remaining = store.read("order_feed")
    pipeline.build_current(store, remaining)
    pipeline.publish_gold(store, store.read(pipeline.CURRENT), _table(spark, data_dir, "column_classes"))
    return remaining


def _erase_lines(spark: SparkSession, data_dir: str, store: TableStore, ids: DataFrame,
                 emails: DataFrame) -> DataFrame:
    """Kept landing lines; the kept lines of every file that lost a line are stored as its rewrite."""
    lines = _lines(spark, data_dir)
    r = record_variant("line")
    with_ids = lines.select("*", F.variant_get(r, "$.customer_id", "string").alias("customer_id"),
                            F.variant_get(r, "$.customer_email", "string").alias("customer_email"))
    kept = privacy.erase_lines(lines, with_ids, ids, emails)
    erased = lines.join(kept, ["file_name", "line_no"], "left_anti")
    store.replace("landing_rewrite", kept.join(erased.select("file_name").distinct(), "file_name", "left_semi"))
    return kept.select("file_name", "line_no", "batch", "line")


def erase_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove requested customers' lines from the raw landing files; rewrite only affected files."""
    _, _, ids, emails = _subjects(spark, data_dir)
    return _erase_lines(spark, data_dir, _store(spark, "erase_landing_lines"), ids, emails)


def erasure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per erasure request: matching landed rows and raw lines."""
    return privacy.erasure_audit(_table(configure(spark), data_dir, "erasure_requests"),
                                 _feed(spark, data_dir), _landing_records(spark, data_dir))


def retain_cutoff(feed: DataFrame, keep_days: int, as_of: dt.datetime | None = None) -> str | None:
    """Stamp ``keep_days`` before ``as_of``, or before the newest batch's time when no time is given."""
    row = feed.agg((F.lit(as_of).cast("timestamp") if as_of else F.max(batch_time("batch"))).alias("t")).select(
        batch_stamp(F.col("t") - F.make_interval(days=F.lit(keep_days))).alias("c")).first()
    return row["c"]


def retain_batches(spark: SparkSession, data_dir: str, keep_days: int = RETAIN_KEEP_DAYS,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Keep the landed batches within ``keep_days`` of ``as_of`` (the newest batch if not given) in bronze.

    Without any readable batch stamp there is no cutoff, and everything is kept.

    The batch filter is a plain predicate on ``batch`` and reaches the scan.
    """
    feed = _feed(spark, data_dir)
    cutoff = retain_cutoff(feed, keep_days, as_of)
    store = _store(spark, "retain_batches")
    store.replace(pipeline.BRONZE, feed if cutoff is None else feed.where(F.col("batch") >= F.lit(cutoff)))
    return store.read(pipeline.BRONZE)


def drop_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed without the columns the data dictionary classes as restricted."""
    return quality.drop_restricted(_feed(spark, data_dir), _table(spark, data_dir, "column_classes"))


# Quality ---------------------------------------------------------------------

def _current(spark, data_dir):
    return versions.current_orders(_feed(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write quarantined current orders with reasons and the good ones as separate tables."""
    store = _store(spark, "quarantine")
    flagged = quality.quarantine_reasons(_current(spark, data_dir))
    store.replace("orders_checked", flagged)
    checked = store.read("orders_checked")
    store.replace("orders_good", checked.where(F.size("reasons") == 0).drop("reasons"))
    store.replace("orders_quarantined", checked.where(F.size("reasons") > 0))
    return store.read("orders_quarantined")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders per (batch, quarantine reason), for the quality report and alerting."""
    return quality.quarantine_summary(_current(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, max_share: float = QUALITY_MAX_SHARE) -> DataFrame:
    """The gate row; raises when the quarantined share passes ``max_share``."""
    gate = quality.quality_gate(_current(spark, data_dir), max_share)
    row = gate.first()
    quality.enforce_gate(spark.createDataFrame([row], gate.schema))
    return spark.createDataFrame([row], gate.schema)


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed values that are present but fail the safe casts, per batch and column."""
    return quality.cast_failures(_feed(spark, data_dir))


def pii_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restricted columns found in the current-orders and gold outputs."""
    current = _current(spark, data_dir)
    outputs = {"silver": current, "gold": metrics.daily_revenue(current)}
    return quality.pii_leaks(outputs, _table(spark, data_dir, "column_classes"))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone and status spellings that differ only in case, spaces or Unicode form."""
    return quality.category_variants(_feed(spark, data_dir))


def gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered current orders and revenue next to gold totals; gold is replaced only when they agree."""
    store = _store(spark, "gold_reconciliation")
    pipeline.build_current(store, _feed(spark, data_dir))
    return pipeline.publish_gold_reconciled(store, store.read(pipeline.CURRENT))


def safe_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row typed: amount to decimal(10,2), both times to instants, bad values NULL."""
    return _feed(spark, data_dir).select("order_id", safe_amount("amount").alias("amount"),
                                         safe_instant("order_ts").alias("order_ts"),
                                         safe_instant("updated_at").alias("updated_at"), "batch", "source_file")


# Run log -----------------------------------------------------------------------

def _log(spark, data_dir):
    return _table(configure(spark), data_dir, "run_log")


def run_log_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest log entry of every (run, step), so retries and repeated appends count once."""
    return runlog.latest_entries(_log(spark, data_dir))


def rows_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows moved per step and run, derived from consecutive logged table sizes."""
    return runlog.rows_moved(_log(spark, data_dir))


def run_health(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
               max_age_seconds: int = RUN_HEALTH_MAX_AGE_SECONDS) -> DataFrame:
    """Run health as of ``as_of`` (default: the newest log time)."""
    log = _log(spark, data_dir)
    if as_of is None:
        as_of = log.agg(F.max("logged_at")).first()[0]
    store = _store(spark, "run_health")
    store.replace("run_health", runlog.run_health(log, as_of, max_age_seconds))
    health = store.read("run_health")
    store.append("alerts", health.where("stale").select("step", "last_logged_at", "age_seconds"))
    return health


def retried_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run steps that logged more than once, with how their logged sizes differ."""
    return runlog.retried_steps(_log(spark, data_dir))


# Landing lines -------------------------------------------------------------------

def batch_range_scan(spark: SparkSession, data_dir: str, from_batch: str | None = "middle",
                     to_batch: str | None = None) -> DataFrame:
    """Records of the landing batches in an inclusive stamp range (default: middle batch onwards)."""
    lines = _lines(spark, data_dir)
    lo = middle_batch(lines) if from_batch == "middle" else from_batch
    picked = lines.where(batch_range(F.col("batch"), lo, to_batch))
    return parse_lines(picked).select(*LANDING_FIELDS, "batch")


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, blank lines, records and records that are not complete JSON objects."""
    return landing_checks.file_row_counts(_lines(spark, data_dir))


def json_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrupt landing lines to a quarantine table and return them."""
    bad = landing_checks.corrupt_lines(_lines(spark, data_dir)).select("file_name", "line_no", "batch", "line")
    store = _store(spark, "json_corrupt_lines")
    store.replace("corrupt_lines", bad)
    return store.read("corrupt_lines")


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON fields outside the declared landing schema, with the lines and batches carrying them."""
    return landing_checks.undeclared_fields(_lines(spark, data_dir))


def type_mismatch_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and field, landing values the declared schema cannot read and turns into NULL."""
    return landing_checks.type_mismatch_fields(_lines(spark, data_dir))


# Versions and feed profiling ---------------------------------------------------------

def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row numbered by version within its order, newest first."""
    return versions.rank_versions(_feed(spark, data_dir))


def duplicate_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids held by two or more landed rows, with their counts."""
    return versions.duplicate_keys(_feed(spark, data_dir), ["order_id"])


def latest_batch(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The newest landed batch, at or before ``as_of`` when given."""
    return versions.latest_batch(_feed(spark, data_dir), as_of)


def open_orders(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows still placed in the newest batch at or before ``as_of``: orders awaiting completion."""
    return versions.open_orders(_feed(spark, data_dir), as_of)


def resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: rows received, distinct payloads and exact re-sends."""
    return versions.resend_profile(_feed(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of status changes between successive versions of the same order."""
    return versions.status_transitions(_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, max_lag_seconds: int = LATE_MAX_LAG_SECONDS) -> DataFrame:
    """Orders whose first landing came more than ``max_lag_seconds`` after they were placed."""
    return versions.late_arrivals(_feed(spark, data_dir), max_lag_seconds)


def landing_lag_profile(spark: SparkSession, data_dir: str,
                        max_lag_seconds: int = LATE_MAX_LAG_SECONDS) -> DataFrame:
    """Per landing batch, the orders first landed in it and how late they were."""
    return versions.landing_lag_profile(_feed(spark, data_dir), max_lag_seconds)


def refund_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refund day, refunded orders and the time from delivery to refund."""
    return versions.refund_latency(_feed(spark, data_dir))


def zone_conformed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with zone spellings folded to one normal form, and how many spellings merged."""
    feed = _feed(spark, data_dir)
    return quality.conformed_revenue(versions.current_orders(feed), zones=feed)


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose newest versions share one update time but differ in content."""
    return versions.version_conflicts(_feed(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per order over all its landed versions."""
    return versions.order_history(_feed(spark, data_dir))


def never_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders still placed although newer batches have landed since."""
    feed = _feed(spark, data_dir)
    return versions.never_completed(feed, versions.current_orders(feed))


def batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed batches with their UTC time, rows, files and orders."""
    return versions.batch_calendar(_feed(spark, data_dir))


# Revenue -------------------------------------------------------------------------------

def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and revenue by day and zone, by day, by zone and overall."""
    return metrics.revenue_cube(metrics.daily_revenue(_current(spark, data_dir)))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold figures that changed once the batches after the middle batch landed.

    Both snapshots of current orders come from one latest-version pass, and
    both gold versions with their comparison from one aggregate.
    """
    feed = _feed(spark, data_dir)
    tagged = versions.current_orders_then_and_now(feed, middle_batch(feed))
    return metrics.restatements_of_snapshots(tagged)


def courier_zone_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per zone and hour of day, to plan how many couriers each zone needs."""
    return metrics.zone_load(_current(spark, data_dir))


def gold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure that gold ever showed, with the batches it held for."""
    return history.gold_history(_feed(spark, data_dir))


# Fraud signals -----------------------------------------------------------------------------

def shared_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards used by at least six customers inside one 10-minute window."""
    return signals.shared_cards(_current(spark, data_dir), WINDOW_MINUTES, MIN_SHARED_CUSTOMERS)


def shared_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-card windows with an approximate distinct-customer count."""
    return signals.shared_cards_approx(_current(spark, data_dir), WINDOW_MINUTES, MIN_SHARED_CUSTOMERS)


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer of every ring of shared cards, with their orders and spend in it."""
    return rings.fraud_rings(stored(_current(spark, data_dir), "current_orders"), WINDOW_MINUTES, MIN_SHARED_CUSTOMERS)


def refund_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least four refunded current orders making up half or more of their orders."""
    return signals.refund_abuse(_current(spark, data_dir), MIN_REFUNDS, MIN_REFUND_RATE)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and customers per card per 10-minute window."""
    return signals.card_velocity(_current(spark, data_dir), WINDOW_MINUTES)


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend and cards per customer per 10-minute window."""
    return signals.customer_velocity(_current(spark, data_dir), WINDOW_MINUTES)


def fraud_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the fraud-signal table with every shared-card window and refund abuser.

    Current orders are written once and both signals read them, so the
    latest-version pick runs a single time.
    """
    store = _store(spark, "fraud_signals")
    store.replace(pipeline.CURRENT, _current(spark, data_dir))
    current = store.read(pipeline.CURRENT)
    table = signals.fraud_signals(signals.shared_cards(current, WINDOW_MINUTES, MIN_SHARED_CUSTOMERS),
                                  signals.refund_abuse(current, MIN_REFUNDS, MIN_REFUND_RATE))
    store.replace("fraud_signals", table)
    return store.read("fraud_signals")
