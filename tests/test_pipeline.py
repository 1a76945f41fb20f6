"""Pipeline runs on small landing folders: end to end, failures, incremental loads and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from orderlake.operators.metrics import daily_revenue
from orderlake.operators.quality import ChecksFailed
from orderlake.operators.versions import current_orders
from orderlake.plans import pipeline
from orderlake.plans.lasting import OrderTables
from orderlake.sources import TableStore, read_landing, run_dir, write_landing

CLASSES = "table_name string, column_name string, class string, meaning string"


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/order_feed.parquet")


@pytest.fixture(scope="module")
def landing(spark, feed):
    root = f"{run_dir(spark, 'test_landing')}/orders"
    write_landing(feed, root, files_per_batch=2)
    return root


def _classes(spark, restricted=("customer_email",)):
    return spark.createDataFrame([("silver", c, "Restricted", "made-up entry") for c in restricted], CLASSES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_end_to_end_logs_every_step_and_reruns_cleanly(spark, landing, feed):
    store = TableStore(spark, run_dir(spark, "test_e2e"))
    records = read_landing(spark, landing)
    gold = pipeline.run_orders(store, records, _classes(spark), run_id="r1")
    want = _rows(daily_revenue(current_orders(feed)))
    assert _rows(gold) == want
    pipeline.run_orders(store, records, _classes(spark), run_id="r2")
    assert _rows(store.read(pipeline.GOLD)) == want
    log = store.read(pipeline.RUN_LOG)
    steps = {(r.run_id, r.step): r.rows for r in log.collect()}
    assert set(steps) == {(r, s) for r in ("r1", "r2") for s in ("bronze", "silver", "gold")}
    assert steps[("r1", "bronze")] == feed.count()
    assert steps[("r1", "silver")] == current_orders(feed).count()


def test_failed_check_publishes_nothing(spark, landing):
    store = TableStore(spark, run_dir(spark, "test_fail"))
    records = read_landing(spark, landing)
    pipeline.run_orders(store, records, _classes(spark))
    before = _rows(store.read(pipeline.GOLD))
    with pytest.raises(ChecksFailed, match="no_personal_columns: zone"):
        pipeline.run_orders(store, records, _classes(spark, ("customer_email", "ZONE")))
    assert _rows(store.read(pipeline.GOLD)) == before


def test_incremental_bronze_per_batch_equals_full_load_and_repeats_add_nothing(spark, landing):
    store = TableStore(spark, run_dir(spark, "test_incremental"))
    stamps = [r[0] for r in read_landing(spark, landing).select("batch").distinct().orderBy("batch").collect()]
    cut = stamps[len(stamps) // 2]
    first = pipeline.ingest_bronze_incremental(store, read_landing(spark, landing, to_batch=cut))
    assert first.count() == read_landing(spark, landing, to_batch=cut).count()
    # A stopped run repeated with the same mark rewrites the same batch folders.
    for _ in range(2):
        pipeline.ingest_bronze_incremental(store, read_landing(spark, landing, from_batch=cut), high_water=cut)
    pipeline.ingest_bronze_incremental(store, read_landing(spark, landing))
    cols = ["order_id", "customer_id", "customer_email", "amount", "status", "batch", "source_file"]
    assert _rows(pipeline.read_bronze(store).select(cols)) == _rows(read_landing(spark, landing).select(cols))
    marks = store.read(pipeline.HIGH_WATER).agg(F.max("batch")).first()[0]
    assert marks == stamps[-1]


def test_merge_then_refresh_gold_equals_full_rebuild(spark, feed):
    stamps = [r[0] for r in feed.select("batch").distinct().orderBy("batch").collect()]
    cut = len(stamps) // 3
    tables = OrderTables(spark, run_dir(spark, "test_merge"))
    tables.load(feed.where(F.col("batch") < stamps[cut]), stamps[:cut], _classes(spark))
    for _ in range(2):
        tables.load(feed.where(F.col("batch") >= stamps[cut]), stamps[cut:], _classes(spark))
    assert _rows(tables.current()) == _rows(current_orders(feed).select(*tables.current().columns))
    assert _rows(tables.gold()) == _rows(daily_revenue(current_orders(feed)))


def test_backfill_replaces_only_chosen_days(spark, feed):
    stamps = [r[0] for r in feed.select("batch").distinct().orderBy("batch").collect()][:60]
    old = feed.where(F.col("batch") <= stamps[-1])
    tables = OrderTables(spark, run_dir(spark, "test_backfill"))
    tables.load(old, stamps, _classes(spark))
    stale = daily_revenue(current_orders(old))
    days = spark.createDataFrame([(r[0],) for r in stale.select("order_date").distinct().orderBy(F.desc("order_date")).limit(3).collect()],
                                 "order_date date")
    chosen = {r[0] for r in days.collect()}
    got, fresh = tables.backfill(days, feed), daily_revenue(current_orders(feed))
    assert _rows(got) == _rows(fresh.where(F.col("order_date").isin(list(chosen))))
    other = ~F.col("order_date").isin(list(chosen)) | F.col("order_date").isNull()
    assert _rows(tables.gold().where(other)) == _rows(stale.where(other))


def test_table_from_sql_counts_and_stores_the_query_result(spark):
    store = TableStore(spark, run_dir(spark, "test_sql"))
    orders = spark.createDataFrame([("Z1", 3), ("Z1", 4), ("Z2", 5)], "zone string, n int")
    assert store.materialize_sql("per_zone", "SELECT zone, max(n) AS top FROM made_up GROUP BY zone", {"made_up": orders}) == 2
    assert _rows(store.read("per_zone")) == [("Z1", 4), ("Z2", 5)]


def test_failed_write_leaves_the_old_table(spark):
    store = TableStore(spark, run_dir(spark, "test_lost"))
    store.replace("t", spark.range(3))
    breaks = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id")).otherwise(
        F.raise_error("made up for the test").cast("long")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        store.replace("t", breaks)
    assert store.read("t").count() == 3
    store.replace("t", store.read("t").where("id > 0"))
    assert _rows(store.read("t")) == [(1,), (2,)]


def test_only_batch_folders_in_range_are_read(spark, landing):
    from orderlake.sources import read_landing_lines
    stamps = [r[0] for r in read_landing_lines(spark, landing).select("batch").distinct().orderBy("batch").collect()]
    files = read_landing_lines(spark, landing, stamps[1], stamps[2]).inputFiles()
    assert {f.split("batch=")[1].split("/")[0] for f in files} == set(stamps[1:3])
    assert read_landing_lines(spark, landing, "9", None).count() == 0


def _orders(spark, folder, rows):
    schema = ("order_id string, customer_id string, customer_email string, card_id string, zone string, amount double, "
              "status string, order_ts string, updated_at string, batch string, source_file string")
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/order_feed.parquet")


def test_quarantine_of_clean_bad_and_no_orders(spark):
    from orderlake.plans import jobs
    good = ("o1", "C1", None, "K1", "Z", 1.0, "placed", "2025-01-01T00:00:00Z", "2025-01-01T00:00:00Z", "20250101T000000Z", "f")
    bad = ("o2", None, None, "K1", "Z", -1.0, "odd", "2025-01-01T00:00:00Z", "2025-01-01T00:00:00Z", "20250101T000000Z", "f")
    for rows, want in (([good], []), ([], []), ([good, bad], [["amount_negative", "status_unknown", "customer_missing"]])):
        folder = run_dir(spark, "test_quarantine")
        _orders(spark, folder, rows)
        found = jobs.quarantine(spark, folder)
        assert found.columns[-1] == "reasons" and [r.reasons for r in found.collect()] == want


def test_retention_by_given_time_and_without_stamps(spark):
    import datetime as dt
    from orderlake.plans import jobs
    row = ("o1", "C1", None, "K1", "Z", 1.0, "placed", None, None)
    folder = run_dir(spark, "test_retention")
    _orders(spark, folder, [(*row, "20250101T000000Z", "f"), (*row, "20250301T000000Z", "f")])
    kept = jobs.retain_batches(spark, folder, keep_days=30, as_of=dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc))
    assert [r.batch for r in kept.collect()] == ["20250301T000000Z"]
    assert jobs.retain_batches(spark, folder, keep_days=1, as_of=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
    folder = run_dir(spark, "test_retention")
    _orders(spark, folder, [(*row, "no stamp", "f")])
    assert jobs.retain_batches(spark, folder).count() == 1


def test_command_line_lists_every_job():
    from orderlake.__main__ import job_names
    names = job_names()
    assert {"gold_daily_revenue", "silver_current_orders", "replay_batches", "fraud_signals"} <= set(names)
    assert "landing_records" not in names and "middle_batch" not in names


def test_reconcile_flags_gold_that_lost_an_order(spark, feed):
    from orderlake.operators.metrics import reconcile
    current = current_orders(feed)
    gold = daily_revenue(current)
    assert reconcile(current, gold).first()["ok"]
    tampered = gold.withColumn("orders", F.when(F.col("orders") > 1, F.col("orders") - 1).otherwise(F.col("orders")))
    assert not reconcile(current, tampered).first()["ok"]
