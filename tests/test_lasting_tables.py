"""Order tables kept from run to run: monthly loads, stopped runs, withdrawn batches and untouched days."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from orderlake.operators.metrics import daily_revenue
from orderlake.operators.quality import ChecksFailed
from orderlake.operators.versions import current_orders
from orderlake.plans import pipeline
from orderlake.plans.lasting import OrderTables
from orderlake.sources import run_dir, write_landing
from orderlake.sources.landing import landed_batches, read_landing

CLASSES = "table_name string, column_name string, class string, meaning string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/order_feed.parquet")


@pytest.fixture(scope="module")
def classes(spark):
    return spark.createDataFrame([("silver", "customer_email", "Restricted", "made-up entry")], CLASSES)


def _land(feed, root, first, last):
    for month in range(first, last + 1):
        write_landing(feed.where(F.col("batch").startswith(f"2025{month:02d}")), f"{root}-{month}")
        for folder in os.listdir(f"{root}-{month}"):
            if folder.startswith("batch="):
                os.makedirs(root, exist_ok=True)
                os.rename(f"{root}-{month}/{folder}", f"{root}/{folder}")


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")}


def _equal_to_full_run(tables, records):
    current = current_orders(records)
    assert _rows(tables.current()) == _rows(current.select(*tables.current().columns))
    assert _rows(tables.gold()) == _rows(daily_revenue(current))
    assert tables.bronze().count() == records.count()


def test_monthly_runs_equal_one_full_run(spark, feed, classes):
    landing, tables = f"{run_dir(spark, 'landing')}/web", OrderTables(spark, run_dir(spark, "tables"))
    assert tables.run([landing], classes) == 0 and tables.mark() is None
    for month in (2, 3, 4):
        _land(feed, landing, month, month)
        tables.run([landing], classes, f"run {month}")
        _equal_to_full_run(tables, read_landing(spark, landing))
    before = _files(tables.store.path("gold_daily_revenue")) | _files(tables.store.path("bronze"))
    assert tables.run([landing], classes, "idle") == 0
    assert _files(tables.store.path("gold_daily_revenue")) | _files(tables.store.path("bronze")) == before
    steps = tables.run_log().where("run_id = 'idle'").collect()
    assert {r.step: r.rows for r in steps} == {"bronze": tables.bronze().count(), "silver": tables.current().count(), "gold": tables.gold().count()}


def test_a_run_stopped_at_any_step_is_repeated_safely(spark, feed, classes, monkeypatch):
    landing = f"{run_dir(spark, 'landing')}/web"
    _land(feed, landing, 2, 2)
    tables = OrderTables(spark, run_dir(spark, "tables"))
    tables.run([landing], classes)
    _land(feed, landing, 3, 3)
    published = _rows(tables.gold())
    for step in ("bronze", "gold", "silver"):
        def stop(store, run_id, name, *rest, step=step):
            if name == step:
                raise RuntimeError("stopped by the test")
        monkeypatch.setattr(pipeline, "log_step", stop)
        with pytest.raises(RuntimeError):
            tables.run([landing], classes)
        assert step != "bronze" or _rows(tables.gold()) == published
    monkeypatch.undo()
    _land(feed, landing, 4, 4)
    tables.run([landing], classes)
    _equal_to_full_run(tables, read_landing(spark, landing))


def test_a_failed_check_leaves_gold_as_it_was(spark, feed, classes):
    landing, tables = f"{run_dir(spark, 'landing')}/web", OrderTables(spark, run_dir(spark, "tables"))
    _land(feed, landing, 2, 2)
    tables.run([landing], classes)
    published = _rows(tables.gold())
    _land(feed, landing, 3, 3)
    with pytest.raises(ChecksFailed):
        tables.run([landing], spark.createDataFrame([("silver", "ZONE", "restricted", "made-up entry")], CLASSES))
    assert _rows(tables.gold()) == published
    tables.run([landing], classes)
    _equal_to_full_run(tables, read_landing(spark, landing))


def test_withdrawn_batches_stay_out(spark, feed, classes):
    landing, tables = f"{run_dir(spark, 'landing')}/web", OrderTables(spark, run_dir(spark, "tables"))
    _land(feed, landing, 2, 3)
    tables.run([landing], classes)
    batch = landed_batches(spark, landing)[-3]
    old = tables.current().where(F.col("batch") == batch)
    rest = read_landing(spark, landing).where(F.col("batch") != batch)
    want = {r.order_id: r.batch for r in current_orders(rest).collect()}
    count = old.count()
    changes = {r.order_id: r for r in tables.withdraw(batch, classes).collect()}
    assert len(changes) == count > 0
    assert all((r.change, r.new_batch) == (("reverted", want[o]) if o in want else ("removed", None)) for o, r in changes.items())
    _equal_to_full_run(tables, rest)
    assert tables.withdraw(batch, classes).count() == 0
    tables.run([landing], classes, again=True)
    _equal_to_full_run(tables, rest)


def _order(order, day, status, batch):
    stamp = f"2025-01-{day:02d}T10:00:00Z"
    return (order, "C1", None, "K1", "Z", 1.0, status, stamp, f"{batch[:4]}-{batch[4:6]}-{batch[6:8]}T00:00:00Z", batch, "f")


def test_only_touched_days_are_rewritten_and_emptied_days_go(spark, feed, classes):
    tables = OrderTables(spark, run_dir(spark, "tables"))
    first, second = "20250105T000000Z", "20250106T000000Z"
    load = lambda rows, batch: tables.load(spark.createDataFrame(rows, feed.schema), [batch], classes)
    load([_order("a", 1, "delivered", first), _order("b", 2, "delivered", first), _order(None, 3, "delivered", first)], first)
    before = {name: _files(f"{tables.store.path('gold_daily_revenue')}/day=2025-01-0{name}") for name in (1, 2, 3)}
    load([_order("a", 1, "refunded", second), _order("b", 2, "delivered", first)[:9] + (second, "f"), _order("c", 3, "delivered", second)], second)
    assert [(str(r.order_date), r.orders) for r in tables.gold().orderBy("order_date").collect()] == [("2025-01-02", 1), ("2025-01-03", 2)]
    stale = tables.gold().where("order_date = '2025-01-03'").collect()
    tables.backfill(spark.createDataFrame([("2025-01-01",), (None,)], "d string").select(F.col("d").cast("date").alias("order_date")))
    assert tables.gold().where("order_date = '2025-01-03'").collect() == stale
    days = {d: _files(f"{tables.store.path('gold_daily_revenue')}/day=2025-01-0{d}") for d in (1, 2, 3)}
    assert days[3] != before[3]
    load([_order("d", 3, "placed", "20250107T000000Z")], "20250107T000000Z")
    assert _files(f"{tables.store.path('gold_daily_revenue')}/day=2025-01-02") == days[2]
