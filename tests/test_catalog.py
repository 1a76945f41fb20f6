"""Order tables in the catalog: read by name from other sessions, described, and safe from failed runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from orderlake.operators.quality import ChecksFailed
from orderlake.plans.published import publish_orders
from orderlake.sources import run_dir
from orderlake.sources.catalog import CatalogStore

CLASSES = "table_name string, column_name string, class string, meaning string"


def test_second_run_replaces_and_a_failed_run_does_not(spark):
    feed = spark.read.parquet(f"{data_dir('sf0.001')}/order_feed.parquet")
    entries = [("gold", "ZONE", "internal", "made-up a"), ("gold", "Zone", "internal", "made-up b"), ("silver", "zone", "internal", "it's c")]
    classes = spark.createDataFrame(entries, CLASSES)
    logged = spark.table("ops_run_log").count() if spark.catalog.tableExists("ops_run_log") else 0
    first = publish_orders(spark, run_dir(spark, "catalog"), feed, classes).collect()
    assert publish_orders(spark, run_dir(spark, "catalog"), feed, classes).collect() == first
    zone = {r.table_name: r.meaning for r in first if r.column_name == "zone"}
    assert zone == {"bronze_orders": None, "silver_orders": "it's c", "gold_daily_revenue": "made-up a"}
    other = spark.newSession()
    assert other.table("silver_orders").schema["zone"].metadata["comment"] == "it's c"
    assert other.table("ops_run_log").count() == logged + 6
    gold = other.table("gold_daily_revenue").collect()
    with pytest.raises(ChecksFailed):
        publish_orders(spark, run_dir(spark, "catalog"), feed.where(F.col("batch") < "20250301"), spark.createDataFrame([("silver", "zone", "Restricted", "made-up")], CLASSES))
    assert spark.newSession().table("gold_daily_revenue").collect() == gold


def test_failed_write_leaves_the_named_table(spark):
    store = CatalogStore(spark, run_dir(spark, "catalog"), {"t": "made_up_table"})
    store.replace("t", spark.range(3))
    breaks = spark.range(1000).select(F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error("made up for the test").cast("long")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        store.replace("t", breaks)
    assert spark.table("made_up_table").count() == 3
    store.replace("t", store.read("t").select((F.col("id") + 1).cast("string").alias("name")))
    assert sorted(r.name for r in spark.table("made_up_table").collect()) == ["1", "2", "3"]
    spark.sql("DROP TABLE made_up_table")
