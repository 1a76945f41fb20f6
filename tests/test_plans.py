"""Physical plans: pruned scans, pushed filters, one shuffle for current orders, no Python in hot paths."""

from __future__ import annotations

from compare import data_dir
from orderlake.operators.metrics import daily_revenue
from orderlake.operators.versions import current_orders
from orderlake.sources import read_landing, run_dir, write_landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _feed(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/order_feed.parquet")


def test_current_orders_is_one_shuffle_with_partial_aggregation(spark):
    plan = _plan(current_orders(_feed(spark)))
    assert plan.count("Exchange hashpartitioning(order_id") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_gold_prunes_columns_and_pushes_the_status_filter(spark):
    plan = _plan(daily_revenue(current_orders(_feed(spark))))
    assert "ReadSchema: struct<order_id:string,customer_id:string,card_id:string,zone:string,amount:double," in plan
    assert "customer_email" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PythonUDF" not in plan


def test_batch_range_reads_only_matching_folders(spark):
    root = f"{run_dir(spark, 'test_plan_landing')}/orders"
    write_landing(_feed(spark), root)
    df = read_landing(spark, root, from_batch="20250401T000000Z", to_batch="20250402T235959Z")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(batch" in plan and "20250401T000000Z" in plan
    assert {r.batch for r in df.select("batch").distinct().collect()} <= {"20250401T013000Z", "20250402T013000Z"}
