"""Order tables that outlive a run: each run carries on where the last one ended.

``OrderTables`` keeps bronze, current orders, gold, the run log and the mark (the newest batch
loaded) under one folder. Bronze is partitioned by batch, current orders and gold by order day,
and a run rewrites only the partitions that its batches touch.

A run may stop at any step and be repeated. The mark moves last, so the same batches are loaded
again: their bronze partitions are overwritten, merging them a second time changes nothing, and
as bronze then holds batches above the mark, the repeated run refreshes every day these
batches name, whether or not the stopped run had reached it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import CURRENT_COLUMNS
from ..operators.metrics import GOLD_COLUMNS, daily_revenue, touched_days
from ..operators.quality import enforce_checks, silver_checks
from ..operators.versions import current_orders, upsert_current
from ..sources.landing import empty_records, landed_batches, parse_lines, read_batches
from ..sources.partitions import PartitionedTable
from ..sources.tables import TableStore, stored
from . import pipeline
from .merges import day_name, days_held, order_days, with_day

WITHDRAWN = "withdrawn_batches"


def _of_orders(rows: DataFrame, orders: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on order_id; NULL ids are one order."""
    ids = orders.select(F.col("order_id").alias("_id"))
    return rows.join(ids, rows["order_id"].eqNullSafe(ids["_id"]), how)


class OrderTables:
    """The lasting tables of one channel under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, TableStore(spark, root)
        none = current_orders(empty_records(spark))
        self._bronze = PartitionedTable(spark, self.store.path(pipeline.BRONZE), "batch", pipeline.BRONZE_SCHEMA)
        self._current = PartitionedTable(spark, self.store.path(pipeline.CURRENT), "day", none.select(*CURRENT_COLUMNS).schema)
        self._gold = PartitionedTable(spark, self.store.path(pipeline.GOLD), "day", daily_revenue(none).select(*GOLD_COLUMNS).schema)

    def bronze(self) -> DataFrame:
        return self._bronze.read().select(*pipeline.BRONZE_COLUMNS)

    def current(self) -> DataFrame:
        return self._current.read().select(*CURRENT_COLUMNS)

    def gold(self) -> DataFrame:
        return self._gold.read().select(*GOLD_COLUMNS)

    def run_log(self) -> DataFrame:
        return self.store.read(pipeline.RUN_LOG)

    def mark(self) -> str | None:
        """The newest batch that a finished run loaded."""
        marks = self.store.read_or_none(pipeline.HIGH_WATER)
        return None if marks is None else marks.agg(F.max("batch")).first()[0]

    def withdrawn(self) -> set[str]:
        """Batches taken back out; no load reads them again."""
        known = self.store.read_or_none(WITHDRAWN)
        return set() if known is None else {r.batch for r in known.collect()}

    def _names(self, batches: list[str]) -> DataFrame:
        return self.spark.range(1).select(F.explode(F.lit(batches)).alias("batch"))

    def run(self, landings: list[str], column_classes: DataFrame, run_id: str = "manual", again: bool = False) -> int:
        """Load the batches of the landing folders above the mark, or with ``again`` all of them; returns the rows added to bronze."""
        mark, out = None if again else self.mark(), self.withdrawn()
        found = {landing: [s for s in landed_batches(self.spark, landing) if s not in out and (mark is None or s > mark)] for landing in landings}
        lines = reduce(DataFrame.unionByName, [read_batches(self.spark, landing, stamps) for landing, stamps in found.items()])
        return self.load(parse_lines(lines), sorted(set().union(*found.values())), column_classes, run_id)

    def load(self, records: DataFrame, stamps: list[str], column_classes: DataFrame, run_id: str = "manual") -> int:
        """Load the records of the batches ``stamps``; returns how many there were.

        Bronze first, then gold after the checks, then current orders, then the mark.
        """
        mark = self.mark()
        known = self._bronze.partitions()
        unfinished = any(mark is None or batch > mark for batch in known)
        if stamps:
            again = self._names(sorted(set(stamps) & set(known))) if set(stamps) & set(known) else None
            self._bronze.replace(pipeline.bronze_rows(records, dt.datetime.now(dt.timezone.utc)), again)
        self._log(run_id, "bronze", self._bronze, f"loaded {len(stamps)} batches")
        loaded = self._bronze.read().where(F.col("batch").isin(stamps))
        if stamps:
            self._merge(loaded, column_classes, run_id, unfinished)
        else:
            self._log(run_id, "gold", self._gold, "no new batches")
            self._log(run_id, "silver", self._current, "no new batches")
        if stamps and (mark is None or stamps[-1] > mark):
            self.store.append(pipeline.HIGH_WATER, self._names(stamps[-1:]))
        return loaded.count()

    def _merge(self, changes: DataFrame, column_classes: DataFrame, run_id: str, every_day: bool) -> None:
        """Merge landed versions into current orders, reading only the days on which their orders were or are now."""
        changed, current = order_days(changes), self._current.read()
        days = stored(days_held(current, changed).union(changed.select("day")).distinct(), "days_read")
        held = self._current.read().join(days, "day", "left_semi").select(*CURRENT_COLUMNS)
        merged = stored(with_day(upsert_current(held, changes, one_pass=True)), "current_orders_next")
        if not every_day:
            days = stored(touched_days(held, merged.select(*CURRENT_COLUMNS)).select(day_name(F.col("order_date"))), "days_touched")
        self._publish(merged, days, column_classes, run_id)

    def withdraw(self, batch: str, column_classes: DataFrame, run_id: str = "manual") -> DataFrame:
        """Take a landed batch back out of all tables, and keep it out of later loads.

        Every order whose current row came from the batch gets the version it had without
        it, or goes. Returns one row per such order: order_id, change (``reverted`` or
        ``removed``), old_status, old_amount, new_batch, new_status and new_amount.
        """
        self.store.append(WITHDRAWN, self._names([batch]))
        gone = stored(self._current.read().where(F.col("batch") == batch), "withdrawn_orders")
        ids = stored(gone.select(F.xxhash64("order_id").alias("_hash")), "withdrawn_ids")
        rest = self._bronze.read().where(F.col("batch") != batch)
        # hashes are small enough to be sent to all rows, so only rows of these orders are moved
        rest = rest.join(ids, F.xxhash64("order_id") == F.col("_hash"), "left_semi")
        back = stored(with_day(current_orders(_of_orders(rest, gone, "left_semi"))), "restored_orders")
        days = stored(gone.select("day").union(back.select("day")).distinct(), "days_touched")
        held = self._current.read().join(days, "day", "left_semi")
        self._publish(stored(_of_orders(held, gone, "left_anti").unionByName(back), "current_orders_next"), days, column_classes, run_id)
        self._bronze.replace(self._bronze.read().where(F.lit(False)), self._names([batch]))
        self._log(run_id, "bronze", self._bronze, f"withdrew batch {batch}")
        new = back.select(F.col("order_id").alias("_id"), *[F.col(c).alias(f"new_{c}") for c in ("batch", "status", "amount")])
        return gone.join(new, gone["order_id"].eqNullSafe(new["_id"]), "left").select(
            "order_id", F.when(F.col("new_batch").isNull(), "removed").otherwise("reverted").alias("change"),
            F.col("status").alias("old_status"), F.col("amount").alias("old_amount"), "new_batch", "new_status", "new_amount")

    def backfill(self, days: DataFrame, landed: DataFrame | None = None) -> DataFrame:
        """Recompute the gold of the given days (``order_date``, NULL being one) and return it; other days keep their files.

        The landed versions are those in bronze unless others are given.
        """
        chosen = stored(days.select(day_name(F.col("order_date"))).distinct(), "days_touched")
        versions = self.bronze() if landed is None else landed
        self._gold.replace(self._gold_of(with_day(current_orders(versions)), chosen), chosen)
        return self._gold.read().join(chosen, "day", "left_semi").select(*GOLD_COLUMNS)

    def _gold_of(self, current: DataFrame, days: DataFrame) -> DataFrame:
        return daily_revenue(current.join(days, "day", "left_semi")).withColumn("day", day_name(F.col("order_date")))

    def _publish(self, current: DataFrame, days: DataFrame, column_classes: DataFrame, run_id: str) -> None:
        """Check the new current orders, which hold all rows of ``days``, then replace these days in gold and in current orders."""
        enforce_checks(silver_checks(current.drop("day"), column_classes))
        self._gold.replace(self._gold_of(current, days), days)
        self._log(run_id, "gold", self._gold)
        self._current.replace(current.join(days, "day", "left_semi"), days)
        self._log(run_id, "silver", self._current)

    def _log(self, run_id: str, step: str, table: PartitionedTable, note: str | None = None) -> None:
        pipeline.log_step(self.store, run_id, step, table.read().count(), note)
