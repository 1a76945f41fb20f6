"""The order pipeline as composable stages over a :class:`TableStore`.

Stage order of a run: landing records -> bronze (every version, with lineage)
-> current orders (latest version, no personal data) -> checks -> gold (daily
revenue). Each stage that writes a table appends a run-log row with the table's
size. Checks run before gold is replaced, so a failed check publishes nothing.

Bronze is partitioned by ``batch``: a full load overwrites it, an incremental
load overwrites only the batch folders it read (dynamic partition overwrite),
so repeating an interrupted incremental load never stores a line twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import LANDING_FIELDS, LANDING_SCHEMA
from ..operators.metrics import daily_revenue, reconcile
from ..operators.quality import ChecksFailed, enforce_checks, silver_checks
from ..operators.runlog import log_entry
from ..operators.versions import current_orders, upsert_current
from ..sources.tables import TableStore

BRONZE_COLUMNS = LANDING_FIELDS + ["batch", "source_file", "ingested_at"]
BRONZE_SCHEMA = (T.StructType(list(LANDING_SCHEMA.fields))
                 .add("source_file", "string").add("ingested_at", "timestamp").add("batch", "string"))

BRONZE, CURRENT, GOLD, RUN_LOG = "bronze", "current_orders", "gold_daily_revenue", "run_log"
HIGH_WATER = "bronze_high_water"
NEXT_GOLD = "gold_daily_revenue_next"


def read_bronze(store: TableStore) -> DataFrame:
    """Bronze in its column order; the batch partition column is read as text."""
    df = store.spark.read.schema(BRONZE_SCHEMA).parquet(store.location(BRONZE))
    return df.select(*BRONZE_COLUMNS)


def bronze_rows(records: DataFrame, ingested_at: dt.datetime | None) -> DataFrame:
    """Landed records with their ingest time, one instant for all rows of a load."""
    at = F.lit(ingested_at).cast("timestamp") if ingested_at else F.current_timestamp()
    return records.select(*LANDING_FIELDS, "batch", "source_file", at.alias("ingested_at"))


def _by_batch(rows: DataFrame) -> DataFrame:
    """Cluster rows by batch before a partitioned write, so each batch folder gets few files.

    The rebalance hint lets adaptive execution split a batch that is much
    larger than the others and merge small ones, instead of one task per
    batch or one file per (task, batch).
    """
    return rows.hint("rebalance", "batch")


def log_step(store: TableStore, run_id: str, step: str, rows: int, note: str | None = None,
             clock: dt.datetime | None = None) -> None:
    """Append one run-log row for a step that wrote a table of ``rows`` rows."""
    store.append(RUN_LOG, log_entry(store.spark, run_id, step, rows, note, clock))


def ingest_bronze(store: TableStore, records: DataFrame, run_id: str = "manual",
                  ingested_at: dt.datetime | None = None) -> int:
    """Replace bronze with every landed record plus its ingest time; log the bronze size."""
    n = store.replace(BRONZE, _by_batch(bronze_rows(records, ingested_at)), partition_by=("batch",))
    log_step(store, run_id, "bronze", n, f"replaced bronze with {n} landed records")
    return n


def ingest_bronze_incremental(store: TableStore, records: DataFrame, high_water: str | None = None,
                              ingested_at: dt.datetime | None = None) -> DataFrame:
    """Append the landed batches above the high-water mark, then move the mark.

    ``records`` should come from a batch-filtered read (see
    ``read_landing(from_batch=...)``) so only new folders are listed; the
    filter is applied here again. The stored mark is used when
    ``high_water`` is not given. Returns the rows this run stored.
    """
    if high_water is None:
        marks = store.read_or_none(HIGH_WATER)
        high_water = marks.agg(F.max("batch")).first()[0] if marks is not None else None
    new = records if high_water is None else records.where(F.col("batch") > F.lit(high_water))
    rows = bronze_rows(new, ingested_at)
    (_by_batch(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(store.location(BRONZE)))
    stored = read_bronze(store)
    if high_water is not None:
        stored = stored.where(F.col("batch") > F.lit(high_water))
    top = stored.agg(F.max("batch")).first()[0]
    if top is not None:
        store.append(HIGH_WATER, store.spark.createDataFrame([(top,)], "batch string"))
    return stored


def build_current(store: TableStore, landed: DataFrame, run_id: str = "manual") -> int:
    """Replace the current-orders table from landed versions; log its size."""
    n = store.replace(CURRENT, current_orders(landed))
    log_step(store, run_id, "silver", n, f"kept one version of each of {n} orders")
    return n


def publish_gold(store: TableStore, current: DataFrame, column_classes: DataFrame,
                 run_id: str = "manual") -> int:
    """Check current orders, then replace gold in one write; nothing is published on failure."""
    enforce_checks(silver_checks(current, column_classes))
    n = store.replace(GOLD, daily_revenue(current))
    log_step(store, run_id, "gold", n, f"published {n} day and zone totals")
    return n


def publish_gold_reconciled(store: TableStore, current: DataFrame) -> DataFrame:
    """Build gold aside, reconcile it with current orders, and replace gold only when they agree.

    Returns the one-row reconciliation. When the totals disagree the run
    fails and the previous gold stays published.
    """
    store.replace(NEXT_GOLD, daily_revenue(current))
    report = reconcile(current, store.read(NEXT_GOLD))
    row = report.first()
    if not row["ok"]:
        raise ChecksFailed(f"gold does not reconcile with current orders: {row.asDict()}")
    store.replace(GOLD, store.read(NEXT_GOLD))
    return store.spark.createDataFrame([row], report.schema)


def run_orders(store: TableStore, records: DataFrame, column_classes: DataFrame,
               run_id: str = "manual", ingested_at: dt.datetime | None = None) -> DataFrame:
    """One run from landed records to checked gold; returns the published gold."""
    ingest_bronze(store, records, run_id, ingested_at)
    build_current(store, read_bronze(store), run_id)
    publish_gold(store, store.read(CURRENT), column_classes, run_id)
    return store.read(GOLD)


def merge_changes(store: TableStore, changes: DataFrame) -> int:
    """Merge newly landed versions into the stored current orders (repeat-safe)."""
    return store.replace(CURRENT, upsert_current(store.read(CURRENT), changes))
