"""The step log of pipeline runs: appending entries and reading run health from them.

Each executed step appends ``(logged_at, run_id, step, rows, note)`` where
``rows`` is the size of the table the step wrote. Retried steps log again and
hand-started runs share the run id ``manual``, so readers first keep the
latest entry of every (run, step).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sequence import with_previous

LOG_SCHEMA = "logged_at timestamp, run_id string, step string, rows bigint, note string"


def log_entry(spark: SparkSession, run_id: str, step: str, rows: int, note: str | None = None,
              clock: dt.datetime | None = None) -> DataFrame:
    """One log row; ``clock`` defaults to the current UTC time."""
    at = clock or dt.datetime.now(dt.timezone.utc)
    typed = zip((at, run_id, step, int(rows), note), LOG_SCHEMA.split(", "))
    return spark.range(1, numPartitions=1).select(*[F.lit(v).cast(c.split()[1]).alias(c.split()[0]) for v, c in typed])


def latest_entries(log: DataFrame) -> DataFrame:
    """Latest entry per (run_id, step): greatest logged_at, then rows, then note (NULL last)."""
    best = log.groupBy("run_id", "step").agg(F.max(F.struct("logged_at", "rows", "note")).alias("_e"))
    return best.select("_e.logged_at", "run_id", "step", "_e.rows", "_e.note")


def rows_moved(log: DataFrame) -> DataFrame:
    """Per (step, run_id): the latest entry and its rows minus the previous run's rows of that step."""
    latest = latest_entries(log)
    prev = with_previous(latest, ["step"], [F.col("logged_at"), F.col("run_id")], "rows", "_prev_rows")
    return prev.select("step", "run_id", "logged_at", "rows",
                       (F.col("rows") - F.col("_prev_rows")).alias("rows_moved"))


def run_health(log: DataFrame, as_of: dt.datetime, max_age_seconds: int) -> DataFrame:
    """Per step: last log time, its age at ``as_of``, staleness and counts of runs with no or zero rows."""
    seen = log.where(F.col("logged_at") <= F.lit(as_of))
    moved = rows_moved(seen)
    age = F.unix_seconds(F.lit(as_of).cast("timestamp")) - F.unix_seconds(F.col("last_logged_at"))
    return (moved.groupBy("step")
            .agg(F.max("logged_at").alias("last_logged_at"),
                 F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("rows") == 0).alias("zero_runs"),
                 F.count_if(F.col("rows_moved") == 0).alias("unchanged_runs"))
            .withColumn("age_seconds", age)
            .select("step", "last_logged_at", "age_seconds", (F.col("age_seconds") > max_age_seconds).alias("stale"),
                    "runs", "zero_runs", "unchanged_runs"))


def retried_steps(log: DataFrame) -> DataFrame:
    """(run_id, step) pairs logged more than once, with how their counts differ."""
    return (log.groupBy("run_id", "step")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("rows").alias("distinct_rows"),
                 F.min("logged_at").alias("first_logged_at"),
                 F.max("logged_at").alias("last_logged_at"))
            .where(F.col("entries") >= 2))
