"""Data quality: quarantine rules, gates, cast failures, category spellings and the data dictionary."""

from __future__ import annotations

import logging
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import ORDER_STATUSES, restricted_class, safe_amount, safe_instant, utc_date

log = logging.getLogger(__name__)

# Quarantine rule names, in the order they are reported.
QUARANTINE_RULES = ["amount_null", "amount_negative", "status_unknown", "customer_missing"]


class ChecksFailed(AssertionError):
    """Raised once after all checks ran, naming every failed check."""


def quarantine_reasons(current: DataFrame) -> DataFrame:
    """Current orders with ``reasons``: the names of every rule the row breaks, in rule order."""
    rules = [
        F.when(F.col("amount").isNull(), F.lit("amount_null")),
        F.when(F.col("amount") < 0, F.lit("amount_negative")),
        F.when(F.col("status").isNull() | ~F.col("status").isin(ORDER_STATUSES), F.lit("status_unknown")),
        F.when(F.col("customer_id").isNull(), F.lit("customer_missing")),
    ]
    return current.withColumn("reasons", F.array_compact(F.array(*rules)))


def split_quarantine(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, quarantined rows with reasons); together they are exactly the input rows."""
    flagged = quarantine_reasons(current)
    bad = F.size("reasons") > 0
    return flagged.where(~bad).drop("reasons"), flagged.where(bad)


def quarantine_summary(current: DataFrame) -> DataFrame:
    """Rows per (batch, reason); an order breaking two rules counts under each."""
    return (quarantine_reasons(current)
            .select("batch", F.explode("reasons").alias("reason"))
            .groupBy("batch", "reason").agg(F.count(F.lit(1)).alias("rows")))


def quality_gate(current: DataFrame, max_share: float) -> DataFrame:
    """One row: current rows, quarantined rows, their share and whether it stays within ``max_share``."""
    flagged = quarantine_reasons(current)
    agg = flagged.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.size("reasons") > 0).alias("bad_rows"))
    share = F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(F.col("bad_rows") / F.col("rows"))
    return agg.select("rows", "bad_rows", share.alias("bad_share"),
                      F.lit(float(max_share)).alias("max_share"),
                      (share <= F.lit(float(max_share))).alias("passed"))


def enforce_gate(gate: DataFrame) -> None:
    """Raise when a quality gate row did not pass (the gate is one row)."""
    row = gate.first()
    if row is None or not row["passed"]:
        raise ChecksFailed(f"quality gate failed: {row.asDict() if row else 'no rows'}")


def cast_failures(feed: DataFrame) -> DataFrame:
    """Per (batch, column): rows whose value is present but whose safe cast is NULL.

    Counted per batch in one partial aggregate, then unpivoted, so the
    shuffle carries one row per batch per map task.
    """
    fails = {
        "amount": F.col("amount").isNotNull() & safe_amount("amount").isNull(),
        "order_ts": F.col("order_ts").isNotNull() & safe_instant("order_ts").isNull(),
        "updated_at": F.col("updated_at").isNotNull() & safe_instant("updated_at").isNull(),
    }
    per_batch = feed.groupBy("batch").agg(*[F.count_if(v).alias(k) for k, v in fails.items()])
    return (per_batch.unpivot("batch", list(fails), "column_name", "failures")
            .where(F.col("failures") > 0))


def restricted_names(column_classes: DataFrame) -> set[str]:
    """Lower-cased, trimmed column names the data dictionary classes as restricted.

    The dictionary describes the schemas, not the data, so it is small and
    bounded by the number of columns; it is brought to the driver once.
    """
    rows = (column_classes.where(restricted_class("class"))
            .select(F.lower(F.trim("column_name")).alias("n")).distinct().collect())
    return {r["n"] for r in rows}


def restricted_in(columns: list[str], restricted: set[str]) -> list[str]:
    """Column names that are restricted, ignoring case and surrounding spaces."""
    return [c for c in columns if c.strip().lower() in restricted]


def drop_restricted(df: DataFrame, column_classes: DataFrame) -> DataFrame:
    """Drop every column the dictionary classes as restricted; rows and other columns unchanged."""
    return df.drop(*restricted_in(df.columns, restricted_names(column_classes)))


def pii_leaks(outputs: dict[str, DataFrame], column_classes: DataFrame) -> DataFrame:
    """(table_name, column_name) for every restricted column found in the given outputs' schemas."""
    spark = column_classes.sparkSession
    cols = [(t, c) for t, df in outputs.items() for c in df.columns]
    found = spark.createDataFrame(cols, "table_name string, column_name string")
    names = (column_classes.where(restricted_class("class"))
             .select(F.lower(F.trim("column_name")).alias("_n")).distinct())
    return (found.join(names, F.lower(F.trim(found["column_name"])) == names["_n"], "left_semi")
            .select("table_name", "column_name"))


def silver_checks(current: DataFrame, column_classes: DataFrame, key: str = "order_id") -> DataFrame:
    """Report of the checks run before publishing: one row per check with ``ok`` and ``detail``.

    ``unique_order_id`` counts key values (NULL as one value) held by two or
    more rows; ``no_personal_columns`` lists restricted columns present.
    """
    spark = current.sparkSession
    dupes = (current.groupBy(key).count().where(F.col("count") > 1)
             .agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("unique_order_id").alias("check_name"), (F.col("n") == 0).alias("ok"),
                     F.col("n").cast("string").alias("detail")))
    leaked = sorted(restricted_in(current.columns, restricted_names(column_classes)))
    pii = spark.createDataFrame([("no_personal_columns", not leaked, ",".join(leaked))],
                                "check_name string, ok boolean, detail string")
    return dupes.unionByName(pii)


def enforce_checks(report: DataFrame) -> list:
    """Return the report's rows if every check holds; else raise with the failed ones and their details."""
    rows = report.collect()
    broken = {r["check_name"]: r["detail"] for r in rows if not r["ok"]}
    log.info("checked %s", [r["check_name"] for r in rows])
    if broken:
        raise ChecksFailed("; ".join(f"{name}: {detail}" for name, detail in broken.items()))
    return rows


@F.pandas_udf(T.StringType())
def _normal_form(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v.strip()).lower())


def category_variants(feed: DataFrame, columns: tuple[str, ...] = ("zone", "status")) -> DataFrame:
    """Raw spellings of a category that share a normal form (trimmed, NFC, lower-case) with another.

    Values are first counted per distinct raw spelling (a partial aggregate),
    so the Python normalisation runs over distinct spellings only.
    """
    stacked = feed.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])).alias("v"))
    counts = (stacked.select("v.*").where(F.col("raw_value").isNotNull())
              .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows")))
    normal = counts.withColumn("normal_form", _normal_form("raw_value"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "normal_form"))
    return (normal.withColumn("spellings", spellings).where(F.col("spellings") >= 2)
            .select("column_name", "raw_value", "normal_form", "rows"))


def conformed_revenue(current: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Daily revenue with zone spellings folded to their normal form (trimmed, NFC, lower-case).

    Shown next to the exact-text gold, it sizes what spelling defects move
    between groups. The normal form is computed once per distinct spelling
    in ``zones`` (a table with a ``zone`` column holding at least every
    spelling of ``current``, such as the landed feed) and joined back.
    """
    delivered = current.where(F.col("status") == "delivered").withColumn("order_date", utc_date("order_ts"))
    source = zones if zones is not None else delivered
    spellings = (source.select("zone").where(F.col("zone").isNotNull()).distinct()
                 .withColumn("zone_normal", _normal_form("zone")))
    folded = delivered.join(spellings, "zone", "left")
    return (folded.groupBy("order_date", "zone_normal")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("revenue"),
                 F.count_distinct("zone").alias("spellings")))
