"""Diagnostics of raw landing lines: corrupt lines, schema drift, type mismatches, file reconciliation.

The input is a lines table with ``batch``, ``file_name``, ``line`` (and
``line_no`` where known), as read by :mod:`orderlake.sources.landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import LANDING_FIELDS, amount_value, is_blank, record_variant


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one complete JSON object, unchanged."""
    bad = ~is_blank("line") & record_variant("line").isNull()
    return lines.where(bad)


def undeclared_fields(lines: DataFrame, declared: list[str] = LANDING_FIELDS) -> DataFrame:
    """Top-level fields outside the declared schema: lines holding each, first and last batch."""
    rec = lines.where(~is_blank("line") & record_variant("line").isNotNull())
    keys = rec.select("batch", F.explode(F.array_distinct(F.json_object_keys("line"))).alias("field"))
    return (keys.where(~F.col("field").isin(declared))
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("lines"), F.min("batch").alias("first_batch"),
                 F.max("batch").alias("last_batch")))


def type_mismatch_fields(lines: DataFrame) -> DataFrame:
    """Per (batch, field): lines whose field is present and not null but reads as NULL.

    Each record is cast once to a struct of raw JSON values; a value is
    present when it is there and not JSON null, and it mismatches when the
    declared field still reads as NULL from it.
    """
    raw_struct = "struct<" + ", ".join(f"{c}: variant" for c in LANDING_FIELDS) + ">"
    rec = record_variant("line")
    raw = (lines.where(~is_blank("line"))
           .select("batch", F.variant_get(rec, "$", raw_struct).alias("_raw"))
           .where(F.col("_raw").isNotNull()))

    def mismatch(c: str):
        v = F.col("_raw")[c]
        present = v.isNotNull() & (F.schema_of_variant(v) != "VOID")
        value = amount_value(v) if c == "amount" else F.variant_get(v, "$", "string")
        return present & value.isNull()

    per_batch = raw.groupBy("batch").agg(*[F.count_if(mismatch(c)).alias(c) for c in LANDING_FIELDS])
    return per_batch.unpivot("batch", LANDING_FIELDS, "field", "lines").where(F.col("lines") > 0)


def file_row_counts(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, records (non-blank lines) and broken records."""
    blank = is_blank("line")
    return (lines.groupBy("file_name", "batch")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(blank).alias("blank_lines"),
                 F.count_if(~blank).alias("records"),
                 F.count_if(~blank & record_variant("line").isNull()).alias("broken")))
