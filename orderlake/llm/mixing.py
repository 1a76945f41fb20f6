"""Mix sources to target weights by hash thresholds, without sorting documents.

Every source gets a share of the mix by its weight, but at most ``most`` times its
own words; what a capped source leaves is shared among the others by weight. A
target of 1.3 times a source takes each document once and 30 % of the words twice.

Which documents count once more is decided by a hash of the document: words are
summed by source and hash bucket, the bucket in which the budget runs out is found,
and only that bucket is split into finer ones, ``LEVELS`` times. The result is one
threshold per source, and taking documents is a comparison with it. The same rows
always give the same mix.

A null text has no words; documents without a source form a source of their own,
the last. Rows repeated in every column are taken alike. Empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared_tables import free_name, stored

BUCKET_BITS = 12
LEVELS = 3


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    words = F.array_remove(F.split(F.col(text), r"[\x20\x09-\x0D]+"), "")
    return F.when(F.col(text).isNull(), 0).otherwise(F.size(words)).cast("long")


def _place() -> Column:
    """The document's place between 0 and 2 ** (LEVELS * BUCKET_BITS) - 1, by hash."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * BUCKET_BITS)


def targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from the ``size`` of every document.

    Weights repeat over the sources in code point order, null last. One row per
    source is all that meets in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    filled = Window.orderBy(most * F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    left = share * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum(most * F.col("source_size")).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (totals.withColumn("weight", weight).withColumn("level", level)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size",
                    F.least(most * F.col("source_size"), F.col("level") * F.col("weight")).cast("double").alias("target")))


def thresholds(sizes: DataFrame, goals: DataFrame) -> DataFrame:
    """Add ``whole``, how often every document is taken, and ``cut``: places below it are taken once more."""
    goals = goals.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                             .otherwise(0).cast("int"))
    own = F.col("source").eqNullSafe(F.col("of"))
    rest = goals.select(F.col("source").alias("of"), F.lit(0).cast("long").alias("prefix"),
                        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"))
    for level in range(1, LEVELS + 1):
        bucket = F.shiftrightunsigned("place", (LEVELS - level) * BUCKET_BITS)
        sums = sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        inside = sums.join(rest, own & (F.shiftrightunsigned("bucket", BUCKET_BITS) == F.col("prefix")))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        end = F.struct("bucket", "size", (F.col("rest") - F.col("upto") + F.col("size")).alias("rest"))
        ends = stored(inside.withColumn("upto", upto).where("upto >= rest").groupBy("of").agg(
            F.min_by(end, "bucket").alias("end")).select("of", "end.*"), "mix-thresholds")
        rest = ends.select("of", F.col("bucket").alias("prefix"), "rest")
        if level < LEVELS:
            sizes = sizes.join(rest, own & (bucket == F.col("prefix"))).select("source", "place", "size")
    # of the last bucket take all or nothing, whichever comes nearer
    cuts = ends.select("of", (F.col("bucket") + (2 * F.col("rest") > F.col("size")).cast("long")).alias("cut"))
    return goals.join(cuts, own, "left").drop("of").withColumn("cut", F.coalesce("cut", F.lit(0)))


def plan_mix(docs: DataFrame, weights: list[int], share: float, most: float) -> tuple[DataFrame, DataFrame]:
    """The sized documents (doc_id, source, size, place) and one row of thresholds per source."""
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"), _place().alias("place")), "mix-sizes")
    return sizes, stored(thresholds(sizes, stored(targets(sizes, weights, share, most), "mix-targets")), "mix-plan")


def _copies() -> Column:
    return F.col("whole") + (F.col("place") < F.col("cut")).cast("int")


def mix_report(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Every document's ``size``, its source's ``source_size`` and ``target``, and the ``copies`` the mix takes."""
    sizes, plan = plan_mix(docs, weights, share, most)
    return sizes.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies().alias("copies"))


def mix(docs: DataFrame, weights: list[int], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its own columns, whatever their names."""
    _, plan = plan_mix(docs, weights, share, most)
    own, copy = free_name(docs, "_mix"), free_name(docs, "_copy")
    plan = plan.select(F.struct("source", "whole", "cut").alias(own))
    copies = F.col(f"{own}.whole") + (_place() < F.col(f"{own}.cut")).cast("int")
    taken = docs.join(plan, F.col("source").eqNullSafe(F.col(f"{own}.source")))
    return taken.select("*", F.explode(F.array_repeat(F.lit(True), copies)).alias(copy)).drop(own, copy)
