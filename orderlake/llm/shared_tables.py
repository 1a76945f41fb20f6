"""Intermediate tables in the cluster's shared folder, which outlive the executors that wrote them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a fresh table of this run and return a frame that reads it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def bounded_sample(rows: DataFrame, key: str, label: Column, per_label: int) -> DataFrame:
    """At most ``per_label`` keys of each label, chosen by hash, as (key, label).

    Works on the slim key and label columns; the result is small enough to
    broadcast as long as labels are few. Rows with a null key or label are left
    out, and a repeated key counts once, with its greatest label.

    The keys with the smallest hashes are chosen. As hashes are spread evenly, a
    range of them that holds about twice the keys needed is cut out before ranking,
    so the rows ranked in one task stay bounded at any input size.
    """
    keys = (rows.select(F.col(key), label.alias("label")).where(F.col(key).isNotNull() & F.col("label").isNotNull())
            .groupBy(key).agg(F.max("label").alias("label")))
    needed = F.lit(2 * per_label + 50) / F.count("*")
    ranges = keys.groupBy("label").agg(((needed - 0.5) * 2.0 ** 64).alias("end"))
    near = keys.join(F.broadcast(ranges), "label").where(F.xxhash64(key) < F.col("end"))
    order = Window.partitionBy("label").orderBy(F.xxhash64(key), key)
    return (near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
            .select(key, "label"))
