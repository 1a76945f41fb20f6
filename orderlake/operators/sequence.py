"""Row numbers and previous-row values within ordered groups, whatever the size of a group.

A window ``partitionBy(key).orderBy(...)`` sorts all rows of a key in one task, and one
key can hold a large share of a feed. The rows per key are therefore counted first, which reads
the key columns only. If no key has more than ONE_TASK_ROWS, such a window does. Else the rows are range-partitioned on (key, order)
and stored with the number of their range, so both steps below see the same ranges:
windows run within (key, range), and what a key needs from its earlier ranges (how many
rows, or the last one) is added from a small table. Ranges are ordered by key first, so
a key continues in a further range at most once per range; that table therefore has fewer
rows than there are ranges, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import run_dir

_RANGE = "_range"
ONE_TASK_ROWS = 100_000


def _keys_are_small(df: DataFrame, keys: list[str]) -> bool:
    return (df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0) <= ONE_TASK_ROWS


def _ranged(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_dir(spark, "ranges")
    df.repartitionByRange(n, *[F.col(k) for k in keys], *order).withColumn(
        _RANGE, F.spark_partition_id()).write.parquet(path)
    return spark.read.schema(T.StructType([*df.schema, T.StructField(_RANGE, T.IntegerType())])).parquet(path)


def _add(rows: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    """Join the table of continued keys back; NULL keys match NULL keys."""
    small = F.broadcast(carried.withColumnsRenamed({k: f"_of_{k}" for k in keys}).withColumnRenamed(_RANGE, "_of_range"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return rows.join(small, [*same, F.col(_RANGE) == F.col("_of_range")], "left").drop("_of_range", *[f"_of_{k}" for k in keys])


def number_rows(df: DataFrame, keys: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, 3… per key in ``order``, without gaps or shared numbers."""
    if _keys_are_small(df, keys):
        return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    rows = _ranged(df, keys, order)
    before = F.sum("count").over(Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(*keys, _RANGE).count().withColumn("_before", before).where(F.col("_before") > 0)
               .select(*keys, _RANGE, "_before"))
    own = F.row_number().over(Window.partitionBy(*keys, _RANGE).orderBy(*order))
    return (_add(rows.withColumn(name, own), offsets, keys)
            .withColumn(name, (F.col(name) + F.coalesce("_before", F.lit(0))).cast("int")).drop("_before", _RANGE))


def with_previous(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order``.

    ``order`` holds plain columns, compared ascending with NULL first, so the
    last row of a range is simply the greatest struct of them. ``has_<name>``
    tells a first row (no previous row) apart from a previous row whose value
    is NULL.
    """
    flag = f"has_{name}"
    if _keys_are_small(df, keys):
        whole = Window.partitionBy(*keys).orderBy(*order, value)
        return df.withColumns({name: F.lag(value).over(whole), flag: F.row_number().over(whole) > 1})
    rows = _ranged(df, keys, order)
    last = rows.groupBy(*keys, _RANGE).agg(F.max(F.struct(*order, F.col(value).alias("_value"))).alias("_last"))
    carried = (last.withColumn("_last", F.lag("_last").over(Window.partitionBy(*keys).orderBy(_RANGE)))
               .where(F.col("_last").isNotNull()))
    own = Window.partitionBy(*keys, _RANGE).orderBy(*order, value)
    local = rows.withColumns({name: F.lag(value).over(own), flag: F.row_number().over(own) > 1})
    return (_add(local, carried, keys)
            .withColumn(name, F.when(F.col(flag), F.col(name)).otherwise(F.col("_last._value")))
            .withColumn(flag, F.col(flag) | F.col("_last").isNotNull()).drop("_last", _RANGE))
