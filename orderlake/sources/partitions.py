"""Tables kept in place and rewritten one partition at a time.

Untouched partitions keep their files. Spark stages a dynamic partition overwrite and
moves it into place once all of it is written, so a write that fails leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import folder_names


class PartitionedTable:
    """A Parquet folder with one text partition column, and the schema of its other columns."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: T.StructType):
        self.spark, self.path, self.column = spark, path, column
        self.schema = T.StructType([f for f in schema if f.name != column] + [T.StructField(column, T.StringType())])

    def partitions(self) -> list[str]:
        """The partition values, by the folders' names."""
        return [name.removeprefix(f"{self.column}=") for name in folder_names(self.spark, self.path) if name.startswith(f"{self.column}=")]

    def read(self) -> DataFrame:
        """All rows; none when nothing was written yet."""
        if not self.partitions():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def replace(self, rows: DataFrame, emptied: DataFrame | None = None) -> None:
        """Replace every partition for which there are ``rows``, which must not read this table.

        ``emptied`` names partitions (days or batches, so a small list) that are left without rows if ``rows`` has none for them.
        """
        known = self.partitions() if emptied is not None else []
        (rows.select(*self.schema.names).hint("rebalance", self.column).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(self.column).parquet(self.path))
        if not known:
            return
        old = emptied.where(F.col(self.column).isin(known)).distinct()
        nothing = rows.select(*self.schema.names[:-1]).limit(0)
        for (value,) in old.join(rows.select(self.column).distinct(), self.column, "left_anti").collect():
            nothing.write.mode("overwrite").parquet(f"{self.path}/{self.column}={value}")
