"""Path-based tables, the run workspace and the session settings jobs rely on.

Tables are Parquet folders under one root. Replacing a table writes a new version
beside the old one. Readers take the newest version that carries the mark Spark
leaves when a write is complete.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def configure(spark: SparkSession) -> SparkSession:
    """Session settings every job assumes: UTC clock, adaptive execution, lenient JSON keys, stream state on disk."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and stream checkpoints.

    This is ``spark.checkpoint.dir`` as the session names it; when a cluster
    names none, the SQL warehouse folder is used, which is shared as well.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder of this run under the shared folder."""
    return f"{shared_dir(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of this run and return a frame that reads it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _on_store(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    store, at = _on_store(spark, path)
    return store.exists(at)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``, sorted, without listing what they hold; none when it does not exist."""
    store, at = _on_store(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(at) if f.isDirectory()) if store.exists(at) else []


def newest_version(spark: SparkSession, path: str, before: str | None = None) -> str | None:
    """The greatest version ``x`` of the folders ``v=x`` under ``path`` that Spark finished writing, below ``before`` if given."""
    for name in reversed(folder_names(spark, path)):
        version = name.removeprefix("v=")
        if name.startswith("v=") and (before is None or version < before) and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return version
    return None


def read_or_none(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Read a table folder, or return None when there is no such folder or Spark wrote nothing to it yet."""
    try:
        return spark.read.format(fmt).load(path) if path_exists(spark, path) else None
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


class TableStore:
    """Named tables stored as folders under one root."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def location(self, name: str) -> str:
        """The folder of a table's newest complete version, or its own folder when it was only appended to."""
        newest = newest_version(self.spark, self.path(name))
        return self.path(name) if newest is None else f"{self.path(name)}/v={newest}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.location(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return read_or_none(self.spark, self.location(name), self.fmt)

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Replace a table's rows and schema; returns the number of rows written.

        The rows go into a new folder, and readers switch to it only once it is
        complete: a write that fails leaves the table as it was, and ``df`` may
        read the table that it replaces. Older versions stay in place.
        """
        obs = Observation(f"replace_{name}_{uuid.uuid4().hex[:8]}")
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).partitionBy(*partition_by)
         .save(f"{self.path(name)}/v={version}"))
        return obs.get["rows"]

    def materialize_sql(self, name: str, query: str, views: dict[str, DataFrame] | None = None) -> int:
        """Replace a table with the result of a Spark SQL query (``CREATE OR REPLACE TABLE ... AS``).

        ``views`` are registered as temporary views under their names first, so
        the query can read DataFrames as well as catalog tables.
        """
        for view, df in (views or {}).items():
            df.createOrReplaceTempView(view)
        return self.replace(name, self.spark.sql(query))

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows, creating the table on first use; returns the number of rows appended."""
        obs = Observation(f"append_{name}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).mode("append").save(
            self.location(name)
        )
        return obs.get["rows"]
