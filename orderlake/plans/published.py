"""Bronze, current orders, gold and the run log as catalog tables, described by the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import CURRENT_COLUMNS
from ..operators.metrics import GOLD_COLUMNS
from ..sources.catalog import CatalogStore
from . import pipeline

NAMES = {pipeline.BRONZE: "bronze_orders", pipeline.CURRENT: "silver_orders", pipeline.GOLD: "gold_daily_revenue", pipeline.RUN_LOG: "ops_run_log"}
LAYERS = {pipeline.BRONZE: "bronze", pipeline.CURRENT: "silver", pipeline.GOLD: "gold"}


def dictionary_entries(columns: DataFrame, column_classes: DataFrame) -> DataFrame:
    """Add meaning and class to (layer, column_name) from the data dictionary.

    Names match whatever their case. Of several entries the one spelled alike counts, else the least one.
    """
    entries = column_classes.select(F.col("table_name").alias("layer"), F.lower("column_name").alias("key"), F.col("column_name").alias("spelled"), "meaning", "class")
    found = columns.withColumn("key", F.lower("column_name")).join(entries, ["layer", "key"], "left")
    best = F.min_by(F.struct("meaning", "class"), F.struct(F.col("spelled") != F.col("column_name"), "spelled"))
    return found.groupBy("layer", "column_name").agg(best.alias("e")).select("layer", "column_name", "e.meaning", "e.class")


def publish_orders(spark: SparkSession, root: str, records: DataFrame, column_classes: DataFrame, run_id: str = "manual") -> DataFrame:
    """Run the order pipeline on catalog tables, and describe what a further session finds under their names.

    One row per table and column: table_name, column_name, data_type, meaning, class and table_rows.
    """
    table_columns = {pipeline.BRONZE: pipeline.BRONZE_COLUMNS, pipeline.CURRENT: CURRENT_COLUMNS, pipeline.GOLD: GOLD_COLUMNS}
    listed = spark.createDataFrame([(LAYERS[t], c) for t, columns in table_columns.items() for c in columns], "layer string, column_name string")
    meanings = {(r.layer, r.column_name): r for r in dictionary_entries(listed, column_classes).collect()}
    comments = {(t, c): r.meaning for t, layer in LAYERS.items() for c in table_columns[t] if (r := meanings[layer, c]).meaning}
    pipeline.run_orders(CatalogStore(spark, root, NAMES, comments), records, column_classes, run_id)

    reader, found = spark.newSession(), []
    for table, layer in LAYERS.items():
        seen = reader.table(NAMES[table])
        rows = seen.count()
        found += [(NAMES[table], f.name, f.dataType.simpleString(), *meanings[layer, f.name][2:], rows) for f in seen.schema]
    return spark.createDataFrame(found, "table_name string, column_name string, data_type string, meaning string, class string, table_rows bigint")
