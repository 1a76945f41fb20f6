"""The same tables as :class:`TableStore` keeps, published in the session's catalog, so any session can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .tables import TableStore


class CatalogStore(TableStore):
    """Tables under one root, of which those in ``names`` are catalog tables as well.

    A replaced table is written to a new folder first, and only then does its name
    point there; a failed write leaves the name on the old rows. ``comments`` describes
    columns, by table and column.
    """

    def __init__(self, spark: SparkSession, root: str, names: dict[str, str], comments: dict[tuple[str, str], str] | None = None):
        super().__init__(spark, root)
        self.names, self.comments = names, comments or {}

    def _known(self, name: str) -> str | None:
        """The table's name in the catalog, if it is there."""
        known = self.names.get(name)
        return known if known and self.spark.catalog.tableExists(known) else None

    def read(self, name: str) -> DataFrame:
        known = self._known(name)
        return self.spark.table(known) if known else super().read(name)

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> int:
        """Replace a table and return its rows; a catalog table is not split into partition folders, as its catalog would have to list them."""
        if name not in self.names:
            return super().replace(name, df, partition_by)
        rows = super().replace(name, df)
        self._publish(name, self.location(name), df.schema)
        return rows

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows; a catalog table grows where it is, whichever root it was made under."""
        if known := self._known(name):
            before = df.count()
            df.write.insertInto(known)
            return before
        rows = super().append(name, df)
        if name in self.names:
            self._publish(name, self.location(name), df.schema)
        return rows

    def _publish(self, name: str, location: str, schema: T.StructType) -> None:
        described = T.StructType([T.StructField(f.name, f.dataType, True, {"comment": c} if (c := self.comments.get((name, f.name))) else None) for f in schema])
        table, known = self.names[name], self._known(name)
        if known and self.spark.table(known).schema == described:
            quoted = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
            self.spark.catalog.refreshTable(table)
            return
        if known:
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.catalog.createTable(table, location, "parquet", described)
