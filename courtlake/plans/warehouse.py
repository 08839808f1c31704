"""The warehouse: bronze, silver, gold and report stores under one root path."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.gold.building import GOLD_TABLES, is_current
from courtlake.schemas import BRONZE_TABLES, MANIFEST, SNAPSHOTS, STORED_TABLES, Table
from courtlake.silver.loading import create_tables
from courtlake.sources.scratch import new_scratch_path
from courtlake.sources.store import TableStore


class Warehouse:
    """The table stores at ``root``, which may be any Hadoop-compatible path.

    Acts as a table source, so checks, reports and models can read it like a data folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze = TableStore(spark, f"{root}/bronze")
        self.silver = TableStore(spark, f"{root}/silver")
        self.gold = TableStore(spark, f"{root}/gold")
        self.reports = TableStore(spark, f"{root}/reports")

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open a warehouse and create missing tables. ``root`` defaults to a scratch folder."""
        warehouse = cls(spark, root or new_scratch_path(spark, "warehouse"))
        create_tables(warehouse.silver)
        return warehouse

    def exists(self) -> bool:
        """Check whether any tables have been created or any data landed at this root."""
        return any(layer.current().layouts for layer in (self.silver, self.bronze))

    def adopt(self, data_folder: str) -> "Warehouse":
        """Register a data folder's bronze and silver tables in place, without copying them."""
        self.bronze.adopt(data_folder, BRONZE_TABLES)
        self.silver.adopt(data_folder, STORED_TABLES)
        return self

    def read(self, table: Table) -> DataFrame:
        """Read a table from the layer that contains it."""
        layer = self._layer_of(table)
        if layer is None:
            raise LookupError(f"{self.root} holds no table {table.name}")
        if table in BRONZE_TABLES:
            # Streaming lands full-season responses unsplit, so they have no game date.
            return layer.read(table).filter("game_date IS NOT NULL")
        return layer.read(table)

    def holds(self, table: Table) -> bool:
        """Check whether a table is available to reports. Stale gold tables are unavailable."""
        layer = self._layer_of(table)
        if layer is self.gold and table in GOLD_TABLES:
            return is_current(self.gold.current(), self.silver.current())
        return layer is not None

    def list_snapshots(self) -> DataFrame:
        """List daily snapshots without payloads, using the manifest to avoid opening landed ones."""
        bronze = self.bronze.current()
        external = bronze.read_adopted(SNAPSHOTS).drop("payload")
        landed = bronze.read(MANIFEST).filter(
            "landing IS NOT NULL AND game_date IS NOT NULL"
        )
        landed = landed.withColumnRenamed("ingested_at", "written_at")
        return external.union(landed.select(external.columns))

    def _layer_of(self, table: Table) -> TableStore | None:
        if table in BRONZE_TABLES:
            return self.bronze
        if table in STORED_TABLES:
            return self.silver
        candidate_layers = (self.gold, self.reports, self.bronze)
        return next((layer for layer in candidate_layers if layer.holds(table)), None)
