"""Read and write tables using their declared schemas and partitioning."""

from dataclasses import dataclass
from os import PathLike, fspath
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake.functions.payloads import MAX_TEXT_LENGTH
from courtlake.operators.evaluation import estimate_size_bytes
from courtlake.schemas import INPUT_TABLES, Table
from courtlake.sources import files

PARQUET_CODEC = "zstd"

_FORMAT_OPTIONS = {
    "parquet": {"compression": PARQUET_CODEC},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "ignoreNullFields": "false",
        "mode": "FAILFAST",
        "maxStringLen": str(MAX_TEXT_LENGTH),
    },
}

SMALL_WRITE_BYTES = 64 << 20

# Spark's placeholder for a null value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableReader(Protocol):
    """Interface for reading tables from a data folder, a warehouse or a warehouse layer."""

    def read(self, table: Table) -> DataFrame: ...

    def holds(self, table: Table) -> bool: ...


Source = str | PathLike | TableReader


@dataclass(frozen=True)
class DataFolder:
    """A read-only folder with one ``<table>.parquet`` file or subfolder per table."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )

    def holds(self, table: Table) -> bool:
        return table in INPUT_TABLES

    def stream(self, table: Table, files_per_batch: int = 10_000) -> DataFrame:
        """Read the table as a stream that picks up files as they arrive."""
        reader = self.spark.readStream.schema(table.ddl)
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Never skip a late file because of its age. The glob lets the path also match a single file.
        reader = reader.option("maxFileAge", "36500d")
        return reader.parquet(f"{self.path}/{{{table.name}.parquet}}")


def open_source(spark: SparkSession, source: Source) -> TableReader:
    """Wrap a path in a ``DataFolder``, or return an existing reader unchanged."""
    return (
        DataFolder(spark, fspath(source))
        if isinstance(source, str | PathLike)
        else source
    )


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    """Read one table from a source."""
    return open_source(spark, source).read(table)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    """Read several tables from a source, in the order given."""
    return [read_table(spark, source, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, in a form the optimizer can prune."""
    null_columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.types.items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")


def scan_folders(
    spark: SparkSession, table: Table, base_path: str, paths: list[str]
) -> DataFrame:
    """Read ``paths`` in the table's format, discovering partition columns below ``base_path``."""
    reader = spark.read.format(table.format).options(**_FORMAT_OPTIONS[table.format])
    if table.folders:
        reader = reader.option("basePath", base_path)
    if "season" not in table.folders:
        return reader.schema(table.ddl).load(paths).selectExpr(*table.columns)
    rows = reader.schema(f"{table.ddl}, season_text string").load(paths)
    return rows.withColumn("season", F.coalesce("season_text", "season")).select(
        table.columns
    )


def partition_path_expr(table: Table) -> Column:
    """Build an expression for the relative partition path that ``write_folder`` writes a row to."""
    segments = [
        F.concat(F.lit(f"{column}="), _partition_value_expr(column))
        for column in table.folders
    ]
    return F.concat_ws("/", *segments)


def _partition_value_expr(column: str) -> Column:
    """Build a column's partition value. Seasons are free text, so path-unsafe ones are hashed."""
    if column == "season":
        return F.expr(
            r"if(season RLIKE r'\A[A-Za-z0-9-]{1,64}\z', season, '~' || md5(season))"
        )
    return F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))


def read_folder(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read the output of ``write_folder``, returning an empty table if ``path`` does not exist."""
    if not files.exists(spark, path):
        return empty_table(spark, table)
    return scan_folders(spark, table, path, [path])


def write_folder(table: Table, rows: DataFrame, path: str) -> None:
    """Write rows to a new path, failing if it already exists."""
    rows = rows.to(StructType.fromDDL(table.ddl))
    if "season" in table.folders:
        rows = rows.withColumns(
            {"season_text": F.col("season"), "season": _partition_value_expr("season")}
        )
    if table.folders:
        rows = _cluster_by_partition(table, rows)
    writer = rows.write.format(table.format).options(**_FORMAT_OPTIONS[table.format])
    writer.save(path, mode="errorifexists", partitionBy=list(table.folders) or None)


def cluster_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Cluster rows by date or bucket into evenly sized files to enable data skipping."""
    column = "bucket" if table.hashed else table.day
    if column is None or table.folders or table.history_of:
        return rows
    return rows.hint("rebalance", column).sortWithinPartitions(column)


def _cluster_by_partition(table: Table, rows: DataFrame) -> DataFrame:
    """Cluster rows into few key-sorted files per partition, keeping large partition writes parallel."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(rows) <= SMALL_WRITE_BYTES:
        # File creation dominates small writes, and rebalancing by size would leave a single task.
        repartitioned = rows.repartition(parallelism, *table.folders)
    else:
        repartitioned = rows.hint("rebalance", *table.folders)
    return repartitioned.sortWithinPartitions(*table.folders, *table.key)
