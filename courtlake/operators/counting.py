"""Unions, cross-table row counts and surrogate ID generation."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_by(keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Count each table's rows for every key found in any table, using a single shuffle."""
    tagged = union_all(
        df.selectExpr(*keys, f"{tag} AS _table")
        for tag, df in enumerate(tables.values())
    )
    counts = [
        F.expr(f"count_if(_table = {tag}) AS {name}") for tag, name in enumerate(tables)
    ]
    return tagged.groupBy(*keys).agg(*counts)


def with_counts(df: DataFrame, keys: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Add a column per table with the number of rows matching on ``keys``, or 0 if none."""
    return df.join(count_by(keys, **tables), list(keys), "left").fillna(0, list(tables))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``table_name`` and ``row_count``."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def with_surrogate_ids(
    df: DataFrame, id_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Assign distinct rows unique positive IDs that are stable across task retries.

    Rows are hashed into buckets, and each bucket's IDs increase in steps of the bucket count. This
    avoids a global sort and leaves few gaps.
    """
    num_buckets = 4 * get_shuffle_partitions(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(num_buckets))
    row_index = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return df.withColumn(id_col, row_index * num_buckets + bucket + 1)
