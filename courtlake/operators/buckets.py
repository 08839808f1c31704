"""Append-only, hash-bucketed tables with bucket pruning for key lookups.

Rows are stored sorted by a hash bucket of the table's ``hashed`` column, so lookups can use
Parquet statistics to skip all other buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.schemas import Table
from courtlake.sources.store import Transaction, StoreSnapshot
from courtlake.sources.tables import cluster_for_write

NUM_BUCKETS = 4096


def bucket_expr(table: Table) -> Column:
    return F.pmod(F.hash(table.hashed), F.lit(NUM_BUCKETS))


def add_rows(draft: Transaction, table: Table, rows: DataFrame) -> None:
    """Add the ``bucket`` column to otherwise complete rows and append them to the table."""
    draft.append(
        table, cluster_for_write(table, rows.withColumn("bucket", bucket_expr(table)))
    )


def read_rows_by_keys(
    snapshot: StoreSnapshot, table: Table, keys: DataFrame
) -> DataFrame:
    """Read rows whose ``hashed`` value is in ``keys``, which is read twice and should be a scan."""
    stored = snapshot.read(table)
    if snapshot.holds(table):
        (buckets,) = keys.agg(F.collect_set(bucket_expr(table))).first()
        stored = stored.filter(f"bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
    return stored.join(keys.select(table.hashed).distinct(), table.hashed, "left_semi")
