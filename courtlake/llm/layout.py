"""Execution helpers for corpus operators: materialization, skew-safe joins and seeded random values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.llm.corpus import deterministic_uniform
from courtlake.llm.words import BATCH_BYTES
from courtlake.operators.skew import find_hot_keys, salted_join
from courtlake.sources.scratch import new_scratch_path

MAX_BROADCAST_ROWS_SETTING = "spark.courtlake.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

_MATERIALIZE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Large text batches leave off-heap memory allocated in the JVM and its Python workers.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
}


def materialize(df: DataFrame, label: str, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it survives executor loss.

    Writes to ``path``, which must not exist yet, or by default to the session's shared scratch directory.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, label)
    original_conf = {name: spark.conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for setting in _MATERIALIZE_CONF.items():
            spark.conf.set(*setting)
        df.write.parquet(path, compression="zstd")
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)
    return spark.read.schema(df.schema).parquet(path)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    salt_columns: Sequence[str] = (),
) -> DataFrame:
    """Join to a narrow, materialized lookup table that has few rows per join key.

    The lookup table is counted and broadcast if it is small. Otherwise a shuffle join is used, with
    hot keys salted by ``salt_columns``. If no column distinguishes the rows of a hot key, adaptive
    query execution splits the skewed partition.
    """
    max_broadcast_rows = df.sparkSession.conf.get(
        MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    if lookup.count() <= int(max_broadcast_rows):
        return df.join(F.broadcast(lookup), list(on), how)
    hot_keys = find_hot_keys(df, on, salt_columns) if salt_columns else None
    return salted_join(df, lookup, on, hot_keys, how)


def with_random_values(df: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``row`` struct and add a unique ``serial`` and a uniform random ``draw``.

    The rows are materialized so the values are stable. ``draw`` depends only on ``doc_id`` and the
    seed, except for ids too frequent for one task, whose rows each get their own value.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    doc_id = F.col("doc_id").cast("bigint")
    numbered = materialize(
        df.select(doc_id, row_id, F.struct("*").alias("row")), "numbered"
    )
    hot_keys = find_hot_keys(numbered, ["doc_id"], ["serial"])
    salt_columns = [F.when(hot_keys.is_hot, F.col("serial"))] if hot_keys else []
    return numbered.select(
        "row",
        "serial",
        deterministic_uniform(F.lit(seed), "doc_id", *salt_columns).alias("draw"),
    )
