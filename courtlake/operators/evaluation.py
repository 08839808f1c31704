"""Helpers that control where and how often expensive expressions are evaluated."""

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns whose expressions cannot be duplicated by predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats
    expensive work such as JSON parsing. The output of a single-row generator is never inlined.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism only if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
