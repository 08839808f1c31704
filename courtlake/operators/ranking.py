"""Top-N selection, deduplication, ranking and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.operators.timeline import Timeline
from courtlake.sources.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``place``.

    Spark applies the window group limit before the shuffle, so each task shuffles at most
    ``limit`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(f"place <= {int(limit)}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, treating nulls as earliest."""
    return top_per_group(df, keys, [F.desc(column) for column in order], 1).drop(
        "place"
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, identity: str
) -> Timeline:
    """Add each row's ``rank`` within its group by ascending ``value_col``, as in SQL ``RANK``.

    ``identity`` must be unique within a group, so that large ties can be split across tasks.
    """
    return (
        Timeline.of(materialize(df), keys, [value_col, identity], reach=1)
        .look_back(
            lambda order: {
                "_tied": F.lag(value_col).over(order).eqNullSafe(F.col(value_col))
            }
        )
        .running_sum(_position=F.lit(1))
        .running_max(rank=F.expr("if(_tied, 1, _position)"))
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, identity: str
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values without holding a group in memory."""
    non_null = materialize(
        df.select(*keys, value_col, identity).filter(f"{value_col} IS NOT NULL")
    )
    numbered = Timeline.of(non_null, keys, [value_col, identity]).running_sum(
        n=F.lit(1)
    )
    middle_rows = numbered.total(size=F.lit(1)).rows.filter(
        "n IN ((size + 1) div 2, size div 2 + 1)"
    )
    return middle_rows.groupBy(*keys).agg(F.avg(value_col).alias("median"))
