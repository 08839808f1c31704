"""Date-based rolling sums and as-of joins that exclude rows from the same date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.operators.skew import HotKeys, dealt, find_hot_keys, salted_join
from courtlake.schemas import GAME_ORDER

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def with_prior_day_sums(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, tuple[Column, int | None]]
) -> DataFrame:
    """For each ``name: (value, days)``, add a per-key sum over the preceding ``days`` days.

    The lookback is unbounded if ``days`` is None, and empty windows sum to 0. Hot keys are
    pre-aggregated by date, which limits their window partitions to one row per date.
    """
    date_window = Window.partitionBy(*keys).orderBy(F.unix_date("game_date"))
    values = df.withColumns({name: value for name, (value, _) in sums.items()})
    prior_sums = {
        name: F.sum(name).over(
            date_window.rangeBetween(-days if days else _UNBOUNDED_PRECEDING, -1)
        )
        for name, (_, days) in sums.items()
    }

    def with_sums(input_df: DataFrame) -> DataFrame:
        return input_df.withColumns(prior_sums).withColumns(
            {name: F.zeroifnull(name) for name in sums}
        )

    hot_keys = find_hot_keys(df, keys, GAME_ORDER)
    if not hot_keys:
        return with_sums(values)
    daily_keys = [*keys, "game_date"]
    daily = (
        values.filter(hot_keys.is_hot)
        .groupBy(daily_keys)
        .agg(*[F.sum(n).alias(n) for n in sums])
    )
    hot_rows = salted_join(
        df.filter(hot_keys.is_hot), with_sums(daily), daily_keys, hot_keys
    )
    return with_sums(values.filter(~hot_keys.is_hot)).unionByName(hot_rows)


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys | None,
    num_tasks: int = 1,
) -> DataFrame:
    """Join each row to the latest ``history`` row with the same key and a strictly earlier date.

    Rows with hot keys are salted across tasks. Their history is reduced to the last row per date
    and replicated for every salt. The sort is distributed over ``num_tasks`` tasks.
    """
    value_cols = [
        column for column in history.columns if column not in (*keys, *GAME_ORDER)
    ]
    right = history.select(
        *keys, "game_date", F.struct("game_id", *value_cols).alias("_known")
    )
    left, partition_cols = df, list(keys)
    if hot_keys:
        daily_latest = (
            right.filter(hot_keys.is_hot)
            .groupBy(*keys, "game_date")
            .agg(F.max("_known"))
        )
        right = (
            right.filter(~hot_keys.is_hot)
            .union(daily_latest)
            .withColumn("_salt", hot_keys.every_salt)
        )
        left = df.withColumn("_salt", hot_keys.salt)
        partition_cols = [*keys, "_salt"]
    # Nulls sort first, so left rows precede history rows of the same date and never match them.
    window = Window.partitionBy(*partition_cols).orderBy("game_date", "_known.game_id")
    latest = F.last("_known", ignorenulls=True).over(
        window.rowsBetween(_UNBOUNDED_PRECEDING, 0)
    )
    return (
        left.unionByName(right, allowMissingColumns=True)
        .transform(dealt, partition_cols, num_tasks)
        .withColumn("_last", latest)
        .filter("_known IS NULL")
        .select(
            *df.columns, *[F.col(f"_last.{name}").alias(name) for name in value_cols]
        )
    )
