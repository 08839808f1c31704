"""Approximate aggregates from mergeable sketches, scanning player rows once without shuffling them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.functions.dates import explode_date_range

BENCHMARK_STATS = ["points", "minutes", "reb", "ast"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TRAILING_DAYS = 28

# A theta sketch of 2^14 hashes is exact up to that many players and has a 0.8% error above that.
THETA_BITS = 14
# A KLL sketch of this size has a rank error below 0.1%.
KLL_SIZE = 4096


def estimate_active_players(player_games: DataFrame) -> DataFrame:
    """Estimate daily, trailing 28-day and season-to-date distinct player counts for each date.

    A theta sketch retains the smallest hashes, so the estimates do not depend on partitioning or
    on the order in which sketches are merged.
    """
    daily_sketches = player_games.groupBy(F.col("game_date").alias("played_on")).agg(
        F.count("*").alias("player_rows"),
        F.theta_sketch_agg("player_id", THETA_BITS).alias("players"),
    )
    union_sql = f"theta_union_agg(players, {THETA_BITS})"
    same_day_filter = "FILTER (WHERE played_on = game_date)"
    window_end = F.date_add("played_on", TRAILING_DAYS - 1)
    trailing = (
        daily_sketches.withColumn(
            "game_date", explode_date_range("played_on", window_end)
        )
        .groupBy("game_date")
        .agg(
            F.expr(f"sum(player_rows) {same_day_filter} AS player_rows"),
            F.expr(f"{union_sql} {same_day_filter} AS players"),
            F.expr(f"theta_sketch_estimate({union_sql}) AS players_28d"),
        )
        .filter("player_rows IS NOT NULL")
    )
    # An unpartitioned window is safe here: its input is one fixed-size sketch per date.
    cumulative_window = Window.orderBy("game_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return trailing.select(
        "game_date",
        "player_rows",
        F.theta_sketch_estimate("players").alias("players_day"),
        "players_28d",
        F.theta_sketch_estimate(F.expr(union_sql).over(cumulative_window)).alias(
            "players_to_date"
        ),
    )


def estimate_stat_quantiles(player_games: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each stat, per month and overall (period 'all')."""
    sketches = [
        F.expr(f"kll_sketch_agg_double(double({stat}), {KLL_SIZE}) AS {stat}")
        for stat in BENCHMARK_STATS
    ]
    quantiles = [
        f"kll_sketch_get_quantile_double(sketch, {probability}D) AS {name}"
        for name, probability in QUANTILES.items()
    ]
    return (
        player_games.groupBy(F.trunc("game_date", "month").alias("month"))
        .agg(*sketches)
        .unpivot("month", BENCHMARK_STATS, "stat", "sketch")
        .withColumn(
            "period", F.expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("stat", "period")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {KLL_SIZE}) AS sketch"))
        .withColumn("value_count", F.expr("kll_sketch_get_n_double(sketch)"))
        .filter("value_count > 0")
        .selectExpr("stat", "period", "value_count", *quantiles)
    )
