"""Warehouse data volume and completeness reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.counting import union_all, with_counts
from courtlake.schemas import LEAGUE_DAY_KEY

# Summary metrics for the completeness mart, in display order.
QUALITY_METRICS = {
    "Game dates loaded": "count(*)",
    "Complete game dates": "count_if(status = 'complete')",
    "Incomplete game dates": "count_if(status <> 'complete')",
    "Games loaded": "sum(games)",
    "Expected team game rows": "sum(expected_team_game_rows)",
    "Actual team game rows": "sum(team_game_rows)",
}


def summarize_coverage(
    games: DataFrame,
    player_games: DataFrame,
    team_games: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Summarize row counts, distinct players and game date range, optionally grouped by ``by``."""
    table_stats = [
        games.groupBy(*by).agg(
            F.count("*").alias("games"),
            F.count_distinct("game_date").alias("game_dates"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        ),
        player_games.groupBy(*by).agg(
            F.count("*").alias("player_rows"),
            F.count_distinct("player_id").alias("players"),
        ),
        team_games.groupBy(*by).agg(F.count("*").alias("team_rows")),
    ]
    count_cols = ["games", "player_rows", "team_rows", "players", "game_dates"]
    return (
        union_all(table_stats)
        .groupBy(*by)
        .agg(
            *[F.zeroifnull(F.max(name)).alias(name) for name in count_cols],
            *[F.max(name).alias(name) for name in ("first_date", "last_date")],
        )
    )


def summarize_coverage_by_month(
    completeness: DataFrame, player_games: DataFrame
) -> DataFrame:
    """Count games, player rows, game dates and complete dates per league and month."""
    return (
        with_counts(completeness, LEAGUE_DAY_KEY, player_rows=player_games)
        .withColumn("month", F.trunc("game_date", "month"))
        .groupBy(
            "league_id", "month", F.date_format("month", "MMM").alias("month_label")
        )
        .agg(
            F.sum("games").alias("games"),
            F.sum("player_rows").alias("player_rows"),
            F.count("*").alias("game_dates"),
            F.expr("count_if(status = 'complete') AS complete_dates"),
        )
    )


def summarize_quality_metrics(completeness: DataFrame) -> DataFrame:
    """Return ``QUALITY_METRICS`` in long format, with a flag for whether all days are complete."""
    map_entries = ", ".join(
        f"'{name}', nvl({expr}, 0)" for name, expr in QUALITY_METRICS.items()
    )
    return completeness.selectExpr(
        f"map({map_entries}) AS figures",
        "count_if(status <> 'complete') = 0 AS all_complete",
    ).selectExpr("explode(figures) AS (check_name, result)", "all_complete")
