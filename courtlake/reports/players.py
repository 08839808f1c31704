"""Player reports for scouting and workload monitoring."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtlake.operators.calendar import with_prior_day_sums
from courtlake.operators.ranking import with_rank
from courtlake.operators.timeline import Timeline
from courtlake.schemas import GAME_ORDER

PER_36_STATS = ["points", "reb", "ast"]
SHOOTING_PERCENTAGES = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ft_pct": ("ftm", "fta"),
}


def compute_workload(player_games: DataFrame) -> DataFrame:
    """Compute games and minutes in the 7 and 28 days before each game, and the workload ratio."""
    rolling_sums = {
        f"{name}_prior_{days}d": (value, days)
        for days in (7, 28)
        for name, value in (("games", F.lit(1)), ("minutes", F.col("minutes")))
    }
    return with_prior_day_sums(player_games, ["player_id"], rolling_sums).selectExpr(
        "player_id",
        "game_id",
        "game_date",
        *rolling_sums,
        "if(minutes_prior_28d > 0, 4 * minutes_prior_7d / minutes_prior_28d, NULL) AS load_ratio",
    )


def compute_team_stints(player_games: DataFrame) -> DataFrame:
    """Group each player's consecutive games for the same team into sequentially numbered stints."""

    def flag_stint_start(window: WindowSpec) -> dict[str, Column]:
        return {"is_start": ~F.lag("team_id").over(window).eqNullSafe(F.col("team_id"))}

    numbered = (
        Timeline.of(player_games, ["player_id"], GAME_ORDER, reach=1)
        .look_back(flag_stint_start)
        .running_sum(own_stint=F.col("is_start").cast("int"))
    )
    # Also assign each stint's first game to the previous stint to derive its next_start_date.
    stint_no_expr = (
        "explode(sequence(own_stint - int(is_start AND own_stint > 1), own_stint))"
    )
    stint_filter = "FILTER (WHERE stint_no = own_stint)"
    return (
        numbered.rows.withColumn("stint_no", F.expr(stint_no_expr))
        .groupBy("player_id", "stint_no")
        .agg(
            F.expr(f"max(team_id) {stint_filter} AS team_id"),
            F.expr(f"min(game_date) {stint_filter} AS first_game_date"),
            F.expr(f"max(game_date) {stint_filter} AS last_game_date"),
            F.expr(f"count(*) {stint_filter} AS games"),
            F.expr(
                "min(game_date) FILTER (WHERE stint_no < own_stint) AS next_start_date"
            ),
        )
        .withColumn("stint_no", F.col("stint_no").cast("int"))
    )


def compute_scouting_metrics(
    player_games: DataFrame, players: DataFrame, min_games: int = 20
) -> DataFrame:
    """Compute per-36-minute rates, shooting percentages and scoring percentile by league.

    Only players with at least ``min_games`` games in the league are included.
    """

    def build_ratio_sql(numerator: str, denominator: str, condition: str) -> str:
        return f"try_divide(sum(if({condition}, {numerator}, NULL)), sum(if({condition}, {denominator}, NULL)))"

    metrics = {}
    for stat in PER_36_STATS:
        per_minute = build_ratio_sql(
            stat, "minutes", f"{stat} IS NOT NULL AND minutes > 0"
        )
        metrics[f"{stat}_per_36"] = f"36 * {per_minute}"
    for name, (made, attempted) in SHOOTING_PERCENTAGES.items():
        metrics[name] = build_ratio_sql(
            made, attempted, f"{made} IS NOT NULL AND {attempted} IS NOT NULL"
        )
    season_stats = (
        player_games.groupBy("league_id", "player_id")
        .agg(
            F.count("*").alias("games"),
            F.avg("points").alias("ppg"),
            *[F.expr(expr).alias(name) for name, expr in metrics.items()],
        )
        .filter(F.col("games") >= min_games)
        .withColumn("best_first", F.expr("nvl(-ppg, double('Infinity'))"))
    )
    return (
        with_rank(season_stats, ["league_id"], "best_first", identity="player_id")
        .total(scorers=F.expr("int(ppg IS NOT NULL)"))
        .rows.join(players, "player_id", "left")
        .selectExpr(
            "league_id",
            "player_id",
            "player_name",
            "games",
            "ppg",
            *metrics,
            "if(ppg IS NULL, NULL, (scorers - rank + 1) / scorers) AS ppg_percentile",
        )
    )
