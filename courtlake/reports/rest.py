"""Reports on how rest and schedule density affect results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.calendar import with_prior_day_sums
from courtlake.operators.ranking import top_per_group
from courtlake.operators.skew import join_group_summary
from courtlake.schemas import GAME_ORDER, TEAM_GAMES

# Bucket labels for the rest edge (team minus opponent rest days), from <= -2 to >= +2.
EDGE_LABELS = [
    "2+ fewer days",
    "1 fewer day",
    "Equal rest",
    "1 extra day",
    "2+ extra days",
]


def aggregate_by_rest_edge(schedule: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate results by rest edge over each game's (team, opponent) pairs with known rest.

    ``by`` lists extra grouping columns from the team's row. Returns ``team_games``, ``wins``,
    ``decided`` (pairs with a known result) and ``sort_key``, the bucket's minimum edge. Teams are
    counted per ``days_rest`` value and the counts multiplied to avoid materializing the pairs.
    """
    team_rows = schedule.filter("days_rest IS NOT NULL").selectExpr(
        "game_id",
        "days_rest",
        *by,
        "1 AS sides",
        "win AS won",
        "int(win IS NOT NULL) AS known",
    )
    count_cols = ["sides", "won", "known"]
    # Each game's array has one entry per distinct days_rest, so the date range bounds its size.
    counts_by_game = (
        team_rows.groupBy("game_id", "days_rest")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .groupBy("game_id")
        .agg(F.collect_list(F.struct("days_rest", *count_cols)).alias("by_rest"))
    )
    if by:
        team_counts = join_group_summary(
            team_rows, counts_by_game, ["game_id"], "inner"
        )
    else:
        team_counts = counts_by_game.select("by_rest", F.inline("by_rest"))
    label = F.lit(EDGE_LABELS)[F.expr("greatest(-2, least(2, edge)) + 2")]
    return (
        team_counts.withColumn("other", F.explode("by_rest"))
        .withColumn("edge", F.expr("days_rest - other.days_rest"))
        .withColumn("opponents", F.expr("other.sides - int(edge = 0)"))
        .filter("opponents > 0")
        .groupBy(*by, label.alias("rest_advantage"))
        .agg(
            F.expr("sum(sides * opponents) AS team_games"),
            F.expr("sum(won * opponents) AS wins"),
            F.expr("sum(known * opponents) AS decided"),
            F.min("edge").alias("sort_key"),
        )
    )


def compute_rest_advantage(schedule: DataFrame) -> DataFrame:
    """Compute win rate by the difference in rest days between a team and its opponent."""
    return aggregate_by_rest_edge(schedule).selectExpr(
        "rest_advantage",
        "100 * try_divide(wins, decided) AS win_pct",
        "team_games",
        "sort_key",
    )


def find_back_to_backs(
    schedule: DataFrame, teams: DataFrame, limit: int = 8
) -> DataFrame:
    """Return each league's first ``limit`` team games on the second day of a back-to-back."""
    back_to_backs = schedule.filter("is_back_to_back = 1").join(teams, "team_id")
    return top_per_group(
        back_to_backs, ["league_id"], [*GAME_ORDER, "team_id"], limit
    ).select(
        "league_id",
        "place",
        "game_id",
        "team_id",
        "team_abbreviation",
        "game_date",
        "days_rest",
        "is_back_to_back",
        "points",
        "win",
    )


def compute_player_rest_splits(
    games_with_form: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Compare each player's scoring with their form, split by their team's days of rest."""
    rest_buckets = schedule.filter("days_rest IS NOT NULL").selectExpr(
        *TEAM_GAMES.key, "if(days_rest >= 3, '3+', string(days_rest)) AS rest"
    )
    comparable_filter = (
        "FILTER (WHERE points IS NOT NULL AND avg_points_prior_10 IS NOT NULL)"
    )
    return (
        games_with_form.join(rest_buckets, TEAM_GAMES.key)
        .groupBy("player_id", "rest")
        .agg(
            F.count("*").alias("games"),
            F.avg("points").alias("avg_points"),
            F.avg("minutes").alias("avg_minutes"),
            F.expr(f"count(*) {comparable_filter} AS comparable_games"),
            F.expr(f"sum(points) {comparable_filter} AS actual_points"),
            F.expr(f"sum(avg_points_prior_10) {comparable_filter} AS expected_points"),
        )
    )


def compute_fatigue_splits(team_games: DataFrame) -> DataFrame:
    """Aggregate team results by month, venue and games in the prior three days, with subtotals."""
    dimensions = ["month", "venue", "density"]
    return (
        with_prior_day_sums(team_games, ["team_id"], {"recent": (F.lit(1), 3)})
        .selectExpr(
            "*",
            "date_format(game_date, 'yyyy-MM') AS month",
            "if(is_home = 1, 'home', 'away') AS venue",
            "if(recent >= 2, '2+', string(recent)) AS density",
        )
        .cube(dimensions)
        .agg(
            F.count("*").alias("team_games"),
            F.expr("100 * avg(win) AS win_pct"),
            F.avg("points").alias("avg_points"),
            F.avg("plus_minus").alias("avg_margin"),
        )
        .fillna("all", dimensions)
    )
