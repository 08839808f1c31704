"""Game previews built from each team's pregame data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.gold.marts import (
    inclusive_rolling_mean,
    player_history,
    prior_rolling_stats,
    rest,
    team_history,
)
from courtlake.operators.calendar import asof_join, with_prior_day_sums
from courtlake.operators.skew import find_hot_keys, salted_join
from courtlake.schemas import GAME_ORDER, SIDES, TEAM_GAMES

_TEAM_DAY_KEY = ["team_id", "game_date"]


def with_home_away_context(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Add the home and away teams' ``days_rest`` and ``margin_prior_10`` to each game."""
    mean_cols = {"margin": "plus_minus"}
    history = team_history(team_games)
    context = history.look_back(
        lambda window: rest(window) | prior_rolling_stats(window, mean_cols)
    ).rows
    for side in SIDES:
        side_context = context.selectExpr(
            "game_id",
            f"team_id AS {side}_team_id",
            f"days_rest AS {side}_days_rest",
            f"margin AS {side}_margin_prior_10",
        )
        games = games.join(side_context, ["game_id", f"{side}_team_id"], "left")
    return games


def build_matchups(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return both teams' rest, form and prior head-to-head record for each game."""
    pairs = games.selectExpr(
        "*",
        "least(home_team_id, away_team_id) AS low_id",
        "greatest(home_team_id, away_team_id) AS high_id",
        """CASE WHEN home_points > away_points THEN home_team_id
                WHEN home_points < away_points THEN away_team_id END AS winner""",
    )
    cumulative_sums = {
        "prior_meetings": (F.lit(1), None),
        "low_wins": (F.expr("int(winner = low_id)"), None),
        "high_wins": (F.expr("int(winner = high_id)"), None),
    }
    head_to_head = with_prior_day_sums(pairs, ["low_id", "high_id"], cumulative_sums)
    return with_home_away_context(head_to_head, team_games).selectExpr(
        "game_id",
        "game_date",
        "home_team_id",
        "away_team_id",
        "home_days_rest",
        "away_days_rest",
        "home_margin_prior_10",
        "away_margin_prior_10",
        "prior_meetings",
        "if(home_team_id = low_id, low_wins, high_wins) AS home_team_wins",
        "if(away_team_id = low_id, low_wins, high_wins) AS away_team_wins",
    )


def compute_roster_form(team_games: DataFrame, player_games: DataFrame) -> DataFrame:
    """Sum the scoring form of the lineup from each team's latest game on an earlier date.

    A team's games on the same date share the result, so it is computed once per team and date.
    """
    team_window = Window.partitionBy("team_id").orderBy("game_date")
    team_days = (
        team_games.groupBy(_TEAM_DAY_KEY)
        .agg(F.max("game_id").alias("last_game_id"))
        .select(
            *_TEAM_DAY_KEY,
            F.lag("last_game_id").over(team_window).alias("roster_game_id"),
        )
    )
    lineups = player_games.selectExpr(
        *TEAM_GAMES.key, "game_id AS roster_game_id", "player_id"
    )
    expected_lineups = team_days.join(lineups, ["team_id", "roster_game_id"])

    history = player_history(player_games)
    player_form = history.look_back(
        lambda window: {"form": inclusive_rolling_mean(window, "points")}
    ).rows
    player_form = player_form.select("player_id", *GAME_ORDER, "form")
    metrics = {
        "roster_size": F.count("player_id"),
        "players_with_form": F.count("form"),
        "roster_points": F.sum("form"),
        "best_form": F.max("form"),
    }
    rosters = (
        asof_join(
            expected_lineups, player_form, ["player_id"], history.hot, history.tasks
        )
        .unionByName(team_days, allowMissingColumns=True)
        .groupBy(*_TEAM_DAY_KEY, "roster_game_id")
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    hot_keys = find_hot_keys(team_games, ["team_id"], GAME_ORDER)
    return salted_join(team_games, rosters, _TEAM_DAY_KEY, hot_keys, "left").select(
        "team_id", "game_id", "game_date", "roster_game_id", *metrics
    )
