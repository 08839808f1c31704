"""Build examples for the forecast models: a ``label`` and an ``inputs`` array of non-null features.

To prevent data leakage, every feature comes from strictly earlier dates or from the schedule, never
from stats on or after the game date. Teams with unknown rest are treated as fully rested.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.gold import marts
from courtlake.operators.calendar import asof_join
from courtlake.operators.timeline import Timeline
from courtlake.schemas import GAME_ORDER, TEAM_GAMES
from courtlake.sources.scratch import materialize

# Shrink each team's season averages toward neutral with a prior of this many tied games.
SHRINKAGE_GAMES = 5

# Per-team features. A game's inputs are the neutral-venue flag and each home-minus-away difference.
TEAM_FEATURES = {
    "recent_margin": "nvl(last_ten_margin, 0)",
    "season_margin": f"nvl(margin_sum / (played + {SHRINKAGE_GAMES}), 0)",
    "season_record": f"nvl(surplus_wins / (played + {SHRINKAGE_GAMES}), 0)",
    "rest": "least(datediff(game_date, last_played), 4)",
}

_SEASON_POINTS = "known.total_points / (known.scored_games + 1)"
PLAYER_FEATURES = {
    "season_points": _SEASON_POINTS,
    "newness": "1 / (known.scored_games + 1)",
    "recent_points": f"nvl(known.baseline_points, {_SEASON_POINTS})",
    "recent_minutes": "nvl(nanvl(known.recent_minutes, NULL), 0)",
    "points_at_home": f"{_SEASON_POINTS} * nvl(is_home - 0.5D, 0)",
    "points_back_to_back": f"{_SEASON_POINTS} * int(days_rest <=> 1)",
    "rest": "least(days_rest, 3)",
}


def build_game_examples(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Build one example per game, labelled 1 for a home win, 0 for a home loss, otherwise null."""
    history = _cumulative_team_stats(games, team_games)
    team_stats = history.rows.selectExpr(
        "team_id",
        *GAME_ORDER,
        "game_date AS last_played",
        "last_ten_margin",
        "played",
        "margin_sum",
        "surplus_wins",
    )
    game_sides = games.selectExpr(
        *GAME_ORDER,
        "is_neutral",
        "if(home_points <> away_points, int(home_points > away_points), NULL) AS label",
        "stack(2, 1, home_team_id, -1, away_team_id) AS (sign, team_id)",
    )
    feature_diffs = [
        F.expr(f"sum(sign * {feature})") for feature in TEAM_FEATURES.values()
    ]
    return (
        asof_join(game_sides, team_stats, ["team_id"], history.hot, history.tasks)
        .groupBy(*GAME_ORDER, "is_neutral", "label")
        .agg(
            F.array(F.col("is_neutral").cast("double"), *feature_diffs).alias("inputs")
        )
    )


def build_player_examples(player_games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Build one example per player-game, with points as the label, plus ``baseline_points``."""
    rolling_means = {"baseline_points": "points", "recent_minutes": "minutes"}
    # Stats from before a player's first game of a date are forward-filled to later games that day.
    start_of_day_stats = """if(days_rest <=> 0, NULL, struct(
        game_date, baseline_points, recent_minutes,
        scored_games - int(points IS NOT NULL) AS scored_games,
        total_points - nvl(points, 0) AS total_points))"""
    player_stats = (
        marts.player_history(player_games)
        .look_back(
            lambda w: marts.prior_rolling_stats(w, rolling_means) | marts.rest(w)
        )
        .running_sum(
            scored_games=F.expr("int(points IS NOT NULL)"),
            total_points=F.zeroifnull("points"),
        )
        .running_max(known=F.expr(start_of_day_stats))
        .rows.drop("days_rest")
    )
    schedule = marts.build_schedule_context(team_games).select(
        *TEAM_GAMES.key, "is_home", "days_rest"
    )
    return player_stats.join(schedule, TEAM_GAMES.key, "left").selectExpr(
        "player_id",
        *GAME_ORDER,
        "points AS label",
        "known.baseline_points",
        f"array({', '.join(PLAYER_FEATURES.values())}) AS inputs",
    )


def _cumulative_team_stats(games: DataFrame, team_games: DataFrame) -> Timeline:
    """Compute each team's running stats up to and including each game."""
    # A team row dated before its game would leak that game's result, so use the later date.
    game_dates = games.selectExpr("game_id", "game_date AS played_on")
    results = team_games.join(game_dates, "game_id", "left").selectExpr(
        "team_id",
        "game_id",
        "greatest(game_date, played_on) AS game_date",
        "nanvl(plus_minus, NULL) AS margin",
        "win",
    )
    return (
        marts.team_history(materialize(results))
        .look_back(
            lambda w: {"last_ten_margin": marts.inclusive_rolling_mean(w, "margin")}
        )
        .running_sum(
            played=F.lit(1),
            margin_sum=F.zeroifnull("margin"),
            surplus_wins=F.expr("nvl(win - 0.5D, 0)"),
        )
    )
