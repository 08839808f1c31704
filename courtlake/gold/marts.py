"""The three marts: player form, team schedule context and data completeness."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from courtlake.operators.timeline import Timeline
from courtlake.schemas import GAME_ORDER, LEAGUE_DAY_KEY, Table

FORM_GAMES = 10
FORM_STATS = ["points", "minutes", "reb", "ast"]
FORM_MEANS = {f"avg_{stat}_prior_10": stat for stat in FORM_STATS}

_GAME_COLUMN_TYPES = {"game_id": "string", "league_id": "bigint", "game_date": "date"}

PLAYER_FORM = Table(
    "mart_player_form",
    {
        "player_id": "bigint",
        **_GAME_COLUMN_TYPES,
        "points": "int",
        "minutes": "double",
        "games_prior_10": "bigint",
        **dict.fromkeys(FORM_MEANS, "double"),
    },
    key=["game_id", "player_id"],
    day="game_date",
    history_of="player_id",
)

SCHEDULE_CONTEXT = Table(
    "mart_team_schedule_context",
    {
        "team_id": "bigint",
        **_GAME_COLUMN_TYPES,
        **dict.fromkeys(
            ["is_home", "win", "points", "days_rest", "is_back_to_back"], "int"
        ),
    },
    key=["game_id", "team_id"],
    day="game_date",
    history_of="team_id",
)

COMPLETENESS = Table(
    "mart_data_completeness",
    {
        "league_id": "bigint",
        "game_date": "date",
        **dict.fromkeys(
            ["games", "team_game_rows", "expected_team_game_rows"], "bigint"
        ),
        "status": "string",
    },
    key=LEAGUE_DAY_KEY,
    day="game_date",
)


def prior_rolling_stats(
    order: WindowSpec, means: Mapping[str, str]
) -> dict[str, Column]:
    """Return the row count and means over the previous ten rows, excluding the current row."""
    prior_window = order.rowsBetween(-FORM_GAMES, -1)
    averages = {name: F.avg(stat).over(prior_window) for name, stat in means.items()}
    return {"games_prior_10": F.count("*").over(prior_window), **averages}


def inclusive_rolling_mean(order: WindowSpec, stat: str) -> Column:
    """Return the ten-row rolling mean including the current row: the form entering the next game."""
    return F.avg(stat).over(order.rowsBetween(1 - FORM_GAMES, 0))


def rest(order: WindowSpec) -> dict[str, Column]:
    """Return calendar days since the previous game: 1 on consecutive days, null for a first game."""
    return {"days_rest": F.datediff("game_date", F.lag("game_date").over(order))}


def player_history(player_games: DataFrame) -> Timeline:
    """Build a per-player timeline ordered by date and game, across teams and leagues."""
    return Timeline.of(player_games, ["player_id"], GAME_ORDER, FORM_GAMES)


def team_history(team_games: DataFrame) -> Timeline:
    """Build a per-team timeline ordered by date and game, across leagues."""
    return Timeline.of(team_games, ["team_id"], GAME_ORDER, FORM_GAMES)


def with_form(history: Timeline, means: Mapping[str, str] = FORM_MEANS) -> DataFrame:
    """Add the pre-game ``prior_rolling_stats`` columns to each row of a timeline."""
    return history.look_back(lambda order: prior_rolling_stats(order, means)).rows


def player_form(player_games: DataFrame) -> DataFrame:
    """Build the form mart: mean points, minutes, rebounds and assists over the prior ten games."""
    return with_form(player_history(player_games)).select(PLAYER_FORM.columns)


def build_schedule_context(team_games: DataFrame) -> DataFrame:
    """Compute days of rest and a back-to-back flag for each team game."""
    with_days_rest = team_history(team_games).look_back(rest).rows
    flagged = with_days_rest.withColumn(
        "is_back_to_back", F.expr("if(days_rest = 1, 1, 0)")
    )
    return flagged.select(SCHEDULE_CONTEXT.columns)


def build_completeness(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Report, per league and date, whether the total team row count is twice the game count."""
    team_row_counts = team_games.groupBy("game_id").agg(F.count("*").alias("sides"))
    return (
        games.join(team_row_counts, "game_id", "left")
        .groupBy(LEAGUE_DAY_KEY)
        .agg(
            F.count("*").alias("games"), F.expr("nvl(sum(sides), 0) AS team_game_rows")
        )
        .selectExpr(
            "*",
            "2 * games AS expected_team_game_rows",
            "if(team_game_rows = 2 * games, 'complete', 'incomplete') AS status",
        )
    )
