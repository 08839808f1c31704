"""Transform parsed log rows into rows for the five entity tables.

Duplicate keys resolve as last write wins, ordered by snapshot date, then league ID, then row
position within the snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.schemas import GAMES, PLAYER_GAMES, PLAYERS, TEAM_GAMES, TEAMS, Table
from courtlake.silver.parsing import select_valid_rows
from courtlake.silver.rules import PLAYER_LOG, TEAM_LOG

LOAD_ORDER = ["snapshot_date", "league_id", "row_no"]

# The source game log for each entity table.
SOURCE_LOG_BY_TABLE = {
    PLAYER_GAMES: PLAYER_LOG,
    PLAYERS: PLAYER_LOG,
    TEAM_GAMES: TEAM_LOG,
    TEAMS: TEAM_LOG,
    GAMES: TEAM_LOG,
}


def pair_games(team_rows: DataFrame) -> DataFrame:
    """Combine the team rows of each game within one snapshot into a game row.

    The first home row is paired with the first away row. A group of exactly two rows on the same
    side is a neutral-site game, where the higher team ID is treated as home so that row order does
    not matter. All other groups are dropped.
    """
    team_struct = "struct(team_id, row_no, game_date, points)"
    groups = team_rows.groupBy("league_id", "snapshot_date", "game_id", "season").agg(
        F.expr(
            f"min_by({team_struct}, row_no) FILTER (WHERE is_home = 1) AS first_home"
        ),
        F.expr(
            f"min_by({team_struct}, row_no) FILTER (WHERE is_home = 0) AS first_away"
        ),
        F.expr(f"max({team_struct}) AS greater"),
        F.expr(f"min({team_struct}) AS lesser"),
        F.expr("min(is_home) = max(is_home) AS one_sided"),
        F.count("*").alias("sides"),
    )
    return (
        groups.filter("NOT one_sided OR sides = 2")
        .selectExpr(
            "*",
            "if(one_sided, greater, first_home) AS home",
            "if(one_sided, lesser, first_away) AS away",
        )
        .selectExpr(
            "league_id",
            "snapshot_date",
            "game_id",
            "season",
            "home.game_date AS game_date",
            "home.team_id AS home_team_id",
            "away.team_id AS away_team_id",
            "home.points AS home_points",
            "away.points AS away_points",
            "int(one_sided) AS is_neutral",
        )
    )


def select_incoming_rows(parsed: DataFrame, table: Table) -> DataFrame:
    """Select the rows to upsert into an entity table, including the ``LOAD_ORDER`` columns."""
    rows = select_valid_rows(parsed, SOURCE_LOG_BY_TABLE[table])
    if table is GAMES:
        # A game occurs only once per snapshot, so row_no is not needed as a tiebreaker.
        rows = pair_games(rows).withColumn("row_no", F.lit(0))
    return rows.selectExpr(*dict.fromkeys([*table.columns, *LOAD_ORDER]))
