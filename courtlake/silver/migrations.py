"""Schema migrations for the silver tables.

Version 1 has no neutral-site flag, and its loader dropped such games. Version 2 adds the flag
and backfills those games. Each migration commits its data and schema version atomically.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.schemas import GAMES, TEAM_GAMES
from courtlake.sources.store import StoreSnapshot, TableStore
from courtlake.sources.tables import cluster_for_write

SCHEMA_VERSION_KEY = "schema_version"
LATEST_VERSION = 2

GAMES_V1 = replace(
    GAMES,
    types={c: data_type for c, data_type in GAMES.types.items() if c != "is_neutral"},
)


def get_schema_version(store_snapshot: StoreSnapshot) -> int:
    """Return the recorded schema version, or infer it from the games table's schema if there is none."""
    has_v1_schema = store_snapshot.layouts.get(GAMES.name) == GAMES_V1.ddl
    return store_snapshot.notes.get(
        SCHEMA_VERSION_KEY, 1 if has_v1_schema else LATEST_VERSION
    )


def add_neutral_flag(silver: TableStore, season: str) -> None:
    """Upgrade to version 2. Team rows have no season column, so backfilled games use ``season``."""
    if get_schema_version(silver.current()) >= 2:
        return
    with silver.change() as txn:
        v1_games = txn.read(GAMES_V1)
        backfilled = find_missing_neutral_games(txn.read(TEAM_GAMES), v1_games, season)
        games = v1_games.withColumn("is_neutral", F.lit(0)).unionByName(backfilled)
        txn.replace(GAMES, cluster_for_write(GAMES, games))
        txn.notes[SCHEMA_VERSION_KEY] = 2


def drop_neutral_flag(silver: TableStore) -> None:
    """Downgrade to version 1, dropping the ``is_neutral`` column but keeping all games."""
    if get_schema_version(silver.current()) < 2:
        return
    with silver.change() as txn:
        txn.replace(GAMES_V1, txn.read(GAMES))
        txn.notes[SCHEMA_VERSION_KEY] = 1


def find_missing_neutral_games(
    team_games: DataFrame, games: DataFrame, season: str
) -> DataFrame:
    """Return neutral-site games (exactly two team rows, on the same side) missing from ``games``."""
    team_struct = F.struct("team_id", "league_id", "game_date", "points")
    return (
        team_games.groupBy("game_id")
        .agg(
            F.max(team_struct).alias("home"),
            F.min(team_struct).alias("away"),
            F.expr("count(*) = 2 AND min(is_home) = max(is_home) AS is_neutral"),
        )
        .filter("is_neutral")
        .join(games, "game_id", "left_anti")
        .withColumn("season", F.lit(season))
        .selectExpr(
            "game_id",
            "home.league_id AS league_id",
            "season",
            "home.game_date AS game_date",
            "home.team_id AS home_team_id",
            "away.team_id AS away_team_id",
            "home.points AS home_points",
            "away.points AS away_points",
            "1 AS is_neutral",
        )
    )
