"""Schemas of the warehouse's input tables and the seven stored silver tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

# Endpoint names of the statistics service's two game logs.
PLAYER_ENDPOINT = "leaguegamelog_player"
TEAM_ENDPOINT = "leaguegamelog_team"
ENDPOINTS = (PLAYER_ENDPOINT, TEAM_ENDPOINT)

# Box-score counting statistics, in column order.
COUNTING_STATS = (
    "points fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk tov pf".split()
)

LEAGUE_DAY_KEY = ["league_id", "game_date"]
GAME_ORDER = ["game_date", "game_id"]
SIDES = ("home", "away")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and storage layout.

    ``key`` is the natural key, ``day`` the date column that determines what a merge rewrites, and
    ``folders`` the partition columns. ``hashed`` is the lookup column the table is bucketed by;
    such a table has a ``bucket`` column (see ``operators/buckets.py``). ``history_of`` marks a
    table computed over player or team history, which is stored in that order instead of by date.
    """

    name: str
    types: Mapping[str, str]
    key: Sequence[str] = ()
    day: str | None = None
    format: str = "parquet"
    folders: Sequence[str] = ()
    hashed: str | None = None
    history_of: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )


_COUNTING_STAT_TYPES = dict.fromkeys(COUNTING_STATS, "int")
_REQUEST_TYPES = {
    "league_id": "bigint",
    "season": "string",
    "endpoint": "string",
    "game_date": "date",
}

# Orders a day's snapshot versions by landing batch, then by precedence within the batch. Imported
# snapshots and manifest entries lack the column, so they read as null and sort as the oldest.
_LANDING_TYPES = {
    "landing": "struct<landed_at:timestamp_ntz,precedence:string,response_id:bigint>"
}

RESPONSES = Table(
    "source_response",
    {
        "response_id": "bigint",
        **_REQUEST_TYPES,
        "fetched_at": "timestamp_ntz",
        "payload": "string",
    },
    key=["response_id"],
)

SNAPSHOTS = Table(
    "bronze_snapshot",
    {
        "file_path": "string",
        **_REQUEST_TYPES,
        "written_at": "timestamp_ntz",
        **_LANDING_TYPES,
        "payload": "string",
    },
    key=["file_path"],
    day="game_date",
    format="json",
    folders=["season", "endpoint", "game_date"],
)

MANIFEST = Table(
    "bronze_manifest",
    {
        "line_no": "bigint",
        "ingested_at": "timestamp_ntz",
        **_REQUEST_TYPES,
        "file_path": "string",
        "sha256": "string",
        "byte_count": "bigint",
        "record_count": "bigint",
        **_LANDING_TYPES,
    },
    day="game_date",
    format="json",
    folders=["game_date"],
)

# The manifest's interchange format: unpartitioned JSON Lines.
FLAT_MANIFEST = replace(MANIFEST, folders=())

PLAYER_GAMES = Table(
    "stg_player_game",
    {
        "game_id": "string",
        "player_id": "bigint",
        "team_id": "bigint",
        "league_id": "bigint",
        "game_date": "date",
        "minutes": "double",
        **_COUNTING_STAT_TYPES,
        "plus_minus": "double",
    },
    key=["game_id", "player_id"],
    day="game_date",
)

TEAM_GAMES = Table(
    "stg_team_game",
    {
        "game_id": "string",
        "team_id": "bigint",
        "league_id": "bigint",
        "game_date": "date",
        "is_home": "int",
        "win": "int",
        **_COUNTING_STAT_TYPES,
        "plus_minus": "double",
    },
    key=["game_id", "team_id"],
    day="game_date",
)

GAMES = Table(
    "stg_game",
    {
        "game_id": "string",
        "league_id": "bigint",
        "season": "string",
        "game_date": "date",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "home_points": "int",
        "away_points": "int",
        "is_neutral": "int",
    },
    key=["game_id"],
    day="game_date",
)

PLAYERS = Table(
    "dim_player",
    {"player_id": "bigint", "player_name": "string", "team_id": "bigint"},
    key=["player_id"],
)

TEAMS = Table(
    "dim_team",
    {"team_id": "bigint", "team_abbreviation": "string", "team_name": "string"},
    key=["team_id"],
)

REJECTS = Table(
    "rejected_record",
    {
        "reject_id": "bigint",
        "run_id": "string",
        "league_id": "bigint",
        "endpoint": "string",
        "game_date": "date",
        "reason": "string",
        "raw_row": "string",
        "rejected_at": "timestamp_ntz",
        # The field that failed validation. Imported rejects lack this column.
        "fault": "struct<header:string,kind:string>",
    },
    key=["reject_id"],
    day="game_date",
)

RUNS = Table(
    "load_run",
    {
        "run_id": "string",
        "league_id": "bigint",
        "logical_date": "date",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "status": "string",
        "rows_loaded": "int",
        "rows_rejected": "int",
        "detail": "string",
    },
    key=["run_id"],
)

BRONZE_TABLES = (SNAPSHOTS, MANIFEST)
STORED_TABLES = (PLAYER_GAMES, TEAM_GAMES, GAMES, PLAYERS, TEAMS, REJECTS, RUNS)
INPUT_TABLES = (RESPONSES, *BRONZE_TABLES, *STORED_TABLES)
