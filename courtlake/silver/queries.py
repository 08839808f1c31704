"""Silver jobs over a table source. Merges run on a scratch copy, so the source is never modified."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.operators.evaluation import repartition_small_scan
from courtlake.operators.merge import merge_rows
from courtlake.quality.operations import count_rejects_by_fault
from courtlake.schemas import (
    GAMES,
    LEAGUE_DAY_KEY,
    PLAYER_GAMES,
    PLAYERS,
    REJECTS,
    SNAPSHOTS,
    STORED_TABLES,
    TEAM_GAMES,
    TEAMS,
    Table,
)
from courtlake.silver import entities, loading, parsing
from courtlake.silver.audit import LoadAttempt
from courtlake.silver.rules import PLAYER_LOG, TEAM_LOG
from courtlake.sources.scratch import stage_as_parquet, temporary_table
from courtlake.sources.store import TableStore
from courtlake.sources.tables import Source, read_table, read_tables


def parse_player_log(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all player snapshots into valid, typed rows, mapping cells by header name."""
    return parsing.parse_valid_log_rows(
        repartition_small_scan(read_table(spark, source, SNAPSHOTS)), PLAYER_LOG
    )


def parse_team_log(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all team snapshots into valid, typed rows with home and win flags."""
    return parsing.parse_valid_log_rows(
        repartition_small_scan(read_table(spark, source, SNAPSHOTS)), TEAM_LOG
    )


def quarantine_raw_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return every invalid raw row with its rejection reason, so that none is dropped silently."""
    snapshots = repartition_small_scan(read_table(spark, source, SNAPSHOTS))
    return parsing.select_invalid_rows(parsing.parse_snapshots(snapshots)).drop("fault")


def derive_games(spark: SparkSession, source: Source) -> DataFrame:
    """Derive games by pairing rows from the latest team snapshot of each loadable league day."""
    parsed = parsing.parse_latest(read_table(spark, source, SNAPSHOTS), [TEAM_LOG])
    return entities.pair_games(parsing.select_valid_rows(parsed, TEAM_LOG))


def load_silver(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load all league days into a copy of the stored tables and return the outcome of each."""
    silver = TableStore.scratch(spark, "silver").adopt(data_folder, STORED_TABLES)
    outcomes = loading.load_snapshots(silver, read_table(spark, data_folder, SNAPSHOTS))
    return outcomes.select(*LEAGUE_DAY_KEY, *loading.OUTCOME_COLUMNS)


def upsert_player_games(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the player-game table after upserting new and corrected rows by game and player."""
    return _merge_into_copy(spark, data_folder, PLAYER_GAMES)


def upsert_team_games(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the team-game table after upserting new and corrected rows by game and team."""
    return _merge_into_copy(spark, data_folder, TEAM_GAMES)


def upsert_games(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the game table after upserting the newly paired games."""
    return _merge_into_copy(spark, data_folder, GAMES)


def upsert_players(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the player dimension after upserting each player's last loaded name and team."""
    return _merge_into_copy(spark, data_folder, PLAYERS)


def upsert_teams(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the team dimension after upserting each team's last loaded abbreviation and name."""
    return _merge_into_copy(spark, data_folder, TEAMS)


def replace_quarantine(spark: SparkSession, data_folder: str) -> DataFrame:
    """Replace each loadable day's rejects and return all quarantined rows, tagged 'kept' or 'new'.

    ``origin_id`` is the reject ID of a kept row, or the snapshot path and row number of a new row.
    """
    silver = TableStore.scratch(spark, "silver").adopt(data_folder, [REJECTS])
    parsed = parsing.parse_latest(read_table(spark, data_folder, SNAPSHOTS))
    staged = stage_as_parquet(
        parsed.filter(f"reason IS NOT NULL OR {parsing.IS_FIRST_OF_SNAPSHOT}"),
        "rejects",
    )
    with silver.change() as txn:
        new_rejects = loading.replace_rejects(txn, staged, LoadAttempt())
    positions = new_rejects.selectExpr(
        "reject_id", "concat(file_path, '#', row_no) AS position"
    )
    return (
        silver.read(REJECTS)
        .join(positions, "reject_id", "left")
        .selectExpr(
            "nvl(position, string(reject_id)) AS origin_id",
            "if(position IS NULL, 'kept', 'new') AS origin",
            *LEAGUE_DAY_KEY,
            "endpoint",
            "reason",
        )
    )


def rejects_by_header(spark: SparkSession, source: Source) -> DataFrame:
    """Load the snapshots into empty tables and count rejects by the header that failed validation."""
    silver = TableStore.scratch(spark, "silver")
    loading.load_snapshots(silver, read_table(spark, source, SNAPSHOTS))
    return count_rejects_by_fault(silver.read(REJECTS))


def _merge_into_copy(spark: SparkSession, data_folder: str, table: Table) -> DataFrame:
    """Merge the snapshots into a full scratch copy of the table and read the result back."""
    snapshots, existing = read_tables(spark, data_folder, SNAPSHOTS, table)
    parsed = parsing.parse_latest(snapshots, [entities.SOURCE_LOG_BY_TABLE[table]])
    rows = entities.select_incoming_rows(parsed, table)
    silver = TableStore.scratch(spark, "silver")
    with temporary_table(spark, rows) as incoming, silver.change() as txn:
        txn.replace(
            table, merge_rows(existing, incoming, table.key, entities.LOAD_ORDER)
        )
    return silver.read(table)
