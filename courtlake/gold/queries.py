"""Gold jobs that run against a table source. Any output is written to a new scratch folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtlake.gold import building, marts, refreshing
from courtlake.operators.counting import count_table_rows
from courtlake.operators.ranking import latest_per_key
from courtlake.schemas import GAMES, PLAYER_GAMES, SNAPSHOTS, STORED_TABLES, TEAM_GAMES
from courtlake.session import run_concurrently
from courtlake.silver.entities import LOAD_ORDER, select_incoming_rows
from courtlake.silver.loading import load_snapshots
from courtlake.silver.parsing import parse_latest
from courtlake.silver.rules import PLAYER_LOG
from courtlake.sources.store import TableStore
from courtlake.sources.tables import Source, open_source, read_table, read_tables


def mart_player_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's rolling form entering each game, using only the previous ten games."""
    return marts.player_form(read_table(spark, source, PLAYER_GAMES))


def mart_team_schedule_context(spark: SparkSession, source: Source) -> DataFrame:
    """Return days of rest and a back-to-back flag for every team game."""
    return marts.build_schedule_context(read_table(spark, source, TEAM_GAMES))


def mart_data_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report, per league and date, whether the team rows total the expected two per game."""
    return marts.build_completeness(*read_tables(spark, source, GAMES, TEAM_GAMES))


def build_gold(spark: SparkSession, source: Source) -> DataFrame:
    """Write the eight gold tables, register them as views and return their row counts."""
    gold = TableStore.scratch(spark, "gold")
    building.rebuild(gold, open_source(spark, source))
    return count_table_rows(building.register_views(gold))


def refresh_gold(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build gold, load the snapshots, refresh gold and return change counts per table and date."""
    gold = TableStore.scratch(spark, "gold")
    silver = TableStore.scratch(spark, "silver").adopt(data_folder, STORED_TABLES)
    build = partial(building.rebuild, gold, silver.current())
    load = partial(load_snapshots, silver, read_table(spark, data_folder, SNAPSHOTS))
    run_concurrently(spark, [build, load])
    before = gold.current()
    refreshing.refresh(gold, silver.current())
    return refreshing.count_changes(before, gold.current())


def refresh_player_form(spark: SparkSession, source: Source) -> DataFrame:
    """Write the form mart, refresh it from the snapshots and return the recomputed rows."""
    existing, snapshots = read_tables(spark, source, PLAYER_GAMES, SNAPSHOTS)
    gold = TableStore.scratch(spark, "gold")

    def write_mart() -> None:
        with gold.change() as txn:
            txn.replace(marts.PLAYER_FORM, marts.player_form(existing))

    def compute_affected_rows() -> DataFrame:
        incoming = select_incoming_rows(
            parse_latest(snapshots, [PLAYER_LOG]), PLAYER_GAMES
        )
        return refreshing.compute_affected_form(
            existing, latest_per_key(incoming, PLAYER_GAMES.key, LOAD_ORDER)
        )

    _, affected = run_concurrently(spark, [write_mart, compute_affected_rows])
    refreshing.refresh_form(gold, affected)
    return affected
