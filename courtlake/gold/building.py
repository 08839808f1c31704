"""Gold table definitions and full rebuilds."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from courtlake.gold import marts
from courtlake.gold.marts import COMPLETENESS, PLAYER_FORM, SCHEDULE_CONTEXT
from courtlake.schemas import GAMES, PLAYER_GAMES, PLAYERS, TEAM_GAMES, TEAMS, Table
from courtlake.session import run_concurrently
from courtlake.sources.store import Transaction, StoreSnapshot, TableStore, Version
from courtlake.sources.tables import TableReader

FACT_PLAYER_GAME = replace(PLAYER_GAMES, name="fact_player_game")
FACT_TEAM_GAME = replace(TEAM_GAMES, name="fact_team_game")
DIM_GAME = replace(GAMES, name="dim_game")

# Maps each gold table to the function that derives it from the silver tables.
GOLD_TABLES = {
    FACT_PLAYER_GAME: lambda read: read(PLAYER_GAMES),
    FACT_TEAM_GAME: lambda read: read(TEAM_GAMES),
    DIM_GAME: lambda read: read(GAMES),
    PLAYERS: lambda read: read(PLAYERS),
    TEAMS: lambda read: read(TEAMS),
    PLAYER_FORM: lambda read: marts.player_form(read(PLAYER_GAMES)),
    SCHEDULE_CONTEXT: lambda read: marts.build_schedule_context(read(TEAM_GAMES)),
    COMPLETENESS: lambda read: marts.build_completeness(read(GAMES), read(TEAM_GAMES)),
}

# Gold's metadata records which versions (folders) of these silver tables it was built from.
SOURCES = (PLAYER_GAMES, TEAM_GAMES, GAMES, PLAYERS, TEAMS)
SOURCE_METADATA_KEY = "built_from"


def get_source_versions(silver: StoreSnapshot) -> dict[str, Version]:
    return {table.name: silver.version(table) for table in SOURCES}


def is_current(gold: StoreSnapshot, silver: StoreSnapshot) -> bool:
    """Return whether gold was built from exactly the table versions in this silver snapshot."""
    return SOURCE_METADATA_KEY in gold.notes and gold.notes[
        SOURCE_METADATA_KEY
    ] == get_source_versions(silver)


def rebuild(gold: TableStore, silver: TableReader) -> None:
    """Rebuild all eight gold tables and atomically replace the previous versions."""
    with gold.change() as txn:
        txn.notes.clear()
        if isinstance(silver, StoreSnapshot):
            txn.notes[SOURCE_METADATA_KEY] = get_source_versions(silver)
        run_concurrently(
            gold.spark, [partial(build, txn, table, silver) for table in GOLD_TABLES]
        )


def build(draft: Transaction, table: Table, silver: TableReader) -> None:
    """Rebuild one gold table within the given transaction."""
    draft.replace(table, GOLD_TABLES[table](silver.read))


def read_or_compute(reader: TableReader, table: Table) -> DataFrame:
    """Read a materialized gold table, or compute it from silver if it is missing or stale."""
    return (
        reader.read(table) if reader.holds(table) else GOLD_TABLES[table](reader.read)
    )


def register_views(gold: TableStore) -> dict[str, DataFrame]:
    """Register the current gold tables as temporary views and return them by name."""
    snapshot = gold.current()
    tables = {table.name: snapshot.read(table) for table in GOLD_TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
