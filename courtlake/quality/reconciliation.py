"""Bronze-to-silver row count reconciliation: every raw row must be loaded or quarantined."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.manifest import get_latest_entries, get_latest_record_counts
from courtlake.bronze.snapshots import SNAPSHOT_KEY
from courtlake.functions.dates import matches_optional_date, timestamp, utc_now
from courtlake.operators.counting import count_by, union_all, with_counts
from courtlake.operators.merge import upsert_latest
from courtlake.schemas import (
    GAMES,
    LEAGUE_DAY_KEY,
    MANIFEST,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    REJECTS,
    RUNS,
    TEAM_ENDPOINT,
    TEAM_GAMES,
    Table,
)
from courtlake.silver.audit import get_last_success_times
from courtlake.sources.scratch import stage_as_parquet
from courtlake.sources.store import StoreSnapshot, TableStore
from courtlake.sources.tables import TableReader

COUNTED_TABLES = {
    "games": GAMES,
    "team_games": TEAM_GAMES,
    "player_games": PLAYER_GAMES,
    "rejected": REJECTS,
}

# (expected, actual) SQL expressions per check. Quarantined rows count only toward the player
# total: a rejected team row leaves a game with one team, so the day fails reconciliation.
CHECKS = {
    "player_rows_accounted_for": ("bronze_player_rows", "player_games + rejected"),
    "team_rows_accounted_for": ("bronze_team_rows", "team_games"),
    "two_team_rows_per_game": ("2 * games", "team_games"),
}

REPORTS = Table(
    "reconciliation_report",
    {
        "league_id": "bigint",
        "game_date": "date",
        "generated_at": "timestamp_ntz",
        "bronze": "struct<player_rows:bigint,team_rows:bigint>",
        "silver": "struct<games:bigint,team_games:bigint,player_games:bigint,rejected:bigint>",
        "checks": "array<struct<name:string,expected:bigint,actual:bigint,passed:boolean>>",
        "status": "string",
    },
    key=LEAGUE_DAY_KEY,
    day="game_date",
    format="json",
    folders=["game_date"],
)


def count_stored_rows(silver: TableReader) -> DataFrame:
    """Count game, team, player and quarantine rows by each row's league and game date."""
    tables = {name: silver.read(table) for name, table in COUNTED_TABLES.items()}
    return count_by(LEAGUE_DAY_KEY, **tables).filter("game_date IS NOT NULL")


def apply_checks(counts: DataFrame) -> DataFrame:
    """Add each check's result and a 'pass' or 'fail' status. Days with no manifest entry fail."""
    check_exprs = [
        f"{expected} <=> {actual} AS {name}"
        for name, (expected, actual) in CHECKS.items()
    ]
    return (
        counts.fillna(0, list(COUNTED_TABLES))
        .selectExpr("*", *check_exprs)
        .selectExpr("*", f"if({' AND '.join(CHECKS)}, 'pass', 'fail') AS status")
    )


def reconcile_all(tables: TableReader, predicate: Column) -> DataFrame:
    """Reconcile every league day in the manifest or stored tables that matches ``predicate``."""
    bronze_counts = get_latest_record_counts(tables.read(MANIFEST)).filter(predicate)
    return apply_checks(
        bronze_counts.join(
            count_stored_rows(tables).filter(predicate), LEAGUE_DAY_KEY, "full"
        )
    )


def reconcile_and_report(
    store: TableStore, tables: TableReader, day: date | str | None = None
) -> DataFrame:
    """Write reports for all league days, or a single date, and return the results as flat rows."""
    return write_reports(
        store, reconcile_all(tables, matches_optional_date("game_date", day))
    )


def explode_failed_checks(results: DataFrame) -> DataFrame:
    """Return one row per league day and failed check, with expected and actual counts."""
    return (
        results.select(*LEAGUE_DAY_KEY, F.inline(_checks_array()))
        .filter("NOT passed")
        .selectExpr(*LEAGUE_DAY_KEY, "name AS check_name", "expected", "actual")
    )


def reconcile_days(
    bronze: StoreSnapshot,
    silver: StoreSnapshot,
    league_days: DataFrame,
    dates: Collection[date],
) -> DataFrame:
    """Reconcile exactly the given league days, reading only ``dates``, which must cover them."""
    silver_tables = {
        name: silver.read_days(table, dates) for name, table in COUNTED_TABLES.items()
    }
    return apply_checks(
        league_days.select(LEAGUE_DAY_KEY)
        .join(
            get_latest_record_counts(bronze.read_days(MANIFEST, dates)),
            LEAGUE_DAY_KEY,
            "left",
        )
        .join(count_by(LEAGUE_DAY_KEY, **silver_tables), LEAGUE_DAY_KEY, "left")
    )


def failed_check_names() -> Column:
    """Return an array column of each row's failed check names, sorted alphabetically."""
    return F.array_compact(
        F.array(*(F.when(~F.col(name), name) for name in sorted(CHECKS)))
    )


def write_reports(store: TableStore, results: DataFrame) -> DataFrame:
    """Upsert one JSON report per league day and return the reconciliation results."""
    results = stage_as_parquet(results, "verdicts")
    reports = results.withColumns(
        {
            "generated_at": timestamp(utc_now()),
            "bronze": F.expr(
                "(bronze_player_rows AS player_rows, bronze_team_rows AS team_rows)"
            ),
            "silver": F.struct(*COUNTED_TABLES),
            "checks": _checks_array(),
        }
    )
    with store.change() as txn:
        upsert_latest(txn, REPORTS, reports)
    return results


def read_reconciliation_results(store: TableReader) -> DataFrame:
    """Read the stored reports and flatten them into result rows."""
    return store.read(REPORTS).selectExpr(
        *LEAGUE_DAY_KEY,
        "bronze.player_rows AS bronze_player_rows",
        "bronze.team_rows AS bronze_team_rows",
        "silver.*",
        *[f"checks[{index}].passed AS {name}" for index, name in enumerate(CHECKS)],
        "status",
    )


def diagnose_count_mismatches(manifest: DataFrame, silver: TableReader) -> DataFrame:
    """Report the likely cause when an endpoint's stored plus rejected count differs from bronze."""
    stored = union_all(
        silver.read(table).selectExpr(*LEAGUE_DAY_KEY, f"'{endpoint}' AS endpoint")
        for table, endpoint in (
            (PLAYER_GAMES, PLAYER_ENDPOINT),
            (TEAM_GAMES, TEAM_ENDPOINT),
        )
    )
    entries = get_latest_entries(manifest).selectExpr(
        *SNAPSHOT_KEY, "ingested_at", "record_count AS bronze_rows"
    )
    cause_expr = """CASE WHEN last_success_at IS NULL THEN 'never_loaded'
                    WHEN last_success_at < ingested_at THEN 'stale_load'
                    WHEN gap > 0 THEN 'rows_lost'
                    ELSE 'surplus_rows' END AS cause"""
    return (
        with_counts(
            entries,
            SNAPSHOT_KEY,
            stored_rows=stored,
            rejected_rows=silver.read(REJECTS),
        )
        .withColumn("gap", F.expr("bronze_rows - stored_rows - rejected_rows"))
        .filter("gap <> 0")
        .join(get_last_success_times(silver.read(RUNS)), LEAGUE_DAY_KEY, "left")
        .selectExpr(
            *SNAPSHOT_KEY,
            "bronze_rows",
            "stored_rows",
            "rejected_rows",
            "gap",
            cause_expr,
        )
    )


def _checks_array() -> Column:
    checks = [
        F.expr(
            f"('{name}' AS name, {expected} AS expected, {actual} AS actual, {name} AS passed)"
        )
        for name, (expected, actual) in CHECKS.items()
    ]
    return F.array(*checks)
