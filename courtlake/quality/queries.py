"""Entry points for running data quality checks against a table source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlake.functions.dates import matches_optional_date
from courtlake.operators.evaluation import repartition_small_scan
from courtlake.quality import drift, integrity, leakage, operations, reconciliation
from courtlake.schemas import (
    GAMES,
    MANIFEST,
    PLAYER_GAMES,
    PLAYERS,
    REJECTS,
    RUNS,
    SNAPSHOTS,
    TEAM_GAMES,
)
from courtlake.sources.store import TableStore
from courtlake.sources.tables import Source, open_source, read_table, read_tables


def reconcile_dates(
    spark: SparkSession, source: Source, day: date | str | None = None
) -> DataFrame:
    """Reconcile row counts for all league days, or a single date, and write the JSON reports."""
    report_store = TableStore.scratch(spark, "reports")
    return reconciliation.reconcile_and_report(
        report_store, open_source(spark, source), day
    )


def failed_reconciliation_checks(
    spark: SparkSession, source: Source, day: date | str | None = None
) -> DataFrame:
    """Return the failed checks for each league day, with expected and actual counts."""
    date_filter = matches_optional_date("game_date", day)
    results = reconciliation.reconcile_all(open_source(spark, source), date_filter)
    return reconciliation.explode_failed_checks(results)


def reconciliation_triage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify row count mismatches as never loaded, stale load, lost rows or surplus rows."""
    return reconciliation.diagnose_count_mismatches(
        read_table(spark, source, MANIFEST), open_source(spark, source)
    )


def form_leakage_audit(
    spark: SparkSession, source: Source, cutoff: date | str = "2026-01-16"
) -> DataFrame:
    """Check per league that removing future data leaves the form mart unchanged."""
    return leakage.audit_form_leakage(read_table(spark, source, PLAYER_GAMES), cutoff)


def header_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing, duplicate and unexpected headers, flagging any that reject a whole snapshot."""
    return drift.detect_header_drift(
        repartition_small_scan(read_table(spark, source, SNAPSHOTS))
    )


def snapshot_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return source updates, inserts and deletes between versions of a day's player log."""
    return drift.diff_snapshot_versions(
        repartition_small_scan(read_table(spark, source, SNAPSHOTS))
    )


def withdrawn_player_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored player rows that were deleted at the source; merges never delete them."""
    return drift.find_source_deletions(
        *read_tables(spark, source, PLAYER_GAMES, SNAPSHOTS)
    )


def misdated_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Count incoming rows whose date differs from their snapshot's date, per date pair."""
    return drift.count_date_mismatches(read_table(spark, source, SNAPSHOTS))


def reject_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect days whose reject rate spikes above the league's recent baseline."""
    return drift.compute_reject_rates(*read_tables(spark, source, MANIFEST, REJECTS))


def grain_violations(spark: SparkSession, source: Source) -> DataFrame:
    """Find games without exactly two team rows, and duplicate keys in the incoming rows."""
    return integrity.find_grain_violations(
        *read_tables(spark, source, TEAM_GAMES, SNAPSHOTS)
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find game, player and team foreign keys with no match in their parent table."""
    return integrity.find_orphan_keys(open_source(spark, source))


def box_score_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find team rows whose totals differ from the sum of their player rows."""
    return integrity.find_box_score_mismatches(
        *read_tables(spark, source, TEAM_GAMES, PLAYER_GAMES)
    )


def result_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find team rows whose result is missing or inconsistent with the game's score."""
    return integrity.find_result_mismatches(
        *read_tables(spark, source, GAMES, TEAM_GAMES)
    )


def stat_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report which statistics each league tracks, to show which averages are reliable."""
    return integrity.compute_stat_coverage(read_table(spark, source, PLAYER_GAMES))


def stale_player_teams(spark: SparkSession, source: Source) -> DataFrame:
    """Find players whose recorded team is not their most recent one."""
    return integrity.find_stale_player_teams(
        *read_tables(spark, source, PLAYERS, PLAYER_GAMES)
    )


def rejects_by_reason(
    spark: SparkSession, source: Source, day: date | str | None = None
) -> DataFrame:
    """Count quarantined rows by league day and reason."""
    return operations.count_rejects_by_reason(read_table(spark, source, REJECTS), day)


def run_audit_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize load attempts, failures, replays, row counts and run times per league and month."""
    return operations.summarize_monthly_loads(read_table(spark, source, RUNS))
