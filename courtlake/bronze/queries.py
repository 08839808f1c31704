"""Bronze jobs over a table source. Jobs that write output use a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlake.bronze import manifest, responses, retrieval, seasons, snapshots
from courtlake.bronze.landing import land_responses
from courtlake.operators.evaluation import repartition_small_scan
from courtlake.schemas import FLAT_MANIFEST, MANIFEST, RESPONSES, RUNS, SNAPSHOTS
from courtlake.silver.audit import get_last_success_times
from courtlake.sources.scratch import new_scratch_path
from courtlake.sources.store import TableStore
from courtlake.sources.tables import (
    Source,
    read_folder,
    read_table,
    read_tables,
    write_folder,
)


def ingest_daily_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest daily responses as snapshots and manifest entries; return each response's status."""
    daily_df = read_table(spark, source, RESPONSES).filter("game_date IS NOT NULL")
    with TableStore.scratch(spark, "bronze").change() as txn:
        status_df = land_responses(txn, daily_df)
    return status_df.drop("fetched_at")


def ingest_season_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Split full-season responses into daily snapshots; return one row per ingested snapshot."""
    with TableStore.scratch(spark, "bronze").change() as txn:
        result = seasons.land_seasons(txn, read_table(spark, source, RESPONSES))
    return result.snapshots


def retrieve_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest all responses without splitting, then read each back from its manifest location."""
    bronze = TableStore.scratch(spark, "bronze")
    with bronze.change() as txn:
        land_responses(txn, read_table(spark, source, RESPONSES))
    return retrieval.retrieve_payloads(
        bronze.current(), bronze.read(MANIFEST)
    ).selectExpr(
        "landing.response_id",
        "league_id",
        "season",
        "endpoint",
        "game_date",
        "file_path AS location",
        "payload",
        "sha256",
        "intact",
    )


def validate_season_responses(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the season split, reporting each league season's status and mismatched dates."""
    return seasons.validate_seasons(read_table(spark, source, RESPONSES))


def season_date_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date mismatches between player and team season responses that block ingestion."""
    return seasons.find_date_mismatches(read_table(spark, source, RESPONSES))


def select_source_rows(
    spark: SparkSession,
    source: Source,
    season: str = "2025-26",
    level: str = "P",
    dates: tuple[date | str, date | str] | None = ("2026-01-01", "2026-01-31"),
) -> DataFrame:
    """Return raw game-log rows for a season, level and date range (all dates if None)."""
    return responses.select_rows(
        read_table(spark, source, RESPONSES), season, level, dates
    )


def unpack_snapshot_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export snapshots to a bronze directory and read them back as raw rows with lineage.

    Writes the export to ``<output_dir>/snapshots`` and a list of unreadable snapshots to
    ``<output_dir>/unreadable``.
    """
    output_dir = output_dir or new_scratch_path(spark, "export")
    write_folder(
        SNAPSHOTS, read_table(spark, source, SNAPSHOTS), f"{output_dir}/snapshots"
    )
    exported_df = read_folder(spark, SNAPSHOTS, f"{output_dir}/snapshots")
    snapshots.find_unreadable(exported_df).write.json(f"{output_dir}/unreadable")
    return snapshots.extract_raw_rows(exported_df)


def unreadable_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshots that need refetching because they are truncated or contain no game log."""
    return snapshots.find_unreadable(
        repartition_small_scan(read_table(spark, source, SNAPSHOTS))
    )


def latest_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the snapshot that a load would use for each league day and endpoint."""
    return snapshots.describe_latest(
        repartition_small_scan(read_table(spark, source, SNAPSHOTS))
    )


def latest_manifest_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Export the manifest as JSON Lines and read back each day's latest checksum and counts."""
    export_dir = new_scratch_path(spark, "manifest")
    write_folder(FLAT_MANIFEST, read_table(spark, source, MANIFEST), export_dir)
    return manifest.summarize_latest_entries(
        read_folder(spark, FLAT_MANIFEST, export_dir)
    )


def verify_snapshot_checksums(spark: SparkSession, source: Source) -> DataFrame:
    """Verify each snapshot's size, checksum and record count against the manifest."""
    snapshots_df, manifest_df = read_tables(spark, source, SNAPSHOTS, MANIFEST)
    return manifest.verify_checksums(repartition_small_scan(snapshots_df), manifest_df)


def backfill_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each league and calendar date needs fetching, loading or reloading."""
    manifest_df, runs_df = read_tables(spark, source, MANIFEST, RUNS)
    return manifest.plan_backfill(manifest_df, get_last_success_times(runs_df))
