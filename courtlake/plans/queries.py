"""End-to-end pipeline entry points for a data folder. Each runs in a new scratch warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlake.bronze.documents import HeaderFix
from courtlake.functions.dates import validate_date_range, strict_date
from courtlake.plans import runs
from courtlake.plans.warehouse import Warehouse
from courtlake.schemas import BRONZE_TABLES, RESPONSES, SNAPSHOTS
from courtlake.silver.loading import load_snapshots
from courtlake.sources.tables import read_table

# Schema drift seen from the source so far: lowercase headers and aliases for two counting stats.
KNOWN_HEADER_DRIFT = HeaderFix({"TO": "TOV", "POINTS": "PTS"}, upper_case=True)


def run_date(
    spark: SparkSession,
    data_folder: str,
    game_date: date | str = "2026-01-10",
    skip_landing: bool = False,
) -> DataFrame:
    """Land, load, rebuild gold and reconcile one date on a copy of the folder's warehouse."""
    game_date = strict_date(game_date)
    responses = None if skip_landing else read_table(spark, data_folder, RESPONSES)
    return runs.run_daily_pipeline(
        Warehouse.create(spark).adopt(data_folder), game_date, responses
    )


def replay_date_range(
    spark: SparkSession,
    data_folder: str,
    start_date: date | str = "2026-01-10",
    end_date: date | str = "2026-01-17",
) -> DataFrame:
    """Backfill a date range from existing snapshots into a copy of the folder's warehouse."""
    start_date, end_date = validate_date_range(start_date, end_date)
    return runs.replay_dates(
        Warehouse.create(spark).adopt(data_folder), start_date, end_date
    )


def run_season(spark: SparkSession, data_folder: str) -> DataFrame:
    """Process full-season responses in an empty warehouse; return one row per league season."""
    return runs.run_season_pipeline(
        Warehouse.create(spark), read_table(spark, data_folder, RESPONSES)
    )


def bootstrap_warehouse(spark: SparkSession, data_folder: str) -> DataFrame:
    """Initialize a warehouse from the recorded daily responses and return row counts per table."""
    return runs.bootstrap(
        Warehouse.create(spark), read_table(spark, data_folder, RESPONSES)
    )


def rebuild_from_bronze(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rebuild a warehouse from bronze snapshots only; return one row per league season."""
    return runs.rebuild_warehouse(_create_bronze_only_warehouse(spark, data_folder))


def verify_season_rebuild(
    spark: SparkSession, data_folder: str, season: str = "2025-26"
) -> DataFrame:
    """Rebuild a season from bronze and return the rows that differ from the stored tables."""
    return runs.verify_rebuild(Warehouse.create(spark).adopt(data_folder), season)


def repair_failed_days(
    spark: SparkSession, data_folder: str, skip_landing: bool = False
) -> DataFrame:
    """Reprocess days that fail reconciliation in a warehouse copy and report which still fail."""
    responses = None if skip_landing else read_table(spark, data_folder, RESPONSES)
    return runs.repair(Warehouse.create(spark).adopt(data_folder), responses)


def replay_after_header_fix(
    spark: SparkSession, data_folder: str, header_fix: HeaderFix = KNOWN_HEADER_DRIFT
) -> DataFrame:
    """Load snapshots as is, replay them with normalized headers, and count the recovered rows."""
    warehouse = _create_bronze_only_warehouse(spark, data_folder)
    load_snapshots(warehouse.silver, warehouse.read(SNAPSHOTS))
    return runs.recover_drifted_rows(warehouse, header_fix)


def _create_bronze_only_warehouse(spark: SparkSession, data_folder: str) -> Warehouse:
    warehouse = Warehouse.create(spark)
    warehouse.bronze.adopt(data_folder, BRONZE_TABLES)
    return warehouse
