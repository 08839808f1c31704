"""Streaming queries over a data folder. Each processes all its files into a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from courtlake.schemas import (
    MANIFEST,
    PLAYER_GAMES,
    REJECTS,
    RESPONSES,
    SNAPSHOTS,
    TEAM_GAMES,
    Table,
)
from courtlake.sources.store import TableStore
from courtlake.sources.tables import DataFolder
from courtlake.streaming import form, intake, monitors
from courtlake.streaming.sink import StreamJob


def stream_ingest_responses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest responses exactly once and return ingestion totals per fetch date and endpoint."""
    responses = DataFolder(spark, data_folder).stream(RESPONSES)
    return _drain_and_read(spark, intake.landing_job(responses), intake.DAILY_INTAKE)


def stream_load_player_games(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge incoming player snapshots and return player games with their source snapshot path."""
    snapshots = DataFolder(spark, data_folder).stream(SNAPSHOTS)
    merged = _drain_and_read(
        spark, intake.player_games_job(snapshots), intake.LIVE_PLAYER_GAMES
    )
    return merged.select(*PLAYER_GAMES.columns, "file_path")


def stream_day_readiness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the manifest and report when each league day had both logs and if it was on time."""
    manifest = DataFolder(spark, data_folder).stream(MANIFEST)
    return _drain_and_read(
        spark, monitors.readiness_job(manifest), monitors.DAY_READINESS
    )


def stream_reconcile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream the manifest and return the current reconciliation status of each league day."""
    folder = DataFolder(spark, data_folder)
    job = monitors.reconciliation_job(folder.stream(MANIFEST), folder)
    return _drain_and_read(spark, job, monitors.LIVE_VERDICTS)


def stream_reject_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream rejected records and count them by reason category over sliding seven-day windows."""
    rejects = DataFolder(spark, data_folder).stream(REJECTS)
    return _drain_and_read(
        spark, monitors.reject_counts_job(rejects), monitors.REJECT_COUNTS
    )


def stream_player_form(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream player games and return each player's form going into their next game."""
    games = DataFolder(spark, data_folder).stream(PLAYER_GAMES)
    return _drain_and_read(spark, form.player_form_job(games), form.CURRENT_FORM).drop(
        "last_lines"
    )


def stream_rest_edges(spark: SparkSession, data_folder: str) -> DataFrame:
    """Stream team games and compare each team's rest with its opponent's."""
    games = DataFolder(spark, data_folder).stream(TEAM_GAMES)
    return _drain_and_read(spark, form.rest_edges_job(games), form.REST_EDGES)


def _drain_and_read(
    spark: SparkSession, job: StreamJob, output_table: Table
) -> DataFrame:
    return job.drain(TableStore.scratch(spark, job.name)).read(output_table)
