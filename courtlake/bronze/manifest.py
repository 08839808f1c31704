"""Manifest queries: latest entries per day, checksum verification and backfill planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.bronze.documents import add_payload_metrics
from courtlake.bronze.snapshots import SNAPSHOT_KEY
from courtlake.functions.dates import explode_date_range
from courtlake.operators.ranking import latest_per_key
from courtlake.schemas import LEAGUE_DAY_KEY, PLAYER_ENDPOINT, TEAM_ENDPOINT

ENTRY_ORDER = ["landing", "ingested_at", "line_no"]


def get_latest_entries(manifest: DataFrame) -> DataFrame:
    """Return the latest manifest entry per league day and endpoint, regardless of season."""
    return latest_per_key(manifest, SNAPSHOT_KEY, ENTRY_ORDER)


def get_latest_record_counts(manifest: DataFrame) -> DataFrame:
    """Return each endpoint's latest record count per league day. Supports streaming input."""
    count_expr = f"max_by(record_count, struct({', '.join(ENTRY_ORDER)}))"
    return manifest.groupBy(LEAGUE_DAY_KEY).agg(
        F.expr(
            f"{count_expr} FILTER (WHERE endpoint = '{PLAYER_ENDPOINT}') AS bronze_player_rows"
        ),
        F.expr(
            f"{count_expr} FILTER (WHERE endpoint = '{TEAM_ENDPOINT}') AS bronze_team_rows"
        ),
    )


def summarize_latest_entries(manifest: DataFrame) -> DataFrame:
    """Return the latest checksum and counts per league day and endpoint, with league totals."""
    # After deduplication, each league's window partition has at most two rows per date.
    window = Window.partitionBy("league_id")
    return get_latest_entries(manifest).select(
        *SNAPSHOT_KEY,
        "ingested_at",
        "record_count",
        "byte_count",
        "sha256",
        F.count("*").over(window).alias("league_snapshots"),
        F.size(F.collect_set("game_date").over(window))
        .cast("bigint")
        .alias("league_game_dates"),
    )


def verify_checksums(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Recompute each snapshot's checksum and counts and compare with its latest manifest entry."""
    expected_df = latest_per_key(manifest, ["file_path"], ["line_no"]).selectExpr(
        "file_path", "line_no", "struct(byte_count, sha256, record_count) AS noted"
    )
    status = """CASE WHEN noted IS NULL THEN 'unlisted'
                     WHEN byte_count <> noted.byte_count THEN 'size_mismatch'
                     WHEN sha256 <> noted.sha256 THEN 'checksum_mismatch'
                     WHEN record_count <> noted.record_count THEN 'count_mismatch'
                     ELSE 'ok' END AS status"""
    return (
        add_payload_metrics(snapshots.select("file_path", "payload"))
        .join(expected_df, "file_path", "left")
        .selectExpr(
            "file_path", "line_no", "byte_count", "sha256", "record_count", status
        )
    )


def plan_backfill(manifest: DataFrame, last_success_times: DataFrame) -> DataFrame:
    """Report whether each date in a league's date range needs fetching, loading or reloading."""
    fetched_df = manifest.groupBy(LEAGUE_DAY_KEY).agg(
        F.max("ingested_at").alias("last_ingested_at"),
        F.expr(f"bool_or(endpoint = '{PLAYER_ENDPOINT}') AS has_player"),
        F.expr(f"bool_or(endpoint = '{TEAM_ENDPOINT}') AS has_team"),
    )
    calendar_df = (
        manifest.groupBy("league_id")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
        .select(
            "league_id",
            explode_date_range("first_date", "last_date").alias("game_date"),
        )
    )
    return (
        calendar_df.join(fetched_df, LEAGUE_DAY_KEY, "left")
        .join(last_success_times, LEAGUE_DAY_KEY, "left")
        .selectExpr(
            *LEAGUE_DAY_KEY,
            "date_format(game_date, 'MM/dd/yyyy') AS request_date",
            "last_ingested_at",
            "last_success_at",
            """CASE WHEN last_ingested_at IS NULL THEN 'not_fetched'
                    WHEN NOT (has_player AND has_team) THEN 'one_endpoint'
                    WHEN last_success_at IS NULL THEN 'not_loaded'
                    WHEN last_success_at < last_ingested_at THEN 'stale'
                    ELSE 'current' END AS status""",
        )
    )
