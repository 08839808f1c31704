"""Select the latest snapshots for each league day and extract raw rows from snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import open_documents, parse_latest_pairs
from courtlake.functions import payloads
from courtlake.schemas import LEAGUE_DAY_KEY

# Snapshots with the same key are versions of the same data; VERSION_ORDER sorts them oldest first.
SNAPSHOT_KEY = [*LEAGUE_DAY_KEY, "endpoint"]
VERSION_ORDER = ["landing", "file_path"]

# A snapshot's ingestion batch directory, which sorts chronologically. Null for imported snapshots.
LANDING_FOLDER = (
    "if(startswith(file_path, 'write='), substring_index(file_path, '/', 1), NULL)"
)


def get_latest_documents(
    snapshots: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Parse each endpoint's latest snapshot for the given league days (all by default).

    A day's ``status`` is 'missing' if an endpoint has no snapshot (its ``file_path`` is then null),
    'failed' if either latest snapshot is unreadable, and 'success' otherwise. There is no fallback
    to older versions.
    """
    if days is not None:
        snapshots = snapshots.join(
            days.select(LEAGUE_DAY_KEY), LEAGUE_DAY_KEY, "left_semi"
        )
    pairs_df = parse_latest_pairs(
        snapshots, LEAGUE_DAY_KEY, VERSION_ORDER, kept=["file_path", "season"]
    )
    status = f"""CASE
        WHEN exists(logs, log -> log.file_path IS NULL) THEN 'missing'
        WHEN forall(logs, log -> {payloads.is_readable("log.document")}) THEN 'success'
        ELSE 'failed' END AS status"""
    return pairs_df.selectExpr("*", status).selectExpr(
        *LEAGUE_DAY_KEY, "status", "inline(logs)"
    )


def describe_latest(snapshots: DataFrame) -> DataFrame:
    """Summarize the latest snapshot per league day and endpoint, including whether it is loadable.

    Payloads are hashed and parsed map-side to avoid shuffling them.
    """
    metadata = F.struct(*VERSION_ORDER, "season", "written_at", "readable")
    # This window runs after aggregation, so each league day has only two rows.
    both_readable = (
        "count_if(latest.readable) OVER (PARTITION BY league_id, game_date) = 2"
    )
    return (
        open_documents(snapshots)
        .groupBy(*SNAPSHOT_KEY, F.sha2("payload", 256))
        .agg(F.max(metadata).alias("latest"), F.count("*").alias("copies"))
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.max("latest").alias("latest"),
            F.sum("copies").alias("snapshots"),
            F.count("*").alias("distinct_payloads"),
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "latest.file_path",
            "latest.season",
            "latest.written_at",
            "snapshots",
            "distinct_payloads",
            "latest.readable",
            f"{both_readable} AS loadable",
        )
    )


def extract_raw_rows(snapshots: DataFrame) -> DataFrame:
    """Return the raw rows of all readable snapshots with their source file and row number."""
    lineage_cols = ["league_id", "season", "endpoint", "game_date", "header_count"]
    return (
        open_documents(snapshots)
        .filter("readable")
        .withColumn("header_count", F.array_size("document.headers"))
        .selectExpr(
            "file_path",
            *lineage_cols,
            "posexplode(document.raw_rows) AS (row_no, raw_row)",
        )
        .withColumn("cell_count", F.json_array_length("raw_row"))
        .select("file_path", "row_no", *lineage_cols, "cell_count", "raw_row")
    )


def find_unreadable(snapshots: DataFrame) -> DataFrame:
    """Return snapshots that yield no rows because they are truncated or contain no game log."""
    reason = "if(document IS NULL, 'not one complete JSON object', 'no headers and rows') AS fault"
    return (
        open_documents(snapshots)
        .filter("NOT readable")
        .selectExpr("file_path", *SNAPSHOT_KEY, reason)
    )
