"""Streaming monitors for data readiness, reconciliation and quarantined rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.manifest import get_latest_record_counts
from courtlake.functions.dates import in_dates
from courtlake.operators.merge import collect_distinct_dates, upsert, upsert_latest
from courtlake.quality.reconciliation import apply_checks, count_stored_rows
from courtlake.schemas import LEAGUE_DAY_KEY, PLAYER_ENDPOINT, TEAM_ENDPOINT, Table
from courtlake.session import run_concurrently
from courtlake.sources.store import Transaction
from courtlake.sources.tables import TableReader
from courtlake.streaming.sink import StreamJob

_LEAGUE_DAY_TYPES = {"league_id": "bigint", "game_date": "date"}
_FIRST_SEEN_TYPES = {"player_at": "timestamp_ntz", "team_at": "timestamp_ntz"}
_WINDOW_KEY_TYPES = {
    "window_start": "date",
    "endpoint": "string",
    "reason_kind": "string",
}

SNAPSHOT_ARRIVALS = Table(
    "snapshot_arrival",
    {**_LEAGUE_DAY_TYPES, "file_path": "string", **_FIRST_SEEN_TYPES},
    day="game_date",
)

DAY_READINESS = Table(
    "day_readiness",
    {
        **_LEAGUE_DAY_TYPES,
        **_FIRST_SEEN_TYPES,
        "ready_at": "timestamp_ntz",
        "status": "string",
        "snapshots": "bigint",
    },
    key=LEAGUE_DAY_KEY,
    day="game_date",
)

LIVE_VERDICTS = Table(
    "live_verdict",
    {
        **_LEAGUE_DAY_TYPES,
        "bronze_player_rows": "bigint",
        "bronze_team_rows": "bigint",
        "status": "string",
    },
    key=LEAGUE_DAY_KEY,
    day="game_date",
)

LEAGUE_REJECT_COUNTS = Table(
    "league_reject_count",
    {**_WINDOW_KEY_TYPES, "league_id": "bigint", "rejected": "bigint"},
    key=[*_WINDOW_KEY_TYPES, "league_id"],
    day="window_start",
)

REJECT_COUNTS = Table(
    "reject_count",
    {**_WINDOW_KEY_TYPES, "rejected": "bigint", "leagues": "bigint"},
    key=list(_WINDOW_KEY_TYPES),
    day="window_start",
)


def readiness_job(manifest: DataFrame) -> StreamJob:
    """Build a job that tracks when both logs of each league day have landed.

    A league day is on time if both land by the end of the next day. Arrivals are kept in a table,
    because counting distinct snapshots in streaming state would need an unbounded set per day.
    """
    arrivals = manifest.selectExpr(
        *LEAGUE_DAY_KEY,
        "file_path",
        f"if(endpoint = '{PLAYER_ENDPOINT}', ingested_at, NULL) AS player_at",
        f"if(endpoint = '{TEAM_ENDPOINT}', ingested_at, NULL) AS team_at",
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        days = collect_distinct_dates("game_date", batch)
        all_arrivals = txn.read_days(SNAPSHOT_ARRIVALS, days).unionByName(batch)
        run_concurrently(
            txn.spark,
            [
                partial(txn.append_days, SNAPSHOT_ARRIVALS, days, batch),
                partial(
                    txn.replace_days,
                    DAY_READINESS,
                    days,
                    _compute_readiness(all_arrivals),
                ),
            ],
        )

    return StreamJob("readiness", arrivals, process_batch)


def reconciliation_job(manifest: DataFrame, silver: TableReader) -> StreamJob:
    """Build a job that reconciles a league day against ``silver`` whenever it gets a manifest entry."""

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        days = collect_distinct_dates("game_date", updates)
        silver_counts = count_stored_rows(silver).filter(in_dates("game_date", days))
        upsert(
            txn,
            LIVE_VERDICTS,
            apply_checks(updates.join(silver_counts, LEAGUE_DAY_KEY, "left")),
        )

    return StreamJob(
        "reconciliation", get_latest_record_counts(manifest), process_batch, "update"
    )


def reject_counts_job(rejects: DataFrame) -> StreamJob:
    """Build a job that counts rejects and affected leagues by reason kind in sliding seven-day windows."""
    # State is keyed by league, so distinct leagues can be counted without a set per window.
    league_counts = (
        rejects.withColumn("reason_kind", F.substring_index("reason", ":", 1))
        .groupBy(
            F.window("rejected_at", "7 days", "1 day"),
            "endpoint",
            "reason_kind",
            "league_id",
        )
        .agg(F.count("*").alias("rejected"))
        .withColumn("window_start", F.expr("date(window.start)"))
    )

    def process_batch(txn: Transaction, updates: DataFrame) -> None:
        upsert_latest(txn, LEAGUE_REJECT_COUNTS, updates)
        window_starts = collect_distinct_dates("window_start", updates)
        window_counts = (
            txn.read_days(LEAGUE_REJECT_COUNTS, window_starts)
            .groupBy(REJECT_COUNTS.key)
            .agg(F.sum("rejected").alias("rejected"), F.count("*").alias("leagues"))
        )
        txn.replace_days(REJECT_COUNTS, window_starts, window_counts)

    return StreamJob("reject_counts", league_counts, process_batch, "update")


def _compute_readiness(arrivals: DataFrame) -> DataFrame:
    ready_at = """CASE WHEN player_at >= team_at THEN player_at
                       WHEN player_at < team_at THEN team_at END"""
    status = """CASE WHEN ready_at IS NULL THEN 'waiting'
                     WHEN date(ready_at) < date_add(game_date, 2) THEN 'on_time'
                     ELSE 'late' END"""
    return (
        arrivals.groupBy(LEAGUE_DAY_KEY)
        .agg(
            *[F.min(column).alias(column) for column in _FIRST_SEEN_TYPES],
            F.count_distinct("file_path").alias("snapshots"),
        )
        .withColumn("ready_at", F.expr(ready_at))
        .withColumn("status", F.expr(status))
    )
