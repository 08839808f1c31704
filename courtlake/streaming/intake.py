"""Streaming ingestion jobs that land responses and upsert player snapshots."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.landing import land_responses
from courtlake.operators.evaluation import repartition_small_scan
from courtlake.operators.merge import collect_distinct_dates, upsert_if_newer
from courtlake.schemas import PLAYER_ENDPOINT, PLAYER_GAMES, Table
from courtlake.session import run_concurrently
from courtlake.silver.parsing import (
    select_invalid_rows,
    parse_snapshots,
    select_valid_rows,
)
from courtlake.silver.rules import PLAYER_LOG
from courtlake.sources.scratch import materialize
from courtlake.sources.store import Transaction
from courtlake.streaming.sink import StreamJob

_METRIC_COLUMNS = ["responses", "landed", "refused", "byte_count", "record_count"]
_VERSION_ORDER = ["snapshot_date", "league_id", "file_path", "row_no"]

SEEN_RESPONSES = Table(
    "seen_response", {"response_id": "bigint", "fetch_date": "date"}, day="fetch_date"
)

DAILY_INTAKE = Table(
    "daily_intake",
    {
        "fetch_date": "date",
        "endpoint": "string",
        **dict.fromkeys(_METRIC_COLUMNS, "bigint"),
    },
    key=["fetch_date", "endpoint"],
)

LIVE_PLAYER_GAMES = Table(
    "live_player_game",
    {
        **PLAYER_GAMES.types,
        "file_path": "string",
        "snapshot_date": "date",
        "row_no": "int",
    },
    key=PLAYER_GAMES.key,
    day="game_date",
)

LIVE_REJECTS = Table(
    "live_rejected_row",
    {
        "file_path": "string",
        "row_no": "int",
        "league_id": "bigint",
        "game_date": "date",
        **dict.fromkeys(["endpoint", "reason", "detail", "raw_row"], "string"),
    },
)


def landing_job(responses: DataFrame) -> StreamJob:
    """Build a job that lands each response exactly once and updates daily ingestion metrics.

    Redeliveries can be arbitrarily late, so seen IDs are kept in a table rather than in streaming
    state, which could never be evicted. A redelivery keeps its original fetch time, so only the
    batch's own dates are looked up.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        fetch_date = F.col("fetched_at").cast("date").alias("fetch_date")
        days = collect_distinct_dates("fetch_date", batch.select(fetch_date))
        seen_ids = txn.read_days(SEEN_RESPONSES, days)
        # Deduplicate before the join so that a heavily redelivered response cannot skew one task.
        new_responses = batch.dropDuplicates(["response_id"]).join(
            seen_ids, "response_id", "left_anti"
        )
        landing_results = land_responses(txn, new_responses).select("*", fetch_date)
        batch_metrics = landing_results.selectExpr(
            *DAILY_INTAKE.key,
            "1 AS responses",
            "int(landed) AS landed",
            "int(NOT landed) AS refused",
            "byte_count",
            "record_count",
        )
        totals = (
            batch_metrics.unionByName(txn.read(DAILY_INTAKE))
            .groupBy(DAILY_INTAKE.key)
            .agg(
                *[F.expr(f"nvl(sum({name}), 0) AS {name}") for name in _METRIC_COLUMNS]
            )
        )
        run_concurrently(
            txn.spark,
            [
                partial(txn.append_days, SEEN_RESPONSES, days, landing_results),
                partial(txn.replace, DAILY_INTAKE, totals),
            ],
        )

    return StreamJob("landing", responses, process_batch)


def player_games_job(snapshots: DataFrame) -> StreamJob:
    """Build a job that upserts each parseable player snapshot and quarantines its invalid rows.

    Each stored row records its source snapshot, so a late-arriving older version never
    overwrites a correction.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        parsed = materialize(
            parse_snapshots(repartition_small_scan(batch), [PLAYER_LOG])
        )
        valid_rows = select_valid_rows(parsed, PLAYER_LOG)
        run_concurrently(
            txn.spark,
            [
                partial(
                    upsert_if_newer, txn, LIVE_PLAYER_GAMES, valid_rows, _VERSION_ORDER
                ),
                partial(txn.append, LIVE_REJECTS, select_invalid_rows(parsed)),
            ],
        )

    return StreamJob(
        "player_games",
        snapshots.filter(F.col("endpoint") == PLAYER_ENDPOINT),
        process_batch,
    )
