"""Load snapshots into the silver tables: validate, quarantine, upsert and audit.

Any number of league days load as one batch. Payloads are parsed once, the tables are upserted
concurrently, and all changes become visible in a single atomic commit.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import HeaderFix
from courtlake.bronze.snapshots import LANDING_FOLDER
from courtlake.functions.dates import in_dates, timestamp
from courtlake.operators.counting import union_all, with_counts, with_surrogate_ids
from courtlake.operators.merge import collect_distinct_dates, replace_groups, upsert_all
from courtlake.schemas import (
    GAMES,
    LEAGUE_DAY_KEY,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    REJECTS,
    RUNS,
    STORED_TABLES,
    TEAM_ENDPOINT,
    TEAM_GAMES,
)
from courtlake.session import run_concurrently
from courtlake.silver.audit import (
    LoadAttempt,
    get_last_success_times,
    get_successful_runs,
)
from courtlake.silver.entities import (
    LOAD_ORDER,
    SOURCE_LOG_BY_TABLE,
    select_incoming_rows,
)
from courtlake.silver.migrations import LATEST_VERSION, SCHEMA_VERSION_KEY
from courtlake.silver.parsing import (
    select_invalid_rows,
    parse_latest,
    select_parsed_snapshots,
)
from courtlake.sources.scratch import materialize, temporary_table
from courtlake.sources.store import Transaction, TableStore

OUTCOME_COLUMNS = ["status", "rows_loaded", "rows_rejected"]


def create_tables(silver: TableStore) -> None:
    """Create any missing silver tables. Existing tables keep their rows."""
    with silver.change() as txn:
        if not txn.layouts:
            txn.notes[SCHEMA_VERSION_KEY] = LATEST_VERSION
        for table in STORED_TABLES:
            txn.create(table)


def load_snapshots(
    silver: TableStore,
    snapshots: DataFrame,
    *,
    days: DataFrame | None = None,
    header_fix: HeaderFix | None = None,
) -> DataFrame:
    """Load the latest snapshots for the given league days (all by default). Safe to rerun.

    Returns each day's ``OUTCOME_COLUMNS`` and the raw row counts of its two logs. A 'missing' or
    'failed' day only writes an audit row, has null counts and does not block other days.
    """
    attempt = LoadAttempt()
    rows = parse_latest(snapshots, days=days, header_fix=header_fix)
    with temporary_table(silver.spark, rows) as parsed, silver.change() as txn:
        incoming = {
            table: select_incoming_rows(parsed, table) for table in SOURCE_LOG_BY_TABLE
        }
        incoming[GAMES] = materialize(incoming[GAMES])
        *_, outcomes = run_concurrently(
            silver.spark,
            [
                partial(upsert_all, txn, incoming, LOAD_ORDER),
                partial(replace_rejects, txn, parsed, attempt),
                lambda: materialize(_summarize_load_outcomes(parsed, incoming[GAMES])),
            ],
        )
        txn.append(RUNS, attempt.audit_rows(outcomes))
    return outcomes


def load_new_snapshots(
    silver: TableStore, snapshots: DataFrame, snapshot_metadata: DataFrame | None = None
) -> DataFrame:
    """Incrementally load the days whose latest snapshot has not been processed by a successful run.

    A landing batch becomes visible some time after its snapshots are timestamped, so a day stays
    pending until the audit log records that exact batch. Imported snapshots are compared by
    timestamp instead. Pass ``snapshot_metadata`` (the snapshots without their payloads) to avoid
    reading snapshots that are not pending.

    Progress is tracked only in the committed audit log, so this also resumes an interrupted load.
    Returns each day's ``action`` ('skipped', 'loaded' or, if not loadable, 'blocked') with its
    post-load counts of successful runs, stored rows and quarantined rows.
    """
    runs = silver.read(RUNS)
    processed = get_successful_runs(runs).selectExpr(
        *LEAGUE_DAY_KEY, "detail AS last_landing", "true AS is_seen"
    )
    days = materialize(
        (snapshots if snapshot_metadata is None else snapshot_metadata)
        .groupBy(LEAGUE_DAY_KEY)
        .agg(F.max("written_at").alias("last_written_at"), _last_landing())
        .join(get_last_success_times(runs), LEAGUE_DAY_KEY, "left")
        .join(processed.distinct(), [*LEAGUE_DAY_KEY, "last_landing"], "left")
    )
    pending_days = days.filter(
        "nvl2(last_landing, is_seen, last_success_at >= last_written_at) IS NOT TRUE"
    )
    candidate_snapshots = snapshots.filter(
        in_dates("game_date", collect_distinct_dates("game_date", pending_days))
    )
    outcomes = load_snapshots(silver, candidate_snapshots, days=pending_days)
    action_sql = """CASE WHEN status IS NULL THEN 'skipped'
                     WHEN status = 'success' THEN 'loaded'
                     ELSE 'blocked' END AS action"""
    committed = silver.current()
    return with_counts(
        days.join(outcomes, LEAGUE_DAY_KEY, "left").selectExpr(
            *LEAGUE_DAY_KEY, action_sql
        ),
        LEAGUE_DAY_KEY,
        success_runs=get_successful_runs(committed.read(RUNS)),
        player_games=committed.read(PLAYER_GAMES),
        team_games=committed.read(TEAM_GAMES),
        rejected=committed.read(REJECTS),
    )


def replace_rejects(
    draft: Transaction, parsed: DataFrame, attempt: LoadAttempt
) -> DataFrame:
    """Overwrite the quarantined rows of the loaded days and return the new rejects.

    A loaded day with no new rejects has its existing ones cleared.
    """
    rejects = with_surrogate_ids(
        select_invalid_rows(parsed), "serial", ["file_path", "row_no"]
    ).withColumns(
        {
            "reject_id": _allocate_reject_id(draft.read(REJECTS), F.col("serial")),
            "run_id": attempt.run_id,
            "rejected_at": timestamp(attempt.started_at),
        }
    )
    loaded_days = (
        select_parsed_snapshots(parsed)
        .filter("status = 'success'")
        .select(LEAGUE_DAY_KEY)
    )
    replace_groups(draft, REJECTS, loaded_days, rejects)
    return rejects


def _allocate_reject_id(existing_rejects: DataFrame, offset: Column) -> Column:
    """Allocate IDs above the current maximum, or below the minimum if that would risk overflow."""
    min_id, max_id = existing_rejects.selectExpr(
        "nvl(min(reject_id), 0)", "nvl(max(reject_id), 0)"
    ).first()
    return max_id + offset if max_id < 2**62 else min_id - offset


def _summarize_load_outcomes(parsed: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate the load status and row counts per league day.

    ``rows_loaded`` is the sum of valid log rows, distinct players, distinct teams and games.
    """
    day_key = ["league_id", "snapshot_date"]
    entity_id_sql = f"if(reason IS NULL, if(endpoint = '{TEAM_ENDPOINT}', team_id, player_id), NULL)"
    snapshot_columns = [
        *day_key,
        "status",
        "endpoint",
        F.expr(LANDING_FOLDER).alias("landing_folder"),
    ]
    entity_counts = parsed.groupBy(
        *snapshot_columns, F.expr(entity_id_sql).alias("member")
    ).agg(F.count("row_no").alias("raw"), F.count("reason").alias("rejected"))
    partial_counts = [
        entity_counts.withColumn("loaded", F.expr("if(member IS NULL, 0, raw + 1)")),
        games.selectExpr(*day_key, "'success' AS status", "1 AS loaded"),
    ]
    agg_exprs = {
        "rows_loaded": "sum(loaded)",
        "rows_rejected": "sum(rejected)",
        "raw_player_rows": f"sum(raw) FILTER (WHERE endpoint = '{PLAYER_ENDPOINT}')",
        "raw_team_rows": f"sum(raw) FILTER (WHERE endpoint = '{TEAM_ENDPOINT}')",
    }
    is_loaded = F.col("status") == "success"
    count_columns = [
        F.when(is_loaded, F.expr(expr)).alias(name) for name, expr in agg_exprs.items()
    ]
    return (
        union_all(partial_counts)
        .groupBy("league_id", F.col("snapshot_date").alias("game_date"), "status")
        .agg(*count_columns, F.max("landing_folder").alias("last_landing"))
    )


def _last_landing() -> Column:
    return F.expr(f"max({LANDING_FOLDER}) AS last_landing")
