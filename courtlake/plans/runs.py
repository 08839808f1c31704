"""Warehouse pipelines: land, load, refresh gold and reconcile.

Each run processes all leagues and dates as one batch, so gold is built once. A league day that
fails to load or reconcile is reported without blocking the rest of the run.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import HeaderFix
from courtlake.bronze.landing import land_responses
from courtlake.bronze.seasons import LEAGUE_SEASON, land_seasons
from courtlake.bronze.snapshots import SNAPSHOT_KEY, VERSION_ORDER
from courtlake.functions.dates import (
    validate_date_range,
    explode_date_range,
    in_dates,
    strict_date,
)
from courtlake.gold import building, refreshing
from courtlake.operators.comparing import diff_by_key
from courtlake.operators.counting import count_table_rows, union_all, with_counts
from courtlake.operators.merge import collect_distinct_dates
from courtlake.plans.warehouse import Warehouse
from courtlake.quality.reconciliation import (
    REPORTS,
    failed_check_names,
    reconcile_all,
    reconcile_days,
    write_reports,
)
from courtlake.schemas import (
    GAMES,
    LEAGUE_DAY_KEY,
    MANIFEST,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    REJECTS,
    SNAPSHOTS,
    STORED_TABLES,
    TEAM_ENDPOINT,
    TEAM_GAMES,
    Table,
)
from courtlake.session import run_concurrently
from courtlake.silver.loading import OUTCOME_COLUMNS, create_tables, load_snapshots
from courtlake.sources.scratch import stage_as_parquet


class UnknownSeason(LookupError):
    """No league day's latest team snapshot belongs to the season. Nothing was written."""


def process_snapshots(
    warehouse: Warehouse,
    snapshots: DataFrame,
    dates: Collection[date],
    *,
    days: DataFrame | None = None,
    header_fix: HeaderFix | None = None,
) -> DataFrame:
    """Load snapshots for ``dates`` with ``load_snapshots``, refresh gold and write reports.

    Returns each day's load result and ``reconciliation_status``, which is null if not loaded.
    """
    load_results = load_snapshots(
        warehouse.silver, snapshots, days=days, header_fix=header_fix
    )
    silver = warehouse.silver.current()

    def reconcile_and_report() -> DataFrame:
        loaded_days = load_results.filter("status = 'success'")
        check_results = reconcile_days(
            warehouse.bronze.current(), silver, loaded_days, dates
        )
        return write_reports(warehouse.reports, check_results)

    refresh_gold = partial(refreshing.refresh, warehouse.gold, silver)
    _, check_results = run_concurrently(
        warehouse.spark, [refresh_gold, reconcile_and_report]
    )
    check_results = check_results.selectExpr(
        *LEAGUE_DAY_KEY, "status AS reconciliation_status"
    )
    return load_results.select(*LEAGUE_DAY_KEY, *OUTCOME_COLUMNS).join(
        check_results, LEAGUE_DAY_KEY, "left"
    )


def run_daily_pipeline(
    warehouse: Warehouse, game_date: date | str, responses: DataFrame | None = None
) -> DataFrame:
    """Process one date for all leagues. Landing is skipped if ``responses`` is None.

    Returns one row per league with a response or snapshot for that date, including its load
    result and its row counts in the gold fact tables after the run.
    """
    dates = [strict_date(game_date)]
    load_results = process_snapshots(
        warehouse, _land_and_read_snapshots(warehouse, responses, dates), dates
    )
    gold_tables = (
        building.FACT_PLAYER_GAME,
        building.FACT_TEAM_GAME,
        building.DIM_GAME,
    )
    gold_dfs = {table.name: warehouse.gold.read(table) for table in gold_tables}
    return with_counts(load_results.drop("game_date"), ["league_id"], **gold_dfs)


def replay_dates(
    warehouse: Warehouse,
    start_date: date | str,
    end_date: date | str,
    responses: DataFrame | None = None,
    header_fix: HeaderFix | None = None,
) -> DataFrame:
    """Reprocess an inclusive date range with the same steps as ``run_daily_pipeline``.

    Returns one row per known league and calendar date.
    """
    start_date, end_date = validate_date_range(start_date, end_date)
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    snapshots = _land_and_read_snapshots(warehouse, responses, dates)
    leagues = warehouse.list_snapshots().select("league_id").distinct()
    return (
        leagues.withColumn(
            "game_date", explode_date_range(F.lit(start_date), F.lit(end_date))
        )
        .join(
            process_snapshots(warehouse, snapshots, dates, header_fix=header_fix),
            LEAGUE_DAY_KEY,
            "left",
        )
        .fillna({"status": "missing"})
    )


def run_season_pipeline(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Split, land and process full-season responses; return one row per league season."""
    with warehouse.bronze.change() as transaction:
        landing = land_seasons(transaction, responses)
    days = landing.snapshots.filter(F.col("endpoint") == TEAM_ENDPOINT)
    days = days.select(*LEAGUE_SEASON, "game_date")
    totals = _aggregate_season_totals(
        landing.verdicts.filter("status = 'accepted'")
        .drop("status")
        .join(_process_days(warehouse, days), LEAGUE_SEASON, "left"),
        [*LEAGUE_SEASON, "undated_rows"],
    )
    return (
        landing.verdicts.drop("undated_rows")
        .join(totals, LEAGUE_SEASON, "left")
        .select(
            *LEAGUE_SEASON,
            "status",
            "first_game_date",
            "last_game_date",
            "game_dates",
            "rows_loaded",
            "rows_rejected",
            "undated_rows",
            "reconciliation_passed",
            "reconciliation_failed",
        )
    )


def rebuild_warehouse(warehouse: Warehouse, season: str | None = None) -> DataFrame:
    """Process every day that has a team snapshot, optionally limited to one season.

    Returns one row per league season.
    """
    days = _days_with_team_logs(warehouse, season)
    create_tables(warehouse.silver)
    return _aggregate_season_totals(_process_days(warehouse, days), LEAGUE_SEASON)


def verify_rebuild(warehouse: Warehouse, season: str) -> DataFrame:
    """Rebuild a season in a scratch warehouse and diff it against the stored tables by key.

    A row found only in the stored tables is reported only if the rebuild loaded its league day.
    """
    days = _days_with_team_logs(warehouse, season)
    snapshots = warehouse.bronze.current().read_days(
        SNAPSHOTS, collect_distinct_dates("game_date", days)
    )
    rebuilt = Warehouse.create(warehouse.spark).silver
    stored = warehouse.silver.current()
    load_results = load_snapshots(rebuilt, snapshots, days=days).select(
        *LEAGUE_DAY_KEY, "status"
    )

    def diff_table(table: Table) -> DataFrame:
        return diff_by_key(
            stored.read(table), rebuilt.read(table), table.key
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "game_id",
            "'' AS member" if table is GAMES else f"string({table.key[1]}) AS member",
            *[f"nvl(new.{name}, old.{name}) AS {name}" for name in LEAGUE_DAY_KEY],
            """CASE WHEN old IS NULL THEN 'only_rebuilt'
                    WHEN new IS NULL THEN 'only_stored'
                    WHEN size(changed_columns) > 0 THEN 'changed' END AS difference""",
            "changed_columns",
        )

    diffs = union_all(map(diff_table, (PLAYER_GAMES, TEAM_GAMES, GAMES)))
    return (
        diffs.filter("difference IS NOT NULL")
        .join(load_results, LEAGUE_DAY_KEY, "left")
        .filter("difference <> 'only_stored' OR status = 'success'")
        .select(diffs.columns)
    )


def repair(warehouse: Warehouse, responses: DataFrame | None = None) -> DataFrame:
    """Land and reload only the league days that fail reconciliation, and report which still fail.

    Landing is skipped if ``responses`` is None. Returns one row per day that fails before or
    after the repair, with the action taken and the checks that failed each time.
    """

    def select_failures(check_results: DataFrame, alias: str) -> DataFrame:
        return check_results.filter("status = 'fail'").select(
            *LEAGUE_DAY_KEY, failed_check_names().alias(alias)
        )

    failed_before = stage_as_parquet(
        select_failures(reconcile_all(warehouse, F.lit(True)), "failed_before"),
        "due-days",
    )
    dates = collect_distinct_dates("game_date", failed_before)
    landed = failed_before.limit(0)
    if responses is not None:
        retry_responses = responses.filter(in_dates("game_date", dates)).join(
            failed_before, LEAGUE_DAY_KEY, "left_semi"
        )
        with warehouse.bronze.change() as transaction:
            landed = land_responses(transaction, retry_responses, dates).filter(
                "landed"
            )
    bronze = warehouse.bronze.current()
    snapshots = union_all(
        [bronze.read_days(SNAPSHOTS, dates), failed_before.select(LEAGUE_DAY_KEY)]
    )
    load_results = load_snapshots(warehouse.silver, snapshots, days=failed_before)
    refreshing.refresh(warehouse.gold, warehouse.silver.current())

    failed_after = select_failures(
        reconcile_all(warehouse, F.lit(True)), "failed_after"
    )
    days = stage_as_parquet(
        failed_before.join(failed_after, LEAGUE_DAY_KEY, "full"), "repaired-days"
    )
    silver = warehouse.silver.current()
    dates = collect_distinct_dates("game_date", days)
    final_check_results = reconcile_days(bronze, silver, days, dates)
    write_reports(warehouse.reports, final_check_results)
    days = with_counts(
        days.join(load_results, LEAGUE_DAY_KEY, "left"), LEAGUE_DAY_KEY, landed=landed
    )
    return days.selectExpr(
        *LEAGUE_DAY_KEY,
        """CASE WHEN failed_before IS NULL THEN 'not_due'
                WHEN status <> 'success' THEN 'blocked'
                WHEN landed > 0 THEN 'reingested'
                ELSE 'replayed' END AS action""",
        *[
            f"nvl({name}, array()) AS {name}"
            for name in ("failed_before", "failed_after")
        ],
        "failed_after IS NULL AS repaired",
    )


def bootstrap(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Process all recorded daily responses through every layer and return row counts per table."""
    with warehouse.bronze.change() as transaction:
        land_responses(transaction, responses.filter("game_date IS NOT NULL"))
    dates = collect_distinct_dates("game_date", warehouse.list_snapshots())
    process_snapshots(warehouse, warehouse.read(SNAPSHOTS), dates)
    tables = (MANIFEST, *STORED_TABLES, *building.GOLD_TABLES, REPORTS)
    return count_table_rows({table.name: warehouse.read(table) for table in tables})


def recover_drifted_rows(warehouse: Warehouse, header_fix: HeaderFix) -> DataFrame:
    """Reload silver with normalized headers and count the rows recovered from quarantine.

    Returns one row per loadable league day and endpoint. Snapshots are not modified.
    """
    snapshots = warehouse.read(SNAPSHOTS)
    rejects_before = warehouse.read(REJECTS)
    unpivot_sql = f"stack(2, '{PLAYER_ENDPOINT}', raw_player_rows, '{TEAM_ENDPOINT}', raw_team_rows)"
    replayed = (
        load_snapshots(warehouse.silver, snapshots, header_fix=header_fix)
        .filter("status = 'success'")
        .selectExpr(*LEAGUE_DAY_KEY, f"{unpivot_sql} AS (endpoint, raw_rows)")
    )
    return with_counts(
        replayed,
        SNAPSHOT_KEY,
        rejected_before=rejects_before,
        rejected_after=warehouse.read(REJECTS),
    ).withColumn("recovered", F.expr("rejected_before - rejected_after"))


def _land_and_read_snapshots(
    warehouse: Warehouse, responses: DataFrame | None, dates: Collection[date]
) -> DataFrame:
    """Land any responses for ``dates`` and return the snapshots for those dates."""
    requested_days = []
    if responses is not None:
        with warehouse.bronze.change() as transaction:
            landing_results = land_responses(
                transaction, responses.filter(in_dates("game_date", dates)), dates
            )
        # A league day whose responses were all rejected still gets a load result and an audit row.
        requested_days.append(landing_results.select(LEAGUE_DAY_KEY))
    return union_all(
        [warehouse.bronze.current().read_days(SNAPSHOTS, dates), *requested_days]
    )


def _days_with_team_logs(warehouse: Warehouse, season: str | None) -> DataFrame:
    """Return league days with their latest team snapshot's season, optionally filtered by it."""
    days = (
        warehouse.list_snapshots()
        .filter(F.col("endpoint") == TEAM_ENDPOINT)
        .groupBy(LEAGUE_DAY_KEY)
        .agg(F.max_by("season", F.struct(*VERSION_ORDER)).alias("season"))
    )
    days = stage_as_parquet(
        days if season is None else days.filter(F.col("season") == season),
        "season-days",
    )
    if season is not None and days.isEmpty():
        raise UnknownSeason(
            f"{warehouse.root} has no team snapshots of season {season!r}"
        )
    return days


def _process_days(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    dates = collect_distinct_dates("game_date", days)
    snapshots = warehouse.bronze.current().read_days(SNAPSHOTS, dates)
    return days.join(
        process_snapshots(warehouse, snapshots, dates, days=days), LEAGUE_DAY_KEY
    )


def _aggregate_season_totals(days: DataFrame, keys: list[str]) -> DataFrame:
    passed_sql = "reconciliation_status <=> 'pass'"
    return days.groupBy(keys).agg(
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
        F.count("game_date").alias("game_dates"),
        F.expr("count_if(status <> 'success') AS unloaded_dates"),
        F.expr("nvl(sum(rows_loaded), 0) AS rows_loaded"),
        F.expr("nvl(sum(rows_rejected), 0) AS rows_rejected"),
        F.expr(f"count_if({passed_sql}) AS reconciliation_passed"),
        F.expr(
            f"sort_array(collect_list(if({passed_sql}, NULL, game_date))) AS reconciliation_failed"
        ),
    )
