"""Tests for warehouse operations: loads, replays, recoveries and migrations."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from courtlake.bronze.documents import HeaderFix
from courtlake.bronze.landing import land_responses
from courtlake.gold import building, marts, refreshing
from courtlake.plans import queries, runs
from courtlake.plans.warehouse import Warehouse
from courtlake.quality import reconciliation
from courtlake.quality.reconciliation import REPORTS
from courtlake.reports import queries as reports
from courtlake.schemas import (
    GAMES,
    MANIFEST,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    PLAYERS,
    REJECTS,
    RESPONSES,
    RUNS,
    SNAPSHOTS,
    STORED_TABLES,
    TEAM_ENDPOINT,
    TEAM_GAMES,
    TEAMS,
)
from courtlake.silver import loading, migrations
from courtlake.silver.queries import replace_quarantine
from courtlake.sources import store as store_module
from tests.builders import (
    DAY,
    make_game,
    make_game_logs,
    later,
    make_log_row,
    make_response,
    snapshots,
    make_team_game,
)
from tests.support import (
    assert_same_rows,
    column,
    collect_records,
    unreadable,
)

REMATCH_DATE = later(2)
UPSERT_NAMES_BY_TABLE = {
    PLAYER_GAMES: "upsert_player_games",
    TEAM_GAMES: "upsert_team_games",
    GAMES: "upsert_games",
    PLAYERS: "upsert_players",
    TEAMS: "upsert_teams",
}


def build_responses(folder_of, logs_by_date: dict):
    """Build a responses DataFrame containing the player and team logs for each date."""
    logs = [
        (day, *log)
        for day, logs_by_endpoint in logs_by_date.items()
        for log in logs_by_endpoint.items()
    ]
    rows = [
        make_response(n, endpoint, log_rows, day)
        for n, (day, endpoint, log_rows) in enumerate(logs)
    ]
    return folder_of({RESPONSES: rows}).read(RESPONSES)


def two_day_warehouse(spark, folder_of) -> Warehouse:
    """Bootstrap a warehouse with a valid game and a rematch where one player row has no ID."""
    rematch_logs = make_game_logs("008", REMATCH_DATE, points=20)
    rematch_logs[PLAYER_ENDPOINT].append(make_log_row(REMATCH_DATE, PLAYER_ID=None))
    warehouse = Warehouse.create(spark)
    runs.bootstrap(
        warehouse,
        build_responses(folder_of, {DAY: make_game_logs(), REMATCH_DATE: rematch_logs}),
    )
    return warehouse


def count_table_rows(source) -> list[int]:
    return [source.read(table).count() for table in STORED_TABLES]


@pytest.fixture(scope="module")
def loaded(spark, folder_of) -> Warehouse:
    return two_day_warehouse(spark, folder_of)


def test_bootstrap_populates_every_layer(loaded):
    assert count_table_rows(loaded) == [4, 4, 2, 2, 2, 1, 2]
    assert loaded.read(MANIFEST).count() == 4
    assert column(loaded.read(marts.COMPLETENESS), "status") == ["complete"] * 2
    assert_same_rows(
        collect_records(loaded.read(building.DIM_GAME)),
        collect_records(loaded.read(GAMES)),
    )


def test_gold_views_are_queryable_and_use_only_prior_games(spark, loaded):
    building.register_views(loaded.gold)
    pregame_df = spark.sql("""
        SELECT games_prior_10, avg_points_prior_10, days_rest, is_back_to_back
        FROM mart_player_form JOIN mart_team_schedule_context USING (game_id)
        WHERE player_id = 11 AND team_id = 1 ORDER BY game_id""")
    assert list(map(tuple, pregame_df.collect())) == [
        (0, None, None, 0),
        (1, 30.0, 2, 0),
    ]
    assert spark.table("fact_player_game").dtypes == list(PLAYER_GAMES.types.items())


def test_reports_read_materialized_marts(spark, loaded):
    for report in (
        reports.quality_summary,
        reports.back_to_back_games,
        reports.hottest_players,
    ):
        files = report(spark, loaded).inputFiles()
        assert any("/gold/mart_" in file for file in files)
        assert not any("/stg_" in file for file in files)


def test_reconciliation_report_accounts_for_quarantined_row(spark, loaded):
    report_lines_df = spark.read.text(loaded.read(REPORTS).inputFiles())
    clean_report, rematch_report = map(json.loads, column(report_lines_df, "value"))
    assert (clean_report["status"], rematch_report["status"]) == ("pass", "pass")
    assert rematch_report["bronze"] == {"player_rows": 3, "team_rows": 2}
    assert rematch_report["silver"] == {
        "games": 1,
        "team_games": 2,
        "player_games": 2,
        "rejected": 1,
    }
    first_check = {
        "name": "player_rows_accounted_for",
        "expected": 3,
        "actual": 3,
        "passed": True,
    }
    assert rematch_report["checks"][0] == first_check


def test_rejected_row_references_its_load_run(loaded):
    (reject,) = collect_records(loaded.read(REJECTS))
    (run,) = collect_records(
        loaded.read(RUNS).filter(F.col("run_id") == reject["run_id"])
    )
    assert json.loads(reject["raw_row"])[:2] == ["22025", None]
    assert (run["logical_date"], run["rows_loaded"], run["rows_rejected"]) == (
        REMATCH_DATE,
        9,
        1,
    )
    assert run["started_at"] == reject["rejected_at"] < run["finished_at"]


def test_replay_is_idempotent_except_for_audit_records(spark, folder_of):
    warehouse = two_day_warehouse(spark, folder_of)
    before = {
        table: collect_records(warehouse.read(table)) for table in UPSERT_NAMES_BY_TABLE
    }
    loading.create_tables(warehouse.silver)
    results_df = runs.replay_dates(warehouse, DAY, REMATCH_DATE).orderBy("game_date")
    assert [row.status for row in results_df.collect()] == [
        "success",
        "missing",
        "success",
    ]
    assert count_table_rows(warehouse) == [4, 4, 2, 2, 2, 1, 4]
    for table, rows in before.items():
        assert_same_rows(collect_records(warehouse.read(table)), rows)
    assert column(warehouse.read(REPORTS), "status") == ["pass", "pass"]


def test_correction_is_applied_and_removed_row_fails_reconciliation_for_its_date_only(
    spark, folder_of
):
    warehouse = two_day_warehouse(spark, folder_of)
    corrected_logs = make_game_logs("008", REMATCH_DATE, points=22)
    del corrected_logs[PLAYER_ENDPOINT][1]
    result_df = runs.run_daily_pipeline(
        warehouse,
        REMATCH_DATE,
        build_responses(folder_of, {REMATCH_DATE: corrected_logs}),
    )
    assert tuple(result_df.first()) == (1, "success", 7, 0, "fail", 4, 4, 2)
    assert column(warehouse.read(building.FACT_PLAYER_GAME), "points") == [
        12,
        12,
        22,
        30,
    ]
    assert warehouse.read(REJECTS).isEmpty()

    assert column(
        reconciliation.reconcile_and_report(warehouse.reports, warehouse, DAY), "status"
    ) == ["pass"]
    assert column(warehouse.read(REPORTS), "status") == ["fail", "pass"]


def test_correction_landed_during_load_is_applied_by_next_load(spark, folder_of):
    warehouse = Warehouse.create(spark)

    def run_incremental_load() -> list[str]:
        snapshots_df = warehouse.read(SNAPSHOTS)
        listing = warehouse.list_snapshots()
        return column(
            loading.load_new_snapshots(warehouse.silver, snapshots_df, listing),
            "action",
        )

    with warehouse.bronze.change() as txn:
        land_responses(
            txn, build_responses(folder_of, {DAY: make_game_logs(points=22)})
        )
    with warehouse.bronze.change() as txn:
        land_responses(
            txn, build_responses(folder_of, {DAY: make_game_logs(points=44)})
        )
        assert run_incremental_load() == ["loaded"]
    assert column(warehouse.read(PLAYER_GAMES), "points") == [12, 22]
    assert run_incremental_load() + run_incremental_load() == ["loaded", "skipped"]
    assert column(warehouse.read(PLAYER_GAMES), "points") == [12, 44]


def test_reports_bypass_stale_marts_until_gold_is_refreshed(spark, folder_of):
    warehouse = Warehouse.create(spark)
    building.rebuild(warehouse.gold, warehouse.silver.current())
    initial_version = warehouse.gold.current()
    refreshing.refresh(warehouse.gold, warehouse.silver.current())
    assert warehouse.gold.current() == initial_version

    snapshots_df = folder_of({SNAPSHOTS: snapshots(make_game_logs())}).read(SNAPSHOTS)
    loading.load_snapshots(warehouse.silver, snapshots_df)
    assert not warehouse.holds(marts.COMPLETENESS)
    assert column(reports.monthly_reliability(spark, warehouse), "games") == [1]
    refreshing.refresh(warehouse.gold, warehouse.silver.current())
    assert warehouse.holds(marts.COMPLETENESS)
    assert column(warehouse.read(marts.COMPLETENESS), "games") == [1]


def test_runs_prune_unrelated_date_partitions(spark, folder_of):
    last_year = later(-365)
    warehouse = Warehouse.create(spark)
    logs = [(DAY, "2025-26", *log) for log in make_game_logs().items()]
    logs += [
        (last_year, "2024-25", *log) for log in make_game_logs("old", last_year).items()
    ]
    responses = [
        make_response(n, endpoint, rows, day, season=season)
        for n, (day, season, endpoint, rows) in enumerate(logs)
    ]
    runs.bootstrap(warehouse, folder_of({RESPONSES: responses}).read(RESPONSES))

    def find_last_year_files(table):
        return Path(warehouse.root).glob(
            f"*/{table.name}/**/game_date={last_year}/*.json"
        )

    with unreadable(find_last_year_files(SNAPSHOTS)), unreadable(
        find_last_year_files(REPORTS)
    ):
        with unreadable(find_last_year_files(MANIFEST)):
            assert column(
                runs.run_daily_pipeline(warehouse, DAY), "reconciliation_status"
            ) == ["pass"]
        assert column(runs.replay_dates(warehouse, DAY, DAY), "status") == ["success"]
        assert column(
            runs.rebuild_warehouse(warehouse, "2025-26"), "reconciliation_passed"
        ) == [1]

    before = warehouse.silver.current()
    with pytest.raises(runs.UnknownSeason):
        runs.rebuild_warehouse(warehouse, "1999-00")
    assert warehouse.silver.current() == before


@pytest.mark.parametrize("day", ["01/10/2026", "2026-1-10", "2026-02-30", "20260110"])
def test_malformed_date_raises_before_any_write(spark, tmp_path, day):
    with pytest.raises(ValueError):
        runs.run_daily_pipeline(Warehouse(spark, str(tmp_path)), day)
    with pytest.raises(ValueError):
        queries.run_date(spark, str(tmp_path), day)
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize(
    "failing", [PLAYERS, REJECTS, RUNS], ids=lambda table: table.name
)
def test_failed_load_commits_nothing_and_retries_are_idempotent(
    store, folder_of, monkeypatch, failing
):
    team_only_logs = {TEAM_ENDPOINT: [make_log_row(REMATCH_DATE)]}
    snapshot_rows = [
        *snapshots(make_game_logs()),
        *snapshots(team_only_logs, REMATCH_DATE),
    ]
    snapshots_df = folder_of({SNAPSHOTS: snapshot_rows}).read(SNAPSHOTS)
    write_folder = store_module.write_folder

    def write_or_fail(table, df, path):
        if table is failing:
            raise OSError("disk full")
        write_folder(table, df, path)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store_module, "write_folder", write_or_fail)
        loading.load_new_snapshots(store, snapshots_df)
    assert not any(count_table_rows(store))

    for action in ("loaded", "skipped"):
        retry_results = (
            loading.load_new_snapshots(store, snapshots_df)
            .orderBy("game_date")
            .collect()
        )
        assert [row[2:] for row in retry_results] == [
            (action, 1, 2, 2, 0),
            ("blocked", 0, 0, 0, 0),
        ]


def test_new_rejects_get_unused_ids_when_max_bigint_is_taken(spark, folder_of):
    logs = make_game_logs()
    logs[PLAYER_ENDPOINT] += [None, None]
    existing_rejects = [
        {"reject_id": reject_id, "league_id": 2} for reject_id in (1, 2**63 - 1)
    ]
    folder = folder_of({SNAPSHOTS: snapshots(logs), REJECTS: existing_rejects})
    assert (
        column(replace_quarantine(spark, folder.path), "origin")
        == ["kept"] * 2 + ["new"] * 2
    )


def test_header_normalization_recovers_quarantined_rows(spark, folder_of):
    drifted_snapshots = [
        {**snapshot, "payload": snapshot["payload"].replace('"TOV"', '"to"')}
        for snapshot in snapshots(make_game_logs())
    ]
    warehouse = Warehouse.create(spark).adopt(
        folder_of({SNAPSHOTS: drifted_snapshots}).path
    )
    loading.load_snapshots(warehouse.silver, warehouse.read(SNAPSHOTS))
    assert count_table_rows(warehouse) == [0, 0, 0, 0, 0, 4, 1]
    recovery_df = runs.recover_drifted_rows(
        warehouse, HeaderFix({"TO": "TOV"}, upper_case=True)
    )
    assert column(recovery_df, "recovered") == [2, 2]
    assert count_table_rows(warehouse) == [2, 2, 1, 2, 2, 0, 2]


def test_neutral_flag_migration_is_idempotent_and_reversible(store, folder_of):
    team_games = [
        make_team_game("neutral", team, is_home=0, points=team) for team in (4, 3)
    ]
    team_games += [
        make_team_game("lost", 1),
        make_team_game("lost", 2, is_home=0),
        make_team_game("alone"),
    ]
    games_v1 = migrations.GAMES_V1
    folder = folder_of({GAMES: [make_game("kept")], TEAM_GAMES: team_games})
    store.adopt(folder.path, [games_v1, TEAM_GAMES])
    assert migrations.get_schema_version(store.current()) == 1

    backfilled_game = make_game(
        "neutral", 4, 3, home_points=4, away_points=3, is_neutral=1
    )
    for _ in range(2):
        migrations.add_neutral_flag(store, "2025-26")
        assert migrations.get_schema_version(store.current()) == 2
        assert_same_rows(
            collect_records(store.read(GAMES)), [make_game("kept"), backfilled_game]
        )

    migrations.drop_neutral_flag(store)
    assert migrations.get_schema_version(store.current()) == 1
    assert column(store.read(games_v1), "game_id") == ["kept", "neutral"]
