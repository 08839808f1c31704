"""Test quality checks and repairs against hand-computed results for ties, nulls and boundaries."""

from datetime import date

from courtlake.bronze.queries import backfill_calendar
from courtlake.gold.queries import refresh_gold
from courtlake.plans.queries import repair_failed_days, verify_season_rebuild
from courtlake.quality import queries
from courtlake.schemas import (
    ENDPOINTS,
    GAMES,
    MANIFEST,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    PLAYERS,
    REJECTS,
    RESPONSES,
    RUNS,
    SNAPSHOTS,
    TEAM_ENDPOINT,
    TEAM_GAMES,
    TEAMS,
)
from tests.builders import (
    DAY,
    make_game,
    make_game_logs,
    later,
    make_log_row,
    make_load_run,
    make_manifest_entry,
    morning_after,
    make_player,
    make_player_game,
    make_reject,
    make_response,
    snapshots,
    make_team_game,
)


def test_backfill_calendar(answer):
    manifest = [make_manifest_entry(0, TEAM_ENDPOINT)]
    manifest += [
        make_manifest_entry(n, endpoint, day=later(n))
        for n in (2, 3, 4)
        for endpoint in ENDPOINTS
    ]
    runs = [
        make_load_run(later(2), status="failed"),
        make_load_run(later(3), -0.001),
        make_load_run(later(4)),
    ]
    calendar = answer(backfill_calendar, {MANIFEST: manifest, RUNS: runs})
    assert [(row[2], row[5]) for row in calendar] == [
        ("01/10/2026", "one_endpoint"),
        ("01/11/2026", "not_fetched"),
        ("01/12/2026", "not_loaded"),
        ("01/13/2026", "stale"),
        ("01/14/2026", "current"),
    ]


def test_reconciliation_triage(answer):
    record_counts = [2, 2, 2, 0, 9]
    manifest = [
        make_manifest_entry(n, PLAYER_ENDPOINT, count, later(n))
        for n, count in enumerate(record_counts)
    ]
    tables = {
        MANIFEST: [*manifest, make_manifest_entry(5, PLAYER_ENDPOINT, 2, later(4))],
        PLAYER_GAMES: [make_player_game(str(n), day=later(n)) for n in range(5)],
        REJECTS: [
            make_reject(TEAM_ENDPOINT, later(2)),
            make_reject(PLAYER_ENDPOINT, later(4)),
        ],
        RUNS: [
            make_load_run(later(1), -1),
            make_load_run(later(2)),
            make_load_run(later(3)),
        ],
    }
    assert [row[3:] for row in answer(queries.reconciliation_triage, tables)] == [
        (2, 1, 0, 1, "never_loaded"),
        (2, 1, 0, 1, "stale_load"),
        (2, 1, 0, 1, "rows_lost"),
        (0, 1, 0, -1, "surplus_rows"),
    ]


def test_reject_spikes(answer):
    daily_counts = [(50, 5), (0, 3), (50, 15), (4, 4), (6, 5)]
    manifest = [
        make_manifest_entry(n, TEAM_ENDPOINT, record_count, later(n))
        for n, (record_count, _) in enumerate(daily_counts)
    ]
    rejects = [
        make_reject(day=later(n))
        for n, (_, reject_count) in enumerate(daily_counts)
        for _ in range(reject_count)
    ]
    rejects.append(make_reject(day=None))
    assert answer(queries.reject_spikes, {MANIFEST: manifest, REJECTS: rejects}) == [
        (1, DAY, 50, 5, 0.1, None, False),
        (1, later(2), 50, 15, 0.3, 0.1, False),
        (1, later(3), 4, 4, 1.0, 0.2, False),
        (1, later(4), 6, 5, 5 / 6, 24 / 104, True),
    ]


def test_grain_violations(answer):
    logs = make_game_logs()
    logs[PLAYER_ENDPOINT] += [
        make_log_row(PLAYER_ID=11),
        make_log_row(PLAYER_ID=21, PTS=-1),
    ]
    next_day_snapshots = snapshots(
        {PLAYER_ENDPOINT: [], TEAM_ENDPOINT: [make_log_row(TEAM_ID=2)]}, later(1)
    )
    team_games = [
        make_team_game("007", 1),
        make_team_game("007", 2),
        make_team_game("7"),
    ]
    tables = {SNAPSHOTS: snapshots(logs) + next_day_snapshots, TEAM_GAMES: team_games}
    assert answer(queries.grain_violations, tables) == [
        ("player_key", "007", "11", 2),
        ("team_key", "007", "2", 2),
        ("two_team_rows", "7", "", 1),
    ]


def test_orphan_references(answer):
    tables = {
        GAMES: [make_game("007")],
        PLAYER_GAMES: [make_player_game("7"), make_player_game("7", 12)],
        TEAM_GAMES: [make_team_game("007", 3)],
        PLAYERS: [make_player(11), make_player(13, team_id=4)],
        TEAMS: [{"team_id": 1}],
    }
    assert answer(queries.orphan_references, tables) == [
        ("dim_player.team_id", "4", 1),
        ("stg_game.away_team_id", "2", 1),
        ("stg_player_game.game_id", "7", 2),
        ("stg_player_game.player_id", "12", 1),
        ("stg_team_game.team_id", "3", 1),
    ]


def test_box_score_mismatches(answer):
    team_games = [
        make_team_game("a", points=5, reb=2),
        make_team_game("empty", points=0, ast=-1),
    ]
    player_games = [
        make_player_game("a", points=None),
        make_player_game("a", 12, later(1), points=3),
    ]
    assert answer(
        queries.box_score_mismatches,
        {TEAM_GAMES: team_games, PLAYER_GAMES: player_games},
    ) == [
        ("a", 1, "points", 5, 3, 2, 2, 1),
        ("empty", 1, "ast", -1, 0, -1, 0, 0),
    ]


def test_withdrawn_player_rows(answer):
    logs = {
        PLAYER_ENDPOINT: [make_log_row(PLAYER_ID=1), make_log_row(PLAYER_ID=2, PTS=-1)],
        TEAM_ENDPOINT: [],
    }
    next_day_logs = {
        PLAYER_ENDPOINT: [make_log_row(later(1), PLAYER_ID=3)],
        TEAM_ENDPOINT: [],
    }
    snapshot_rows = snapshots(logs) + snapshots(next_day_logs, later(1))
    snapshot_rows += snapshots({PLAYER_ENDPOINT: []}, later(2))
    player_games = [
        *(make_player_game("007", n) for n in (1, 2, 3, 4)),
        make_player_game("007", 5, later(2)),
    ]
    assert answer(
        queries.withdrawn_player_rows,
        {SNAPSHOTS: snapshot_rows, PLAYER_GAMES: player_games},
    ) == [
        ("007", player_id, 1, DAY, 1, 1, snapshot_rows[0]["file_path"])
        for player_id in (2, 4)
    ]


def test_stale_player_teams(answer):
    team_by_game = {"9": 7, "10": 8}
    player_games = [
        make_player_game(g, n, team_id=team)
        for n in (1, 2, 3, 4)
        for g, team in team_by_game.items()
    ]
    players = [
        make_player(1, team_id=7),
        make_player(2, team_id=8),
        make_player(3),
        make_player(5),
    ]
    assert answer(
        queries.stale_player_teams, {PLAYER_GAMES: player_games, PLAYERS: players}
    ) == [
        (2, 8, 7, "9", DAY),
        (3, None, 7, "9", DAY),
    ]


def test_run_audit_summary(answer):
    runs = [
        make_load_run(
            DAY, 0, finished_at=morning_after(DAY, 1), rows_loaded=100, rows_rejected=9
        ),
        make_load_run(DAY, 5, finished_at=morning_after(DAY, 4.75), rows_loaded=7),
        make_load_run(DAY, 9, status="failed", rows_loaded=1),
        make_load_run(later(22), status="running", finished_at=None),
    ]
    assert answer(queries.run_audit_summary, {RUNS: runs}) == [
        (1, date(2026, 1, 1), 3, 2, 1, 0, 1, 1, 7, 0, 22.5),
        (1, date(2026, 2, 1), 1, 0, 0, 1, 0, 0, 0, 0, None),
    ]


def test_misdated_rows(answer):
    rows = [
        make_log_row(),
        make_log_row(later(1)),
        make_log_row(later(1)),
        make_log_row(later(2), PTS=-1),
    ]
    snapshot_rows = snapshots({PLAYER_ENDPOINT: rows, TEAM_ENDPOINT: []})
    snapshot_rows += snapshots({PLAYER_ENDPOINT: rows}, later(5))
    misdated = answer(queries.misdated_rows, {SNAPSHOTS: snapshot_rows})
    assert misdated == [(1, DAY, PLAYER_ENDPOINT, later(1), 2)]


def test_result_conflicts(answer):
    team_games = [
        make_team_game("a", 1, plus_minus=8.0),
        make_team_game("a", 2, plus_minus=-7.0),
    ]
    team_games += [
        make_team_game("b", 1, win=None),
        make_team_game("unscored", 1, win=None),
    ]
    games = [make_game("a"), make_game("b"), make_game("unscored", home_points=None)]
    assert answer(queries.result_conflicts, {GAMES: games, TEAM_GAMES: team_games}) == [
        ("a", 2, -8, 1, -7.0, False, True, True),
        ("b", 1, 8, None, None, True, False, False),
    ]


def test_stat_coverage(answer):
    player_games = [make_player_game("a", blk=0), make_player_game("b", blk=None)]
    assert answer(
        queries.stat_coverage, {PLAYER_GAMES: player_games}, "known_share < 1"
    ) == [
        (1, "blk", 2, 1, 0.5),
        (1, "plus_minus", 2, 0, 0.0),
    ]


def test_repair_failed_days(answer):
    misdated_logs = make_game_logs("b", later(1))
    misdated_logs[PLAYER_ENDPOINT][0]["GAME_DATE"] = str(later(9))
    late_responses = [
        make_response(n, *log, later(1)) for n, log in enumerate(misdated_logs.items())
    ]
    not_due_response = make_response(8, TEAM_ENDPOINT, [], later(5))
    tables = {
        MANIFEST: [
            make_manifest_entry(n, e, 2, later(n)) for n in range(3) for e in ENDPOINTS
        ],
        SNAPSHOTS: snapshots(make_game_logs()),
        RESPONSES: [
            *late_responses,
            make_response(7, TEAM_ENDPOINT, "{"),
            not_due_response,
        ],
    }
    player_check = "player_rows_accounted_for"
    team_check = "team_rows_accounted_for"
    assert answer(repair_failed_days, tables) == [
        (1, DAY, "replayed", [player_check, team_check], [], True),
        (1, later(1), "reingested", [player_check, team_check], [player_check], False),
        (
            1,
            later(2),
            "blocked",
            [player_check, team_check],
            [player_check, team_check],
            False,
        ),
        (1, later(9), "not_due", [], [player_check, team_check], False),
    ]


def test_verify_season_rebuild(answer):
    logs = {
        PLAYER_ENDPOINT: [make_log_row(PLAYER_ID=n) for n in (1, 2, 3)],
        TEAM_ENDPOINT: [],
    }
    player_games = [
        make_player_game("007", 1, plus_minus=1 + 1e-10),
        make_player_game("007", 2, later(1)),
    ]
    player_games += [make_player_game("007", 4), make_player_game("007", 5, later(1))]
    assert answer(
        verify_season_rebuild, {SNAPSHOTS: snapshots(logs), PLAYER_GAMES: player_games}
    ) == [
        ("stg_player_game", "007", "2", 1, DAY, "changed", ["game_date", "plus_minus"]),
        ("stg_player_game", "007", "3", 1, DAY, "only_rebuilt", []),
        ("stg_player_game", "007", "4", 1, DAY, "only_stored", []),
    ]


def test_refresh_gold(answer):
    redated_logs = {
        PLAYER_ENDPOINT: [make_log_row(PLAYER_ID=11, PTS=5)],
        TEAM_ENDPOINT: [make_log_row(GAME_ID="old")],
    }
    player_games = [
        make_player_game("007", day=later(1)),
        make_player_game("008", day=later(2)),
    ]
    tables = {
        SNAPSHOTS: snapshots(redated_logs),
        PLAYER_GAMES: player_games,
        GAMES: [make_game("old", day=later(-1))],
    }
    assert answer(refresh_gold, tables, "table_name RLIKE 'player|completeness'") == [
        ("dim_player", "all", 1, 1, 0, 0),
        ("fact_player_game", "2026-01-10", 1, 1, 0, 0),
        ("fact_player_game", "2026-01-11", 0, 0, 1, 0),
        ("fact_player_game", "2026-01-12", 1, 0, 0, 0),
        ("mart_data_completeness", "2026-01-09", 1, 0, 0, 1),
        ("mart_player_form", "2026-01-10", 1, 1, 0, 0),
        ("mart_player_form", "2026-01-11", 0, 0, 1, 0),
        ("mart_player_form", "2026-01-12", 1, 0, 0, 1),
    ]
