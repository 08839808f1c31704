"""Data quality checks against hand-computed results. The malformed inputs are synthetic."""

from courtlake.quality import queries
from courtlake.schemas import (
    GAMES,
    MANIFEST,
    PLAYER_ENDPOINT,
    PLAYER_GAMES,
    REJECTS,
    SNAPSHOTS,
    TEAM_ENDPOINT,
    TEAM_GAMES,
)
from tests.builders import (
    DAY,
    PLAYER_HEADERS,
    TEAM_HEADERS,
    make_game,
    make_log_row,
    morning_after,
    payload,
    make_player_game,
    make_snapshot,
    make_team_game,
)


def test_reconciliation_counts_rejects_toward_player_rows_only(spark, folder_of):
    rejected_endpoints = {1: PLAYER_ENDPOINT, 2: TEAM_ENDPOINT}
    leagues = (1, 2, 3)
    date_fields = {"game_date": DAY, "ingested_at": morning_after(DAY)}
    manifest = [
        {
            **date_fields,
            "league_id": league,
            "endpoint": endpoint,
            "record_count": row_count + (endpoint == rejected_endpoint),
        }
        for league, rejected_endpoint in rejected_endpoints.items()
        for endpoint, row_count in ((PLAYER_ENDPOINT, 1), (TEAM_ENDPOINT, 2))
    ]
    tables = {
        MANIFEST: manifest,
        REJECTS: [
            {**date_fields, "league_id": n, "endpoint": endpoint}
            for n, endpoint in rejected_endpoints.items()
        ],
        GAMES: [make_game(str(n), league_id=n) for n in leagues],
        TEAM_GAMES: [
            make_team_game(str(n), team, league_id=n)
            for n in leagues
            for team in (1, 2)
        ],
        PLAYER_GAMES: [make_player_game(str(n), league_id=n) for n in leagues],
    }
    failed_checks_df = queries.failed_reconciliation_checks(
        spark, folder_of(tables), DAY
    ).drop("game_date")
    assert sorted(failed_checks_df.collect()) == [
        (2, "player_rows_accounted_for", 1, 2),
        (2, "team_rows_accounted_for", 3, 2),
        (3, "player_rows_accounted_for", None, 1),
        (3, "team_rows_accounted_for", None, 2),
    ]


def test_header_drift_ignores_order_and_null_names(spark, folder_of):
    drifted_headers = [name for name in TEAM_HEADERS if name not in ("MIN", "TOV")] + [
        "tov",
        "PTS",
        None,
    ]
    snapshot_rows = [
        make_snapshot(TEAM_ENDPOINT, payload(drifted_headers, [])),
        make_snapshot(TEAM_ENDPOINT, "cut off", version=1),
        make_snapshot(PLAYER_ENDPOINT, payload([None, *reversed(PLAYER_HEADERS)], [])),
    ]
    drift_df = queries.header_drift(spark, folder_of({SNAPSHOTS: snapshot_rows}))
    assert sorted(
        drift_df.select("header", "drift", "rejects_all", "is_latest").collect()
    ) == [
        ("MIN", "missing", False, False),
        ("PTS", "repeated", False, False),
        ("TOV", "missing", True, False),
        ("tov", "unexpected", False, False),
    ]


def test_snapshot_corrections_ignore_formatting_differences(spark, folder_of):
    original_rows = [
        make_log_row(PLAYER_ID=1, PLUS_MINUS=0.0),
        make_log_row(PLAYER_ID=2),
        make_log_row(PLAYER_ID=3),
    ]
    reformatted_row = make_log_row(
        PLAYER_ID="1", PLUS_MINUS="-0", MIN=30, PTS="01", GAME_DATE="01/10/2026"
    )
    updated_rows = [
        reformatted_row,
        make_log_row(PLAYER_ID=2),
        make_log_row(PLAYER_ID=2, PTS=5, AST=None),
        make_log_row(PLAYER_ID=4),
    ]
    versions = enumerate([original_rows, "cut off", updated_rows, updated_rows])
    snapshot_rows = [
        make_snapshot(PLAYER_ENDPOINT, content, version=n) for n, content in versions
    ]
    corrections_df = queries.snapshot_corrections(
        spark, folder_of({SNAPSHOTS: snapshot_rows})
    )
    assert sorted(corrections_df.drop("file_path", "game_id").collect()) == [
        (2, "changed", ["ast", "points"], 1, 5),
        (3, "removed", [], 1, None),
        (4, "added", [], None, 1),
    ]
