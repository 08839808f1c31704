"""Tests for payload and cell parsing. The edge-case and corrupted inputs are synthetic."""

import json
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from courtlake.bronze import documents
from courtlake.bronze.snapshots import extract_raw_rows
from courtlake.schemas import PLAYER_ENDPOINT, SNAPSHOTS, TEAM_ENDPOINT
from courtlake.silver import parsing, queries
from tests.builders import (
    PLAYER_HEADERS,
    make_game_logs,
    make_log_row,
    payload,
    make_snapshot,
    snapshots,
)
from tests.support import collect_records

UNREADABLE = "unreadable"

CELL_CASES_BY_FIELD = {
    ("MIN", "minutes"): [
        *[
            ("36:20", 36.33),
            ("05:00", 5.0),
            ("12:75", 13.25),
            ("0:01", 0.02),
            (240, 240.0),
        ],
        *[(" 7.125 ", 7.125), (None, None), ("", None)],
        *[
            (cell, UNREADABLE)
            for cell in ("0:31:07", "12:", "-1:30", "DNP", "12:30\n", True)
        ],
    ],
    ("REB", "reb"): [
        *[
            (7, 7),
            (7.75, 7),
            (-7.75, -7),
            (1e2, 100),
            (2**31 - 1, 2**31 - 1),
            (None, None),
        ],
        *[(cell, 7) for cell in (" 7 ", "+7", "07")],
        *[
            (cell, UNREADABLE)
            for cell in ("4.5", "", "1e2", "\t7", "٧", "null", 2**31, 1e30, [7])
        ],
    ],
    ("TEAM_ID", "team_id"): [
        *[
            (2**63 - 1, 2**63 - 1),
            ("7000000001", 7000000001),
            (7000000001.0, 7000000001),
        ],
        *[(cell, UNREADABLE) for cell in (None, 2**63, "T-1", False)],
    ],
    ("PLUS_MINUS", "plus_minus"): [
        *[(9, 9.0), (-0.5, -0.5), ("+4", 4.0), ("-3.0", -3.0), (None, None)],
        *[(cell, UNREADABLE) for cell in ("", ".5", "5.", "NaN", "1d", True, {})],
    ],
    ("GAME_DATE", "game_date"): [
        *[(cell, date(2026, 1, 9)) for cell in ("2026-01-09", "2026-1-9")],
        *[(cell, date(2026, 1, 9)) for cell in ("01/09/2026", "1/9/2026")],
        *[(cell, date(2026, 1, 9)) for cell in ("JAN 09, 2026", "jan 9, 2026")],
        *[(cell, UNREADABLE) for cell in ("2026-02-30", "13/01/2026", "FOO 09, 2026")],
        *[(cell, UNREADABLE) for cell in ("2026", "", None)],
        *[
            (cell, UNREADABLE)
            for cell in ("2026-01-09T00:00", " 2026-01-09", "9.1.2026", 20260109)
        ],
    ],
    ("TEAM_NAME", "team_name"): [
        *[
            (text, text)
            for text in ("007", " Pad ", "", "null", 'a "b", c\\', "x,[y]{", "é\n🏀")
        ],
        *[
            (22500641, "22500641"),
            (7.0, "7.0"),
            (22500641.0, "22500641.0"),
            (None, None),
        ],
        *[(cell, UNREADABLE) for cell in (True, ["a"], {"a": 1})],
    ],
}
CELL_CASES = [
    (*field, *case) for field, cases in CELL_CASES_BY_FIELD.items() for case in cases
]

VALID_PAYLOAD = payload(["A"], [[1], [2]])
# Each case is (payload, is_complete, readable, record_count).
PAYLOAD_CASES = [
    (VALID_PAYLOAD, True, True, 2),
    (f" \n{VALID_PAYLOAD}\n", True, True, 2),
    (payload([], []), True, True, 0),
    (
        payload(["A"], [None, "x", 5], ({"rowSet": [[1]]}, 5, {"rowSet": 3})),
        True,
        True,
        4,
    ),
    ('{"resultSets": [{"headers": "A", "rowSet": [[1]]}]}', True, False, 1),
    ('{"resultSets": [null, {"headers": [], "rowSet": [[1]]}]}', True, False, 1),
    ('{"resultSets": {"headers": [], "rowSet": [[1]]}}', True, False, 0),
    ('{"message": "busy"}', True, False, 0),
    ("{}", True, False, 0),
    ('{"error": "[503] busy", "error": "retry"}', True, False, 0),
    (
        '{"a": 1, "a": 2, "resultSets": [{"headers": ["[A"], "rowSet": [["[TBD]"]]}]}',
        True,
        True,
        1,
    ),
    (
        '{"resultSets": [{"headers": {"A": []}, "rowSet": [1]}, [{"rowSet": [2]}]]}',
        True,
        False,
        1,
    ),
    (json.dumps({"resultSets": ['{"headers": [], "rowSet": [[1]]}']}), True, False, 0),
    ('{"long": %s.5}' % ("7" * 5000), True, False, 0),
    *[
        (text, False, False, 0)
        for text in ("{1.5: 2}", '{"a": 01.5}', '{"resource": [1,,2]}')
    ],
    *[
        (text, False, False, 0)
        for text in ('{"a": NaN}', '{"a": "b 1.5}', json.dumps(VALID_PAYLOAD))
    ],
    *[
        (VALID_PAYLOAD + suffix, False, False, 0)
        for suffix in ("x", "]", "]}", VALID_PAYLOAD, "," + VALID_PAYLOAD)
    ],
    *[
        (text, False, False, 0)
        for text in (
            VALID_PAYLOAD[:-1],
            f"[{VALID_PAYLOAD}]",
            "",
            "null",
            "7",
            "{'a': 1}",
        )
    ],
]

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**63 - 1)
    | st.floats(-1e12, 1e12)
    | st.text('ab ,[]{}"\\\n:é🏀', max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text("k,", max_size=2), children),
    max_leaves=4,
)


def parse_payload_rows(folder_of, endpoint: str, content) -> list[dict]:
    snapshots_df = folder_of({SNAPSHOTS: [make_snapshot(endpoint, content)]}).read(
        SNAPSHOTS
    )
    return collect_records(parsing.parse_snapshots(snapshots_df).orderBy("row_no"))


@pytest.fixture(scope="module")
def read_cells(folder_of) -> list[dict]:
    log_rows = [make_log_row(**{header: cell}) for header, _, cell, _ in CELL_CASES]
    return parse_payload_rows(folder_of, PLAYER_ENDPOINT, log_rows)


@pytest.mark.parametrize(
    "number", range(len(CELL_CASES)), ids=lambda n: ascii(CELL_CASES[n][::2])
)
def test_parses_only_supported_cell_formats(read_cells, number):
    header, column, _, expected = CELL_CASES[number]
    row = read_cells[number]
    if expected is UNREADABLE:
        assert row["reason"] == "malformed row"
        assert row["detail"].startswith(f"{header} cannot be ")
    else:
        assert (row["reason"], row[column]) == (None, expected)


def test_complete_payload_must_be_single_valid_json_object(folder_of):
    snapshot_rows = [
        make_snapshot(TEAM_ENDPOINT, case[0], version=n)
        for n, case in enumerate(PAYLOAD_CASES)
    ]
    metrics_df = documents.add_payload_metrics(
        folder_of({SNAPSHOTS: snapshot_rows}).read(SNAPSHOTS)
    )
    documents_df = documents.open_documents(metrics_df).orderBy("file_path")
    actual = documents_df.select(
        "payload", "is_complete", "readable", "record_count"
    ).collect()
    assert [tuple(row) for row in actual] == PAYLOAD_CASES


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.lists(JSON_VALUES, max_size=4) | JSON_VALUES, min_size=25, max_size=40)
)
def test_explode_preserves_arbitrary_rows_and_cells(folder_of, rows):
    headers = ["A", "B", "C"]
    payloads = [
        json.dumps({"resultSets": [{"headers": headers, "rowSet": [row]}]})
        for row in rows
    ]
    snapshot_rows = [
        make_snapshot(TEAM_ENDPOINT, text, version=n) for n, text in enumerate(payloads)
    ]
    documents_df = documents.open_documents(
        folder_of({SNAPSHOTS: snapshot_rows}).read(SNAPSHOTS)
    )
    exploded_rows = sorted(
        collect_records(documents.explode_raw_rows(documents_df, headers)),
        key=lambda row: row["file_path"],
    )
    for row, actual in zip(rows, exploded_rows, strict=True):
        assert json.loads(actual["raw_row"]) == row
        cells = [actual[documents.cell(header)] for header in headers]
        decoded_cells = [json.loads(cell) for cell in cells if cell is not None]
        assert decoded_cells == (row[:3] if isinstance(row, list) else [])


NUMERIC_LITERAL_CASES = [
    *[
        ("GAME_ID", text, text)
        for text in ("22500641.0", "12.50", "1e3", "-0", "0." + "1" * 50)
    ],
    ("PLAYER_ID", "9007199254740993.0", 9007199254740993),
    ("PLAYER_ID", "9.0071992547409939E15", 9007199254740993),
    ("PLAYER_ID", "-9223372036854775808.9", -(2**63)),
    ("PLAYER_ID", "1e-999999999", 0),
    *[("PLAYER_ID", text, None) for text in ("9223372036854775808.0", "1e400")],
]


@pytest.mark.parametrize(
    "stray", [[], [7], ["[1]", {"a": 1}]], ids=["none", "number", "others"]
)
def test_preserves_numeric_literals_regardless_of_other_rows(folder_of, stray):
    log_rows = [
        make_log_row(**{header: f"<{text}>"})
        for header, text, _ in NUMERIC_LITERAL_CASES
    ]
    nested_rows = [{**row, "WL": [1, 2]} for row in log_rows]
    text = (
        payload(PLAYER_HEADERS, log_rows + nested_rows + stray)
        .replace('"<', "")
        .replace('>"', "")
    )
    actual = parse_payload_rows(folder_of, PLAYER_ENDPOINT, text)
    assert len(actual) == 2 * len(log_rows) + len(stray)
    for (header, literal, expected), row in zip(2 * NUMERIC_LITERAL_CASES, actual):
        assert row[header.lower()] == expected
        assert expected is not None or f",{literal}," in row["raw_row"]


def test_attributes_rejected_row_to_first_invalid_cell(spark, folder_of):
    player_rows = [
        make_log_row(PLAYER_ID="x", GAME_ID=None),
        make_log_row(GAME_ID=""),
        make_log_row(PTS=-1, PLAYER_NAME=None),
    ]
    player_rows += [
        make_log_row(PTS=""),
        make_log_row(MIN="x", AST="x"),
        make_log_row(MIN="x"),
        ["22025"],
        7,
        make_log_row(),
    ]
    team_payload = payload(
        [name for name in PLAYER_HEADERS if name != "TOV"],
        [make_log_row(), make_log_row(WL=[])],
    )
    folder = folder_of(
        {
            SNAPSHOTS: snapshots(
                {PLAYER_ENDPOINT: player_rows, TEAM_ENDPOINT: team_payload}
            )
        }
    )
    reject_counts_df = queries.rejects_by_header(spark, folder).select(
        "header", "fault", "rejected"
    )
    assert sorted(reject_counts_df.collect()) == [
        ("GAME_ID", "blank", 1),
        ("MIN", "unreadable", 2),
        ("PLAYER_ID", "no_cell", 2),
        ("PLAYER_ID", "unreadable", 1),
        ("PTS", "blank", 1),
        ("PTS", "negative", 1),
        ("TOV", "no_header", 1),
        ("WL", "unreadable", 1),
    ]


def test_first_failed_check_sets_rejection_reason(folder_of):
    missing_key_reason = "missing PLAYER_ID or GAME_ID"
    cases = [
        (make_log_row(), None),
        (make_log_row(PLAYER_ID=None, PTS=-1), missing_key_reason),
        (make_log_row(GAME_ID=""), missing_key_reason),
        (make_log_row(PTS="-04", REB="x"), "negative points: -4"),
        (make_log_row(PTS=-0.5, AST=-2, TEAM_ABBREVIATION=None, WL=[1]), None),
        (make_log_row(PLAYER_NAME=None), "malformed row"),
        (make_log_row(MIN="x" * 500), "malformed row"),
        (["22025", None], "malformed row"),
        (None, "malformed row"),
    ]
    actual = parse_payload_rows(folder_of, PLAYER_ENDPOINT, [row for row, _ in cases])
    assert [row["reason"] for row in actual] == [reason for _, reason in cases]
    assert [row["raw_row"] for row in actual[-2:]] == ['["22025",null]', "null"]
    assert max(len(row["detail"] or "") for row in actual) == parsing.MAX_DETAIL_LENGTH


def test_team_rows_derive_home_and_win_flags_and_allow_negative_points(folder_of):
    log_rows = [
        make_log_row(MATCHUP="OTT vs. ELK", WL="W", PTS=-1, MIN="ignored"),
        make_log_row(MATCHUP="ELK @ OTT", WL="L"),
        make_log_row(MATCHUP="OTT VS. ELK", WL="w"),
        make_log_row(MATCHUP=None, WL=None),
        make_log_row(TEAM_ID=None),
    ]
    actual = parse_payload_rows(folder_of, TEAM_ENDPOINT, log_rows)
    assert [row["is_home"] for row in actual[:4]] == [1, 0, 0, 0]
    assert [row["win"] for row in actual[:4]] == [1, 0, 0, None]
    assert [row["reason"] for row in actual] == [None] * 4 + [
        "missing GAME_ID or TEAM_ID"
    ]


def test_maps_cells_by_last_occurrence_of_header(folder_of):
    reordered_payload = payload(
        [*reversed(PLAYER_HEADERS), "SECOND"], [make_log_row(PTS=5, SECOND=9, REB=3)]
    )
    (row,) = parse_payload_rows(
        folder_of, PLAYER_ENDPOINT, reordered_payload.replace("SECOND", "PTS")
    )
    assert (row["points"], row["reb"], row["reason"]) == (9, 3, None)


def test_rejects_all_rows_when_header_is_missing(folder_of):
    headers = [header for header in PLAYER_HEADERS if header != "TOV"]
    actual = parse_payload_rows(
        folder_of, PLAYER_ENDPOINT, payload(headers, [make_log_row(), make_log_row()])
    )
    assert [row["detail"] for row in actual] == ["TOV is absent"] * 2


def test_pairs_team_rows_into_games_regardless_of_order(spark, folder_of):
    logs = make_game_logs("normal")
    neutral_site_rows = [
        make_log_row(TEAM_ID=team_id, MATCHUP="A @ B", PTS=team_id)
        for team_id in (3, 4)
    ]
    logs[TEAM_ENDPOINT] += [
        *[{**row, "GAME_ID": "neutral"} for row in neutral_site_rows],
        *[{**row, "GAME_ID": "reversed"} for row in reversed(neutral_site_rows)],
        *[
            make_log_row(GAME_ID="three at home", TEAM_ID=team_id)
            for team_id in (5, 6, 7)
        ],
        make_log_row(GAME_ID="alone"),
    ]
    games_df = queries.derive_games(spark, folder_of({SNAPSHOTS: snapshots(logs)}))
    actual_df = games_df.select(
        "game_id", "home_team_id", "home_points", "away_points", "is_neutral"
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        ("neutral", 4, 4, 3, 1),
        ("normal", 1, 88, 80, 0),
        ("reversed", 4, 4, 3, 1),
    ]
