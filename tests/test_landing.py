"""Tests for bronze ingestion. The truncated and error payloads are synthetic."""

import hashlib
import json
import os
from datetime import UTC
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from courtlake.bronze import manifest, queries, retrieval, seasons
from courtlake.bronze.landing import REJECTED_RESPONSES, land_responses
from courtlake.bronze.snapshots import get_latest_documents
from courtlake.schemas import (
    ENDPOINTS,
    FLAT_MANIFEST,
    MANIFEST,
    PLAYER_ENDPOINT,
    RESPONSES,
    SNAPSHOTS,
    TEAM_ENDPOINT,
)
from courtlake.sources.recordings import read_responses
from courtlake.sources.tables import read_folder
from tests.builders import (
    DAY,
    PLAYER_HEADERS,
    later,
    make_log_row,
    morning_after,
    payload,
    make_response,
    make_snapshot,
)
from tests.support import column, collect_records


def run_landing_job(store, folder_of, responses: list[dict], job=land_responses):
    with store.change() as transaction:
        return job(transaction, folder_of({RESPONSES: responses}).read(RESPONSES))


def read_snapshot_files(store) -> dict[Path, bytes]:
    return {
        file: file.read_bytes()
        for file in Path(store.root, SNAPSHOTS.name).rglob("*.json")
    }


def test_lands_payload_unchanged_with_manifest_entry(store, folder_of):
    text = '{ "resultSets" :\r\n[{"rowSet": [["Zoë 🏀\\u00e9"], [1.50]]}, {"rowSet": [null]}] }\n'
    run_landing_job(store, folder_of, [make_response(1, PLAYER_ENDPOINT, text)] * 3)

    (snapshot,), (entry,) = collect_records(store.read(SNAPSHOTS)), collect_records(
        store.read(MANIFEST)
    )
    assert snapshot["payload"] == text
    assert entry["file_path"] == snapshot["file_path"]
    assert entry["sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert (entry["byte_count"], entry["record_count"]) == (len(text.encode()), 3)
    (file,) = read_snapshot_files(store)
    assert file.match(f"season=2025-26/endpoint={PLAYER_ENDPOINT}/game_date={DAY}/*")


def test_large_payload_can_be_read_back(store, folder_of):
    text = payload(
        PLAYER_HEADERS,
        [make_log_row(TEAM_NAME="x" * 21_000_000, PLAYER_NAME="[TBD]"), 7],
    )
    run_landing_job(store, folder_of, [make_response(1, PLAYER_ENDPOINT, text)])
    assert store.read(SNAPSHOTS).selectExpr("length(payload)").first()[0] == len(text)


def test_quarantines_incomplete_responses(store, folder_of):
    payloads = [None, '{"resultSets": [', "[]", '{"message": "busy"}']
    responses = [
        make_response(n, TEAM_ENDPOINT, text) for n, text in enumerate(payloads)
    ]
    results_df = run_landing_job(store, folder_of, responses)
    assert column(results_df.filter("landed"), "response_id") == [3]
    assert column(store.read(REJECTED_RESPONSES), "response_id") == [0, 1, 2]
    assert column(store.read(MANIFEST), "record_count") == [0]


def test_later_landing_supersedes_snapshots_without_modifying_them(store, folder_of):
    def make_team_response(response_id: int, row_count: int, minutes: float) -> dict:
        fetched_at = morning_after(DAY, minutes)
        return make_response(
            response_id,
            TEAM_ENDPOINT,
            [make_log_row()] * row_count,
            fetched_at=fetched_at,
        )

    def get_latest_record_counts() -> list[int]:
        documents_df = get_latest_documents(store.read(SNAPSHOTS)).filter(
            "file_path IS NOT NULL"
        )
        entries_df = manifest.get_latest_entries(store.read(MANIFEST))
        return column(documents_df, "document.record_count") + column(
            entries_df, "record_count"
        )

    run_landing_job(
        store,
        folder_of,
        [
            make_team_response(30, 1, 9),
            make_team_response(9, 2, 9.001),
            make_team_response(10, 3, 9.001),
        ],
    )
    assert get_latest_record_counts() == [3, 3]
    original_files = read_snapshot_files(store)
    run_landing_job(store, folder_of, [make_team_response(1, 4, 0)])
    assert get_latest_record_counts() == [4, 4]
    assert original_files.items() < read_snapshot_files(store).items()


def test_modified_snapshot_fails_checksum_verification(store, folder_of):
    run_landing_job(
        store,
        folder_of,
        [make_response(n, TEAM_ENDPOINT, [make_log_row(PTS=80 + n)]) for n in (1, 2)],
    )
    snapshots_df = store.read(SNAPSHOTS)
    modified_df = snapshots_df.selectExpr(
        "file_path", "replace(payload, '82', '28') AS payload"
    )
    results_df = manifest.verify_checksums(modified_df, store.read(MANIFEST))
    assert column(results_df, "status") == ["checksum_mismatch", "ok"]


def test_splits_season_into_daily_snapshots_preserving_rows(store, folder_of):
    later_day_row = make_log_row(later(2), PLAYER_NAME='Bo "Ox", Jr.]}', PLUS_MINUS=2.0)
    first_day_rows = [
        make_log_row(PTS=3),
        make_log_row(PTS=2, GAME_DATE="JAN 10, 2026"),
        make_log_row(PTS=3),
    ]
    rows = [
        first_day_rows[0],
        later_day_row,
        make_log_row(GAME_DATE="soon"),
        *first_day_rows[1:],
        None,
    ]
    stale_response = make_response(
        9, PLAYER_ENDPOINT, [make_log_row()], None, fetched_at=morning_after(DAY, -1)
    )
    latest_responses = [
        make_response(n, endpoint, rows, None) for n, endpoint in enumerate(ENDPOINTS)
    ]
    run_landing_job(
        store, folder_of, [stale_response, *latest_responses], seasons.land_seasons
    )

    player_snapshots_df = store.read(SNAPSHOTS).filter(
        f"endpoint = '{PLAYER_ENDPOINT}'"
    )
    payloads_by_date = {
        row["game_date"]: json.loads(row["payload"])
        for row in collect_records(player_snapshots_df)
    }
    assert payloads_by_date == {
        day: {
            "parameters": {
                "DateFrom": str(day),
                "DateTo": str(day),
                "Season": "2025-26",
            },
            "resource": "gamelog",
            "resultSets": [
                {
                    "headers": PLAYER_HEADERS,
                    "name": "GameLog",
                    "rowSet": [
                        [row[header] for header in PLAYER_HEADERS] for row in expected
                    ],
                }
            ],
        }
        for day, expected in ((DAY, first_day_rows), (later(2), [later_day_row]))
    }
    assert column(store.read(seasons.QUARANTINED_ROWS), "row_no") == [2, 2, 5, 5]
    results_df = manifest.verify_checksums(store.read(SNAPSHOTS), store.read(MANIFEST))
    assert column(results_df, "status") == ["ok"] * 4


def test_rejects_seasons_with_mismatched_or_missing_logs(store, folder_of):
    responses = [
        make_response(
            1, PLAYER_ENDPOINT, [make_log_row(), make_log_row(later(1))], None
        ),
        make_response(2, TEAM_ENDPOINT, [make_log_row(), make_log_row(later(2))], None),
        make_response(3, TEAM_ENDPOINT, [make_log_row()], None, league_id=2),
    ]
    run_landing_job(store, folder_of, responses, seasons.land_seasons)
    assert store.read(SNAPSHOTS).isEmpty() and store.read(MANIFEST).isEmpty()
    assert sorted(map(tuple, store.read(seasons.REJECTED_SEASONS).collect())) == [
        (1, "2025-26", "date_mismatch", [later(2)], [later(1)]),
        (2, "2025-26", "incomplete", [], []),
    ]


def test_partition_paths_preserve_arbitrary_season_values(spark, folder_of, tmp_path):
    season_values = ["007", "2025/26 %41=x", "", " "]
    valid_snapshots = [
        {**make_snapshot(TEAM_ENDPOINT, [make_log_row()], version=n), "season": season}
        for n, season in enumerate(season_values)
    ]
    truncated_snapshot = make_snapshot(PLAYER_ENDPOINT, '{"resultSets": [')
    folder = folder_of({SNAPSHOTS: [*valid_snapshots, truncated_snapshot]})
    rows_df = queries.unpack_snapshot_rows(spark, folder, str(tmp_path))
    assert column(rows_df, "season") == sorted(season_values)
    assert column(spark.read.json(f"{tmp_path}/unreadable"), "file_path") == [
        truncated_snapshot["file_path"]
    ]


def test_manifest_paths_resolve_to_partitions_and_payloads(store, folder_of):
    imported_snapshot = make_snapshot(TEAM_ENDPOINT, '{"adopted": 1.0}')
    store.adopt(folder_of({SNAPSHOTS: [imported_snapshot]}).path, [SNAPSHOTS])
    season_values = [
        "2025-26",
        "",
        "a/b#c %41=\x00é",
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    responses = [
        make_response(
            n, TEAM_ENDPOINT, f'{{"n": {n}.50}} ', DAY if n else None, season=season
        )
        for n, season in enumerate(season_values)
    ]
    run_landing_job(store, folder_of, responses)
    season_responses = [
        make_response(9, endpoint, [make_log_row(later(1))], None)
        for endpoint in ENDPOINTS
    ]
    run_landing_job(store, folder_of, season_responses, seasons.land_seasons)

    entries = collect_records(
        retrieval.retrieve_payloads(store.current(), store.read(MANIFEST))
    )
    assert len(entries) == 7 and {*column(store.read(SNAPSHOTS), "season")} == {
        *season_values
    }
    for entry in entries:
        assert Path(
            store.root, SNAPSHOTS.name, entry["file_path"].partition("#")[0]
        ).is_dir()
        text = retrieval.read_payload(store.current(), entry["file_path"])
        assert hashlib.sha256(text.encode()).hexdigest() == entry["noted_sha256"]
        assert entry["intact"]
    assert (
        retrieval.read_payload(store.current(), imported_snapshot["file_path"])
        == imported_snapshot["payload"]
    )

    with pytest.raises(LookupError):
        retrieval.read_payload(store.current(), "nowhere")
    dangling_entries_df = store.read(MANIFEST).selectExpr(
        "file_path || '0' AS file_path", "sha256"
    )
    with pytest.raises(SparkRuntimeException, match="no snapshot"):
        retrieval.retrieve_payloads(store.current(), dangling_entries_df).collect()


def test_manifest_reader_tolerates_blank_lines_and_missing_path(spark, tmp_path):
    entry = {
        "line_no": 1,
        "ingested_at": "2026-01-11T04:00:00.000060",
        "game_date": str(DAY),
    }
    (tmp_path / "manifest.jsonl").write_text(f"\n{json.dumps(entry)}\n  \n\n")
    entries_df = read_folder(spark, FLAT_MANIFEST, str(tmp_path / "manifest.jsonl"))
    assert column(entries_df, "ingested_at") == [morning_after(DAY, 1e-6)]
    assert read_folder(spark, MANIFEST, str(tmp_path / "absent")).isEmpty()


def test_filters_source_rows_by_level_and_dates(spark, folder_of):
    rows = [make_log_row(), make_log_row(later(40)), make_log_row(GAME_DATE="soon")]
    folder = folder_of({RESPONSES: [make_response(1, TEAM_ENDPOINT, rows, None)]})
    assert column(queries.select_source_rows(spark, folder, level="T"), "row_no") == [0]
    full_season_df = queries.select_source_rows(spark, folder, level="T", dates=None)
    assert column(full_season_df, "row_no") == [0, 1]
    assert queries.select_source_rows(spark, folder, level="P").isEmpty()
    with pytest.raises(ValueError, match="level"):
        queries.select_source_rows(spark, folder, level="X")


def test_reads_recorded_files_as_responses(spark, tmp_path):
    folder = tmp_path / "season=2026" / f"endpoint={TEAM_ENDPOINT}" / f"game_date={DAY}"
    folder.mkdir(parents=True)
    (folder / "snapshot-20260111T040000000060Z.json").write_bytes(
        '{"a":\r\n "é"}\n'.encode()
    )
    (folder / "notes.txt").write_text("no response")
    (folder / "unstamped.json").write_text("{}")
    modified_at = morning_after(DAY, 30).replace(tzinfo=UTC).timestamp()
    os.utime(folder / "unstamped.json", (modified_at, modified_at))

    actual = sorted(
        collect_records(read_responses(spark, str(tmp_path))),
        key=lambda row: row["fetched_at"],
    )
    assert len({row.pop("response_id") for row in actual}) == 2
    partition_values = {
        "league_id": 0,
        "season": "2026",
        "endpoint": TEAM_ENDPOINT,
        "game_date": DAY,
    }
    assert actual == [
        {
            **partition_values,
            "fetched_at": morning_after(DAY, 1e-6),
            "payload": '{"a":\r\n "é"}\n',
        },
        {**partition_values, "fetched_at": morning_after(DAY, 30), "payload": "{}"},
    ]


def test_reads_undated_recorded_files_as_season_responses(spark, tmp_path):
    folder = tmp_path / "league_id=4" / "season=2025-26" / f"endpoint={TEAM_ENDPOINT}"
    folder.mkdir(parents=True)
    (folder / "all.json").write_text("{}")
    responses_df = read_responses(spark, str(tmp_path))
    assert responses_df.dtypes == list(RESPONSES.types.items())
    assert responses_df.select("league_id", "game_date").collect() == [(4, None)]
