"""Tests for atomic table commits and merge operations."""

from dataclasses import replace

import pytest

from courtlake.operators.buckets import add_rows, read_rows_by_keys
from courtlake.operators.merge import replace_groups, upsert, upsert_if_newer
from courtlake.schemas import PLAYER_GAMES, TEAM_GAMES, Table
from courtlake.sources.store import ConcurrentWriteError, SchemaMismatchError
from tests.builders import DAY, later, make_player_game
from tests.support import assert_same_rows, column, collect_records, unreadable

THREE_DAY_ROWS = [make_player_game(f"g{n}", day=later(n), points=n) for n in range(3)]


@pytest.fixture
def lines(folder_of):
    return lambda *rows: folder_of({PLAYER_GAMES: list(rows)}).read(PLAYER_GAMES)


@pytest.fixture
def filled(store, folder_of):
    return store.adopt(folder_of({PLAYER_GAMES: THREE_DAY_ROWS}).path, [PLAYER_GAMES])


def read_sorted_rows(store) -> list[tuple]:
    df = store.read(PLAYER_GAMES).select("game_id", "game_date", "points")
    return sorted(map(tuple, df.collect()))


def test_aborted_transaction_is_invisible_to_readers(filled, lines):
    before = read_sorted_rows(filled)
    with pytest.raises(InterruptedError), filled.change() as txn:
        upsert(txn, PLAYER_GAMES, lines(make_player_game("new")))
        assert len(read_sorted_rows(txn)) == 4 and read_sorted_rows(filled) == before
        raise InterruptedError
    assert read_sorted_rows(filled) == before


def test_open_version_is_isolated_from_later_commits(filled, lines):
    version = filled.current()
    with filled.change() as txn:
        txn.replace(PLAYER_GAMES, lines())
    assert len(read_sorted_rows(version)) == 3 and read_sorted_rows(filled) == []


def test_second_concurrent_commit_is_rejected(store, lines):
    with pytest.raises(ConcurrentWriteError), store.change() as slower_txn:
        slower_txn.replace(PLAYER_GAMES, lines(make_player_game("slower")))
        with store.change() as faster_txn:
            faster_txn.replace(PLAYER_GAMES, lines(make_player_game("faster")))
    assert column(store.read(PLAYER_GAMES), "game_id") == ["faster"]


def test_schema_mismatch_and_duplicate_table_registration_are_rejected(
    filled, empty_folder
):
    with pytest.raises(SchemaMismatchError):
        filled.read(replace(TEAM_GAMES, name=PLAYER_GAMES.name))
    with pytest.raises(FileExistsError):
        filled.adopt(empty_folder, [PLAYER_GAMES])


def test_upsert_replaces_whole_rows_and_writes_only_affected_partitions(
    spark, filled, lines
):
    with filled.change() as txn:
        upsert(
            txn,
            PLAYER_GAMES,
            lines(make_player_game("g0", points=None), make_player_game("new")),
        )
    assert read_sorted_rows(filled) == [
        ("g0", DAY, None),
        ("g1", later(1), 1),
        ("g2", later(2), 2),
        ("new", DAY, 1),
    ]
    written_df = spark.read.parquet(f"{filled.root}/{PLAYER_GAMES.name}")
    assert column(written_df, "game_id") == ["g0", "new"]


def test_upsert_removes_row_from_old_partition_when_date_changes(filled, lines):
    for offset in (5, 1, 0):
        with filled.change() as txn:
            upsert(
                txn,
                PLAYER_GAMES,
                lines(make_player_game("g0", day=later(offset), points=9)),
            )
        assert read_sorted_rows(filled) == [
            ("g0", later(offset), 9),
            ("g1", later(1), 1),
            ("g2", later(2), 2),
        ]


def test_subsequent_upsert_does_not_read_unaffected_partitions(filled, lines):
    for offset in (0, 7):
        with filled.change() as txn:
            upsert(
                txn,
                PLAYER_GAMES,
                lines(make_player_game(f"g{offset}", day=later(offset))),
            )
    affected_files = (
        filled.current().read_days(PLAYER_GAMES, [DAY, later(7)]).inputFiles()
    )
    unaffected_files = {*filled.read(PLAYER_GAMES).inputFiles()} - {*affected_files}
    with unreadable(unaffected_files), filled.change() as txn:
        upsert(txn, PLAYER_GAMES, lines(make_player_game("g0", day=later(7), points=9)))
    assert read_sorted_rows(filled)[::3] == [("g0", later(7), 9), ("g7", later(7), 1)]


def test_upsert_moves_row_between_partitions_after_table_overwrite(filled, lines):
    with filled.change() as txn:
        upsert(txn, PLAYER_GAMES, lines(make_player_game("g0")))
        txn.replace(PLAYER_GAMES, lines(make_player_game("g0", day=later(30))))
        upsert(txn, PLAYER_GAMES, lines(make_player_game("g0", day=later(31))))
    assert read_sorted_rows(filled) == [("g0", later(31), 1)]


def test_key_lookup_pushes_down_bucket_filter(store, lines, capsys):
    bucketed_table = Table(
        "side", {"bucket": "int", "game_id": "string"}, hashed="game_id"
    )
    with store.change() as txn:
        add_rows(txn, bucketed_table, lines(*THREE_DAY_ROWS))
    matched_df = read_rows_by_keys(
        store.current(), bucketed_table, lines(make_player_game("g1"))
    )
    assert column(matched_df, "game_id") == ["g1"]
    matched_df.explain("formatted")
    assert "EqualTo(bucket," in capsys.readouterr().out


def test_upsert_if_newer_keeps_newer_existing_row(filled, lines):
    incoming_df = lines(
        make_player_game("g0", points=1), make_player_game("g2", points=1)
    )
    with filled.change() as txn:
        upsert_if_newer(txn, PLAYER_GAMES, incoming_df, ["points"])
    assert read_sorted_rows(filled) == [
        ("g0", DAY, 1),
        ("g1", later(1), 1),
        ("g2", later(2), 2),
    ]


def test_replace_groups_with_empty_input_deletes_matching_rows(filled, lines):
    groups_df = lines(
        make_player_game("any"), make_player_game("any", day=later(1), league_id=2)
    )
    with filled.change() as txn:
        replace_groups(
            txn, PLAYER_GAMES, groups_df.select("league_id", "game_date"), lines()
        )
    assert column(filled.read(PLAYER_GAMES), "game_id") == ["g1", "g2"]


def test_read_days_prunes_other_date_partitions(filled, lines):
    for day in (DAY, later(7)):
        with filled.change() as txn:
            upsert(txn, PLAYER_GAMES, lines(make_player_game(str(day), day=day)))
    assert len(filled.read(PLAYER_GAMES).inputFiles()) == 3
    assert len(filled.current().read_days(PLAYER_GAMES, [DAY]).inputFiles()) == 1


def test_compaction_preserves_rows_and_drops_external_file_references(filled, lines):
    with filled.change() as txn:
        upsert(txn, PLAYER_GAMES, lines(make_player_game("new")))
    before = collect_records(filled.read(PLAYER_GAMES))
    filled.compact([PLAYER_GAMES])
    assert_same_rows(collect_records(filled.read(PLAYER_GAMES)), before)
    assert all(filled.root in file for file in filled.read(PLAYER_GAMES).inputFiles())
