"""Tests that jobs on large tables shuffle only the rows they need to process."""

from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from courtlake import schemas
from courtlake.gold import building, refreshing
from courtlake.operators import sieve
from courtlake.operators.merge import upsert
from courtlake.reports import queries as reports
from courtlake.silver import queries as silver
from tests import builders
from tests.builders import later, make_player_game
from tests.support import column

PLAYER_GAME_ROWS = [
    make_player_game(f"{game:02d}", player, later(game % 2), points=game)
    for game in range(40)
    for player in range(25)
]


class ShuffleMetrics(NamedTuple):
    columns: list[str]
    rows: int
    tasks: int


def iter_shuffle_metrics(plan) -> Iterator[ShuffleMetrics]:
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from iter_shuffle_metrics(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from iter_shuffle_metrics(plan.plan())
    elif name == "Exchange":
        row_count = plan.metrics().apply("shuffleRecordsWritten").value()
        yield ShuffleMetrics(
            list(plan.schema().fieldNames()), row_count, plan.numPartitions()
        )
    for child_index in range(plan.children().size()):
        yield from iter_shuffle_metrics(plan.children().apply(child_index))


@pytest.fixture
def shuffles(spark, configure, monkeypatch) -> list[ShuffleMetrics]:
    """Record shuffle metrics for each collect, checkpoint and write, treating tables as large."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("courtlake.operators.skew.UNPROBED_BYTES_PER_ROW", 0)
    metrics = []

    def instrument_action(cls: type, method_name: str) -> None:
        action = getattr(cls, method_name)

        def run_with_metrics(self, *args, **kwargs):
            execution = (
                self._df if cls is DataFrameWriter else self
            )._jdf.queryExecution()
            execution.toRdd().count()
            metrics.extend(iter_shuffle_metrics(execution.executedPlan()))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, run_with_metrics)

    for name in ("save", "parquet"):
        instrument_action(DataFrameWriter, name)
    for name in ("collect", "checkpoint"):
        instrument_action(type(spark.range(0)), name)
    return metrics


@pytest.fixture
def lines(folder_of):
    return lambda rows: folder_of({schemas.PLAYER_GAMES: rows}).read(
        schemas.PLAYER_GAMES
    )


def count_shuffled_rows_with_column(
    shuffles: list[ShuffleMetrics], column_name: str
) -> int:
    return sum(shuffle.rows for shuffle in shuffles if column_name in shuffle.columns)


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bloom_filter_split_loses_no_rows_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(500), spark.range(30).selectExpr("int(id) id")
    )
    assert column(candidates_df, "id")[:30] == list(range(30))
    assert column(candidates_df.union(unmatched_df), "id") == list(range(500))


def test_changes_are_counted_exactly_without_shuffling_unchanged_games(
    store, lines, shuffles
):
    edits = [
        ({}, {"points": 7}),
        ({"reb": None}, {"ast": None}),
        ({}, {"minutes": 30 + 1e-8}),
        ({}, {"minutes": float("nan")}),
        ({}, {"minutes": 30 + 1e-10}),
        (
            {"plus_minus": float("inf")},
            {"plus_minus": float("inf"), "minutes": 30 + 1e-10},
        ),
        ({}, {"game_date": later(1)}),
    ]
    versions = []
    for version_edits in zip(*edits):
        rows = [
            row | edit for row, edit in zip(PLAYER_GAME_ROWS, version_edits)
        ] + PLAYER_GAME_ROWS[len(edits) :]
        with store.change() as txn:
            txn.replace(building.FACT_PLAYER_GAME, lines(rows))
        versions.append(store.current())
    assert sorted(map(tuple, refreshing.count_changes(*versions).collect())) == [
        ("fact_player_game", str(later(0)), 499, 0, 1, 4),
        ("fact_player_game", str(later(1)), 501, 1, 0, 0),
    ]
    assert sum(shuffle.rows for shuffle in shuffles) < len(PLAYER_GAME_ROWS) / 4


def test_form_as_known_shuffles_short_history_at_most_twice(spark, folder_of, shuffles):
    runs = [builders.make_load_run(later(offset)) for offset in range(2)]
    folder = folder_of({schemas.PLAYER_GAMES: PLAYER_GAME_ROWS, schemas.RUNS: runs})
    assert (
        column(reports.form_as_known(spark, folder), "known_games")
        == [0] * 500 + [10] * 500
    )
    assert sum(shuffle.rows for shuffle in shuffles) < 2.2 * len(PLAYER_GAME_ROWS)


def test_upsert_does_not_shuffle_other_games_in_same_partition(
    store, folder_of, lines, shuffles
):
    store.adopt(
        folder_of({schemas.PLAYER_GAMES: PLAYER_GAME_ROWS}).path, [schemas.PLAYER_GAMES]
    )
    with store.change() as txn:
        upsert(txn, schemas.PLAYER_GAMES, lines([PLAYER_GAME_ROWS[0] | {"points": 99}]))
    assert (
        count_shuffled_rows_with_column(shuffles, "fg3a") < len(PLAYER_GAME_ROWS) / 10
    )
    expected = [row["points"] for row in PLAYER_GAME_ROWS[1:]] + [99]
    assert column(store.read(schemas.PLAYER_GAMES), "points") == expected


def test_affected_player_histories_are_shuffled_once(lines, shuffles):
    corrected_df = lines([row | {"points": 99} for row in PLAYER_GAME_ROWS[:25]])
    assert refreshing.compute_affected_form(
        lines(PLAYER_GAME_ROWS), corrected_df
    ).count() == len(PLAYER_GAME_ROWS)
    assert count_shuffled_rows_with_column(shuffles, "game_id") < 1.2 * len(
        PLAYER_GAME_ROWS
    )


def test_upsert_skips_key_lookup_for_partitions_with_incoming_rows(
    store, folder_of, lines, shuffles
):
    store.adopt(
        folder_of({schemas.PLAYER_GAMES: PLAYER_GAME_ROWS}).path, [schemas.PLAYER_GAMES]
    )
    with store.change() as txn:
        upsert(
            txn,
            schemas.PLAYER_GAMES,
            lines([PLAYER_GAME_ROWS[0], PLAYER_GAME_ROWS[25]]),
        )
    assert (
        count_shuffled_rows_with_column(shuffles, "key_hash")
        < len(PLAYER_GAME_ROWS) / 4
    )


def test_load_counts_players_without_shuffling_file_paths(answer, shuffles):
    snapshot_rows = builders.snapshots(builders.make_game_logs())
    (result,) = answer(
        silver.load_silver,
        {schemas.PLAYER_GAMES: PLAYER_GAME_ROWS, schemas.SNAPSHOTS: snapshot_rows},
    )
    assert result[2] == "success"
    assert not any({"count", "file_path"} <= {*shuffle.columns} for shuffle in shuffles)
    assert (
        count_shuffled_rows_with_column(shuffles, "fg3a") < len(PLAYER_GAME_ROWS) / 10
    )


def test_upsert_query_shuffles_only_incoming_games(answer, shuffles):
    snapshot_rows = builders.snapshots(builders.make_game_logs())
    tables = {schemas.PLAYER_GAMES: PLAYER_GAME_ROWS, schemas.SNAPSHOTS: snapshot_rows}
    assert len(answer(silver.upsert_player_games, tables)) == len(PLAYER_GAME_ROWS) + 2
    assert (
        count_shuffled_rows_with_column(shuffles, "fg3a") < len(PLAYER_GAME_ROWS) / 10
    )


def test_sort_parallelism_scales_with_history_size(answer, configure, shuffles):
    configure("spark.courtlake.taskRows", "25")
    team_games = [
        builders.make_team_game(f"{game:02d}", day=later(game % 2))
        for game in range(40)
    ]
    tables = {schemas.PLAYER_GAMES: PLAYER_GAME_ROWS, schemas.TEAM_GAMES: team_games}
    assert answer(reports.roster_form_entering_game, tables)[1][3:] == (
        "38",
        25,
        25,
        725.0,
        29.0,
    )
    sort_task_counts = [
        shuffle.tasks
        for shuffle in shuffles
        if {"points", "_known"} & {*shuffle.columns}
    ]
    assert (
        len(sort_task_counts) == 2
        and min(sort_task_counts) >= len(PLAYER_GAME_ROWS) / 25
    )
