"""Tests that streaming results are independent of arrival order, batch boundaries and failures."""

import random
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from courtlake import definitions
from courtlake.plans.warehouse import Warehouse
from courtlake.schemas import (
    MANIFEST,
    PLAYER_GAMES,
    REJECTS,
    RESPONSES,
    SNAPSHOTS,
    TEAM_GAMES,
    Table,
)
from courtlake.silver.loading import load_new_snapshots
from courtlake.silver.queries import quarantine_raw_rows
from courtlake.sources import files
from courtlake.sources.tables import DataFolder
from courtlake.streaming import form, intake, monitors
from tests.builders import DAY, make_game_logs, later, make_response, make_team_game
from tests.support import (
    assert_same_rows,
    column,
    read_records,
    collect_records,
    run_sql,
    write_records,
)


@dataclass(frozen=True)
class StreamingCase:
    source: Table
    make_job: Callable
    result: Table


STREAMING_CASES = {
    "stream_ingest_responses": StreamingCase(
        RESPONSES, intake.landing_job, intake.DAILY_INTAKE
    ),
    "stream_load_player_games": StreamingCase(
        SNAPSHOTS, intake.player_games_job, intake.LIVE_PLAYER_GAMES
    ),
    "stream_day_readiness": StreamingCase(
        MANIFEST, monitors.readiness_job, monitors.DAY_READINESS
    ),
    "stream_reject_counts": StreamingCase(
        REJECTS, monitors.reject_counts_job, monitors.REJECT_COUNTS
    ),
    "stream_player_form": StreamingCase(
        PLAYER_GAMES, form.player_form_job, form.CURRENT_FORM
    ),
    "stream_rest_edges": StreamingCase(
        TEAM_GAMES, form.rest_edges_job, form.REST_EDGES
    ),
}


def write_input_batch(
    input_dir: Path, table: Table, batch_id: int, rows: list[dict]
) -> None:
    write_records(
        input_dir / f"{table.name}.parquet" / f"{batch_id}.parquet", table, rows
    )


@pytest.fixture
def rough_run(spark, store, tmp_path, messy_folder, monkeypatch):
    """Return a function that runs a streaming job and compares its output with the reference SQL.

    Rows arrive in random order across three batches, and the job is restarted for each batch.
    Two failures are injected: one just before a batch is committed to the store, and one just
    after, before Spark has marked the batch as complete.
    """
    commit = files.create_once

    def fail_before_commit(*_):
        raise OSError("connection lost")

    def fail_after_commit(*args):
        commit(*args)
        raise OSError("connection lost")

    def run(name: str, case: StreamingCase) -> None:
        rows = read_records(messy_folder, case.source)
        random.Random(3).shuffle(rows)
        for batch_id, failing_commit in enumerate(
            [None, fail_before_commit, fail_after_commit]
        ):
            write_input_batch(tmp_path, case.source, batch_id, rows[batch_id::3])
            job = case.make_job(DataFolder(spark, str(tmp_path)).stream(case.source))
            if failing_commit:
                with monkeypatch.context() as patch:
                    patch.setattr(files, "create_once", failing_commit)
                    with pytest.raises(
                        StreamingQueryException, match="connection lost"
                    ):
                        job.drain(store)
            job.drain(store)
        expected = run_sql(definitions.load()[name], messy_folder)
        actual_df = store.read(case.result).select(expected.column_names)
        assert expected.num_rows > 0
        assert_same_rows(collect_records(actual_df), expected.to_pylist())

    return run


def test_late_arriving_game_updates_rest_edge_for_both_teams_in_next_game(
    spark, store, tmp_path
):
    earlier_team_games = [make_team_game("a", team, later(-5)) for team in (1, 2)]
    write_input_batch(
        tmp_path,
        TEAM_GAMES,
        0,
        [*earlier_team_games, make_team_game("c", 1), make_team_game("c", 2)],
    )
    job = form.rest_edges_job(DataFolder(spark, str(tmp_path)).stream(TEAM_GAMES))
    query = job.start(store, every="1 second")
    try:
        query.processAllAvailable()
        assert column(
            store.read(form.REST_EDGES).filter("game_id = 'c'"), "rest_edge"
        ) == [0, 0]
        write_input_batch(tmp_path, TEAM_GAMES, 1, [make_team_game("b", 1, later(-1))])
        query.processAllAvailable()
        assert column(
            store.read(form.REST_EDGES).filter("game_id = 'c'"), "rest_edge"
        ) == [-4, 4]
    finally:
        query.stop()


def test_batch_load_processes_dates_ingested_by_stream(spark, tmp_path):
    logs = [(day, *log) for day in (DAY, None) for log in make_game_logs().items()]
    responses = [
        make_response(n, endpoint, rows, day)
        for n, (day, endpoint, rows) in enumerate(logs)
    ]
    write_input_batch(tmp_path, RESPONSES, 0, responses)
    warehouse = Warehouse.create(spark)
    intake.landing_job(DataFolder(spark, str(tmp_path)).stream(RESPONSES)).drain(
        warehouse.bronze
    )
    result_df = load_new_snapshots(warehouse.silver, warehouse.read(SNAPSHOTS))
    assert result_df.select("game_date", "action", "player_games").collect() == [
        (DAY, "loaded", 2)
    ]
