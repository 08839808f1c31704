"""End-to-end tests for the command-line interface."""

import pytest

from courtlake import cli
from courtlake.schemas import RESPONSES
from examples import offline_demo
from tests.builders import DAY, make_game_logs, make_response
from tests.support import column


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(tmp_path / "warehouse"), *map(str, args)])


def test_daily_pipeline_runs_end_to_end(spark, run, folder_of, tmp_path, capsys):
    responses = [
        make_response(n, *log)
        for n, log in enumerate(make_game_logs(points=41).items())
    ]
    run("init")
    run("run-date", DAY, "--responses", folder_of({RESPONSES: responses}).path)
    assert "pass" in capsys.readouterr().out

    run("sql", "SELECT max(points) FROM fact_player_game")
    assert "41" in capsys.readouterr().out

    for maintenance_args in (
        ["downgrade"],
        ["upgrade", "--season", "2025-26"],
        ["compact"],
        ["faults"],
    ):
        run(*maintenance_args)
    run("reconcile", DAY)
    assert "pass" in capsys.readouterr().out

    run(
        "report",
        "team_performance",
        "--output",
        tmp_path / "teams",
        "--format",
        "parquet",
    )
    assert column(spark.read.parquet(str(tmp_path / "teams")), "wins") == [0, 1]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["run-date", "10.01.2026"], "invalid"),
        (["replay", "2026-01-17", "2026-01-10"], "after the last"),
        (["report", "unknown"], "invalid choice"),
        (["report", "coverage_summary"], "no warehouse"),
    ],
)
def test_invalid_usage_reports_error_without_side_effects(
    run, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        run(*arguments)
    assert complaint in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_offline_demo_reconciles_both_days(spark, capsys):
    offline_demo.main(spark)
    output = capsys.readouterr().out
    assert output.count("pass") == 2 and "missing PLAYER_ID" in output
