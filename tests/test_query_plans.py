"""Tests for physical plan properties that determine how the jobs scale on a large cluster."""

import re

import pytest

from courtlake.bronze import queries as bronze
from courtlake.gold import queries as gold
from courtlake.quality import queries as quality
from courtlake.reports import queries as reports
from courtlake.schemas import SNAPSHOTS
from courtlake.silver import queries as silver
from courtlake.silver.parsing import parse_snapshots
from courtlake.sources.tables import DataFolder


@pytest.fixture
def plan_of(spark, messy_folder, configure, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def explain(query, *args) -> str:
        query(spark, messy_folder, *args).explain()
        return capsys.readouterr().out

    return explain


def test_form_mart_scans_and_shuffles_once_with_skewed_player_key(
    plan_of, small_blocks
):
    plan = plan_of(gold.mart_player_form)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert re.search(r"hashpartitioning\(player_id#\w+, _block", plan)
    assert "fg3a" not in plan


@pytest.mark.parametrize(
    "query",
    [silver.quarantine_raw_rows, silver.derive_games, bronze.season_date_mismatches],
)
def test_payloads_are_parsed_once_and_shuffled_once(plan_of, query):
    plan = plan_of(query)
    for step in ("from_json(StructField(#resource", "regexp_extract_all", "Exchange"):
        assert plan.count(step) == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [reports.roster_form_entering_game, reports.hottest_players, reports.form_as_known],
)
def test_joins_on_skewed_team_or_player_keys_are_salted(plan_of, small_blocks, query):
    assert re.search(
        r"Join \[(team|player)_id#\w+, (game_date#\w+, )?_salt", plan_of(query)
    )


def test_generated_parser_stays_below_jit_method_size_limit(
    spark, messy_folder, capsys
):
    parse_snapshots(DataFolder(spark, messy_folder).read(SNAPSHOTS)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("query", [reports.hottest_players, quality.rejects_by_reason])
def test_date_filter_is_pushed_down_to_scan(plan_of, query):
    assert re.search(
        r"PushedFilters: \[[^]]*game_date,2026-01-12", plan_of(query, "2026-01-12")
    )


@pytest.mark.parametrize("query", [reports.scoring_leaders, quality.stale_player_teams])
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        reports.scoring_leaders,
        reports.neutral_site_games,
        reports.coverage_summary,
        reports.matchup_preview,
        quality.orphan_references,
    ],
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(plan_of, query):
    assert not re.search("Broadcast|Cartesian", plan_of(query))
