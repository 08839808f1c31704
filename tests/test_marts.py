"""Tests for data leakage in the form mart, incremental refreshes and report accuracy."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from courtlake.gold import building, marts, refreshing
from courtlake.operators.merge import merge_rows, upsert
from courtlake.quality.leakage import audit_form_leakage
from courtlake.reports import rest, scoring
from courtlake.schemas import (
    GAME_ORDER,
    GAMES,
    PLAYER_GAMES,
    PLAYERS,
    STORED_TABLES,
    TEAM_GAMES,
    TEAMS,
)
from courtlake.sources.store import TableStore
from courtlake.sources.tables import DataFolder
from tests.builders import later, make_player_game, make_team_game
from tests.support import assert_same_rows, column, read_records, collect_records


def test_form_skips_nulls_without_extending_ten_row_window(folder_of):
    points = [100, None, *[10] * 9, 50]
    player_games = [
        make_player_game(f"{n:02d}", day=later(n // 2), points=p)
        for n, p in enumerate(points)
    ]
    form_df = marts.player_form(
        folder_of({PLAYER_GAMES: player_games}).read(PLAYER_GAMES)
    )
    pregame_stats = (
        form_df.orderBy("game_id")
        .select("games_prior_10", "avg_points_prior_10")
        .collect()
    )
    assert [tuple(pregame_stats[n]) for n in (0, 1, 2, 10, 11)] == [
        (0, None),
        (1, 100.0),
        (2, 100.0),
        (10, 20.0),
        (10, 10.0),
    ]


@pytest.mark.parametrize("last_row", [0, 1], ids=["own game", "next game"])
def test_leakage_audit_detects_current_or_future_rows_in_window(
    spark, messy_folder, last_row
):
    def build_leaky_mart(player_games_df):
        window = (
            Window.partitionBy("player_id")
            .orderBy(GAME_ORDER)
            .rowsBetween(-9, last_row)
        )
        means = {
            name: F.avg(stat).over(window) for name, stat in marts.FORM_MEANS.items()
        }
        return player_games_df.withColumns({"games_prior_10": F.lit(1), **means})

    audit_df = audit_form_leakage(
        DataFolder(spark, messy_folder).read(PLAYER_GAMES), later(0), build_leaky_mart
    )
    assert column(audit_df.filter("league_id < 4"), "passed") == [False] * 3


def test_incremental_form_refresh_matches_full_rebuild(
    spark, store, folder_of, messy_folder, small_blocks
):
    existing_df = DataFolder(spark, messy_folder).read(PLAYER_GAMES)
    existing_rows = read_records(messy_folder, PLAYER_GAMES)
    changes = [
        *[{**row, "points": 99} for row in existing_rows[:3]],
        {**existing_rows[50], "game_date": later(90)},
        {**existing_rows[90], "game_id": "late"},
        make_player_game("first", player_id=1),
    ]
    incoming_df = folder_of({PLAYER_GAMES: changes}).read(PLAYER_GAMES)
    with store.change() as transaction:
        transaction.replace(marts.PLAYER_FORM, marts.player_form(existing_df))

    affected_df = refreshing.compute_affected_form(existing_df, incoming_df)
    assert affected_df.count() < len(existing_rows) / 2
    refreshing.refresh_form(store, affected_df)
    rebuilt_df = marts.player_form(
        merge_rows(existing_df, incoming_df, PLAYER_GAMES.key)
    )
    assert_same_rows(
        collect_records(store.read(marts.PLAYER_FORM)), collect_records(rebuilt_df)
    )


def test_gold_refresh_applies_all_changes_without_rewriting_earlier_dates(
    spark, store, messy_folder, small_blocks
):
    silver = TableStore.scratch(spark, "silver").adopt(messy_folder, STORED_TABLES)

    def reschedule_games(source_offset: int, target_offset: int) -> None:
        with silver.change() as transaction:
            for table in (PLAYER_GAMES, TEAM_GAMES, GAMES):
                df = transaction.read_days(
                    table, [later(source_offset + n) for n in range(3)]
                )
                upsert(
                    transaction,
                    table,
                    df.withColumn("game_date", F.lit(later(target_offset))),
                )

    def refresh_and_compare(source_store: TableStore) -> None:
        refreshing.refresh(store, source_store.current())
        for table, build_table in building.GOLD_TABLES.items():
            assert_same_rows(
                collect_records(store.read(table)),
                collect_records(build_table(source_store.read)),
            )

    refreshing.refresh(store, silver.current())
    old_silver = silver.current()
    old_gold = store.current()
    reschedule_games(62, 50)
    reschedule_games(40, 70)
    refresh_and_compare(silver)
    for table, upstream_table in refreshing.UPSTREAM_TABLES.items():
        changed_dates = silver.current().days_changed_since(
            upstream_table, old_silver.version(upstream_table)
        )
        rewritten_dates = store.current().days_changed_since(
            table, old_gold.version(table)
        )
        # In the messy dataset, rows for the same game can be dated up to three days apart.
        assert later(37) <= changed_dates[0] == rewritten_dates[0]

    recreated_silver = TableStore.scratch(spark, "silver").adopt(
        messy_folder, STORED_TABLES
    )
    refresh_and_compare(recreated_silver)
    silver.compact([PLAYER_GAMES])
    refresh_and_compare(silver)


def test_points_per_game_rounds_half_away_from_zero(folder_of):
    points_by_player = {1: 403, 2: -403, 3: 1}
    player_games = [
        make_player_game(str(n), player_id, points=total if n == 0 else 0)
        for player_id, total in points_by_player.items()
        for n in range(20)
    ]
    players = [
        {"player_id": player_id, "player_name": str(player_id)}
        for player_id in points_by_player
    ]
    teams = [{"team_id": 1, "team_abbreviation": "OTT"}]
    folder = folder_of({PLAYER_GAMES: player_games, PLAYERS: players, TEAMS: teams})
    leaders_df = scoring.rank_scoring_leaders(
        *map(folder.read, (PLAYER_GAMES, PLAYERS, TEAMS)), min_games=20
    )
    assert column(leaders_df, "ppg") == [-20.2, 0.1, 20.2]


def test_rest_advantage_counts_team_pairs_without_join_explosion(folder_of):
    team_ids = range(40_000)
    team_games = [
        make_team_game(f"before {team_id}", team_id, later(-1 - team_id % 2))
        for team_id in team_ids
    ]
    team_games += [
        make_team_game("crowded", team_id, win=team_id % 2) for team_id in team_ids
    ]
    schedule_df = marts.build_schedule_context(
        folder_of({TEAM_GAMES: team_games}).read(TEAM_GAMES)
    )
    assert sorted(map(tuple, rest.compute_rest_advantage(schedule_df).collect())) == [
        ("1 extra day", 100.0, 20_000**2, 1),
        ("1 fewer day", 0.0, 20_000**2, -1),
        ("Equal rest", 50.0, 40_000 * 19_999, 0),
    ]
