"""Report tests on synthetic rows, with hand-computed results for ties, nulls and boundaries."""

from datetime import date

from pytest import approx

from courtlake.reports import queries
from courtlake.schemas import GAMES, PLAYER_GAMES, PLAYERS, RUNS, TEAM_GAMES
from tests.builders import (
    DAY,
    make_game,
    later,
    make_load_run,
    make_player,
    make_player_game,
    make_consecutive_player_games,
    make_team_game,
)

# Number of days from DAY to the default report date, 16 January.
REPORT_DAY_OFFSET = 6


def test_leader_form_trend(answer):
    player_games = [
        row
        for tied_player_id in range(1, 7)
        for row in make_consecutive_player_games(tied_player_id, [None, 19, *[10] * 53])
    ]
    player_games += make_consecutive_player_games(7, [50] * 54)
    tables = {PLAYER_GAMES: player_games, PLAYERS: [make_player(n) for n in (5, 6, 7)]}
    assert answer(queries.leader_form_trend, tables, "game_id < '13'") == [
        (1, 5, "10", later(10), "P5", 11.0),
        (1, 5, "11", later(11), "P5", 10.9),
        (1, 5, "12", later(12), "P5", 10.0),
    ]


def test_hottest_players(answer):
    points_by_player = {
        1: [1, 2, 3, 3, 0],
        2: [None, None, 7],
        3: [40, 9],
        4: [99, *[5] * 10, 6],
    }
    points_by_player[5] = [9] * 4
    player_games = [
        row
        for player_id, points in points_by_player.items()
        for row in make_consecutive_player_games(
            player_id, points, REPORT_DAY_OFFSET + 1 - len(points)
        )
    ]
    player_games.append(
        make_player_game("99", 4, later(REPORT_DAY_OFFSET), points=None)
    )
    tables = {
        PLAYER_GAMES: player_games,
        PLAYERS: [make_player(n) for n in range(1, 5)],
    }
    assert answer(queries.hottest_players, tables) == [
        (1, 1, 4, "99", "P4", 10, 5.1, None),
        (1, 2, 4, "11", "P4", 10, 5.0, 6),
        (1, 3, 1, "04", "P1", 4, 2.3, 0),
        (1, 4, 2, "02", "P2", 2, None, 7),
    ]


def test_trending_players(answer):
    rising_points = [*[1] * 10, None, *[3] * 10, 99]
    points_by_player = {
        1: rising_points,
        2: rising_points,
        3: [*[5] * 20, 4],
        4: [5] * 21,
        5: [None, None, *range(20)],
    }
    player_games = [
        row
        for player_id, points in points_by_player.items()
        for row in make_consecutive_player_games(
            player_id, points, REPORT_DAY_OFFSET - 21
        )
    ]
    assert answer(
        queries.trending_players,
        {PLAYER_GAMES: player_games, PLAYERS: [make_player(2)]},
    ) == [
        (1, "down", 1, 3, None, 4.9, 5.0, -0.1),
        (1, "up", 1, 1, None, 3.0, 1.0, 2.0),
        (1, "up", 2, 2, "P2", 3.0, 1.0, 2.0),
    ]


def test_player_workload(answer):
    appearances = [
        (-29, 99.0),
        (-28, 20.0),
        (-8, 10.0),
        (-7, 10.0),
        (-1, None),
        (0, 5.0),
        (0, 6.0),
    ]
    player_games = [
        make_player_game(str(n), day=later(offset), minutes=minutes)
        for n, (offset, minutes) in enumerate(appearances)
    ]
    assert answer(
        queries.player_workload,
        {PLAYER_GAMES: player_games},
        "game_id IN ('0', '5', '6')",
    ) == [
        (11, "0", later(-29), 0, 0.0, 0, 0.0, None),
        (11, "5", DAY, 2, 10.0, 4, 40.0, 1.0),
        (11, "6", DAY, 2, 10.0, 4, 40.0, 1.0),
    ]


def test_player_team_stints(answer):
    team_history = [("1", 0, 7), ("10", 60, 7), ("9", 60, 8), ("2", 61, 7)]
    player_games = [
        make_player_game(game_id, day=later(offset), team_id=team)
        for game_id, offset, team in team_history
    ]
    assert answer(queries.player_team_stints, {PLAYER_GAMES: player_games}) == [
        (11, 1, 7, DAY, later(60), 2, later(60)),
        (11, 2, 8, later(60), later(60), 1, later(61)),
        (11, 3, 7, later(61), later(61), 1, None),
    ]


def test_scouting_profile(answer):
    player_games = make_consecutive_player_games(
        1, [None, *[9] * 19], minutes=18.0, ast=None, fga=4, fg3a=0, ftm=None
    )
    player_games += make_consecutive_player_games(
        2, [9] * 20, minutes=0.0
    ) + make_consecutive_player_games(3, [10] * 20, minutes=36.0)
    player_games += make_consecutive_player_games(
        4, [None] * 20, minutes=None
    ) + make_consecutive_player_games(5, [50] * 19)
    assert answer(
        queries.scouting_profile,
        {PLAYER_GAMES: player_games, PLAYERS: [make_player(1)]},
    ) == [
        (1, 1, "P1", 20, 9.0, 18.0, 2.0, None, 0.25, None, None, 2 / 3),
        (1, 2, None, 20, 9.0, None, None, None, 1.0, 1.0, 1.0, 2 / 3),
        (1, 3, None, 20, 10.0, 10.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (1, 4, None, 20, None, None, None, None, 1.0, 1.0, 1.0, None),
    ]


def test_team_form(answer):
    results = [*[1] * 11, 0, 0, None, 1]
    team_games = [
        make_team_game(f"{n:02d}", day=later(n), win=win)
        for n, win in enumerate(results)
    ]
    actual = answer(queries.team_form, {TEAM_GAMES: team_games})
    assert [actual[n][3:] for n in (0, 11, 13, 14)] == [
        (0, None, None, None, 0),
        (10, 1.0, 88.0, None, 11),
        (10, 0.8, 88.0, None, -2),
        (10, 7 / 9, 88.0, None, 0),
    ]


def test_daily_standings(answer):
    team_games = [
        make_team_game("a", team, win=win)
        for team, win in ((1, 1), (2, 1), (3, 0), (4, None))
    ]
    assert answer(
        queries.daily_standings,
        {TEAM_GAMES: [*team_games, make_team_game("b", 3, later(2))]},
    ) == [
        *[(1, DAY, team, 0, 0, None, 1) for team in (1, 2, 3, 4)],
        (1, later(2), 1, 1, 0, 1.0, 1),
        (1, later(2), 2, 1, 0, 1.0, 1),
        (1, later(2), 3, 0, 1, 0.0, 3),
        (1, later(2), 4, 0, 0, None, 4),
    ]


def test_player_rest_splits(answer):
    appearances = [
        ("a", 0, 10),
        ("b", 0, 20),
        ("c", 1, None),
        ("d", 4, 30),
        ("e", 9, 2),
    ]
    player_games = [
        make_player_game(game_id, day=later(offset), points=points)
        for game_id, offset, points in appearances
    ]
    team_games = [
        make_team_game(game_id, day=later(offset)) for game_id, offset, _ in appearances
    ]
    tables = {
        PLAYER_GAMES: [*player_games, make_player_game("unmatched", day=later(11))],
        TEAM_GAMES: team_games,
    }
    assert answer(queries.player_rest_splits, tables) == [
        (11, "0", 1, 20.0, 30.0, 1, 20, 10.0),
        (11, "1", 1, None, 30.0, 0, None, None),
        (11, "3+", 2, 16.0, 30.0, 2, 32, 35.0),
    ]


def test_fatigue_breakdown(answer):
    results = [("a", 0, 1), ("b", 0, 0), ("c", 3, None), ("d", 4, 1)]
    team_games = [
        make_team_game(game_id, day=later(offset), win=win)
        for game_id, offset, win in results
    ]
    densities = [
        ("0", 2, 50.0),
        ("1", 1, 100.0),
        ("2+", 1, None),
        ("all", 4, approx(200 / 3)),
    ]
    assert answer(queries.fatigue_breakdown, {TEAM_GAMES: team_games}) == [
        (month, venue, *density, 88.0, None)
        for month in ("2026-01", "all")
        for venue in ("all", "home")
        for density in densities
    ]


def test_matchup_preview(answer):
    games = [
        make_game("a"),
        make_game("b", 2, 1, away_points=None),
        make_game("c", 2, 1, later(3)),
    ]
    team_games = [
        make_team_game("a", plus_minus=8.0),
        make_team_game("b"),
        make_team_game("c", day=later(3)),
    ]
    assert answer(queries.matchup_preview, {GAMES: games, TEAM_GAMES: team_games}) == [
        ("a", DAY, 1, 2, None, None, None, None, 0, 0, 0),
        ("b", DAY, 2, 1, None, 0, None, 8.0, 0, 0, 0),
        ("c", later(3), 2, 1, None, 3, None, 8.0, 2, 0, 1),
    ]


def test_roster_form_entering_game(answer):
    team_games = [
        make_team_game("10"),
        make_team_game("9"),
        make_team_game("next", day=later(2)),
    ]
    player_games = [
        make_player_game("9", player_id, points=points)
        for player_id, points in ((1, 10), (2, 4), (3, None))
    ]
    player_games += [
        make_player_game("10", 4),
        make_player_game("away", 1, later(1), team_id=5, points=20),
    ]
    player_games.append(make_player_game("next", 1, later(2), points=99))
    assert answer(
        queries.roster_form_entering_game,
        {TEAM_GAMES: team_games, PLAYER_GAMES: player_games},
    ) == [
        (1, "10", DAY, None, 0, 0, None, None),
        (1, "9", DAY, None, 0, 0, None, None),
        (1, "next", later(2), "9", 3, 2, 19.0, 15.0),
    ]


def test_monthly_reliability(answer):
    games = [
        make_game("a"),
        make_game("b", day=later(21)),
        make_game("c", day=later(22)),
    ]
    team_games = [
        make_team_game("a", 1),
        make_team_game("a", 2, later(5)),
        make_team_game("b"),
    ]
    player_games = [make_player_game("other"), make_player_game("a", day=later(1))]
    tables = {GAMES: games, TEAM_GAMES: team_games, PLAYER_GAMES: player_games}
    assert answer(queries.monthly_reliability, tables) == [
        (1, date(2026, 1, 1), "Jan", 2, 1, 2, 1),
        (1, date(2026, 2, 1), "Feb", 1, 0, 1, 0),
    ]


def test_form_as_known(answer):
    run_at_noon = make_load_run(DAY, 8 * 60)
    run_before_noon = make_load_run(later(1), 8 * 60 - 0.001)
    runs = [
        run_at_noon,
        make_load_run(DAY, 9999),
        run_before_noon,
        make_load_run(later(2), status="failed"),
    ]
    tables = {
        PLAYER_GAMES: make_consecutive_player_games(1, [10, None, 30, 40]),
        RUNS: runs,
    }
    assert [row[3:] for row in answer(queries.form_as_known, tables)] == [
        (0, None, None, None, None, 0),
        (0, None, None, None, None, 1),
        (2, 10.0, 30.0, 1.0, 1.0, 0),
        (2, 10.0, 30.0, 1.0, 1.0, 1),
    ]


def test_absence_impact(answer):
    results = enumerate([(1, 4.0), (0, -6.0), (None, None), (0, -2.0), (1, 9.0)])
    team_games = [
        make_team_game(str(n), 1, later(n), win=win, plus_minus=margin)
        for n, (win, margin) in results
    ]
    player_games = [
        make_player_game("0"),
        make_player_game("3", day=later(3)),
        make_player_game("0", 12, later(9)),
    ]
    assert answer(
        queries.absence_impact, {PLAYER_GAMES: player_games, TEAM_GAMES: team_games}
    ) == [
        (1, 1, 11, 2, 2, 0.5, 0.0, 1.0, -6.0),
        (1, 1, 12, 0, 0, None, None, None, None),
    ]


def test_team_efficiency(answer):
    typical_stats = dict(
        points=60, fga=40, fgm=18, fg3m=4, fta=25, ftm=20, oreb=6, tov=5
    )
    zero_possession_stats = dict(
        points=0, fga=0, fgm=0, fg3m=0, fta=25, oreb=11, dreb=18, tov=0
    )
    team_games = [
        make_team_game("a", 1, **typical_stats),
        make_team_game("a", 2, **zero_possession_stats),
        make_team_game("alone", 1, **typical_stats),
    ]
    typical_metrics = (1, 50.0, 120.0, 0.5, 0.1, 0.25, 0.5)
    zero_possession_metrics = (1, 0.0, None, None, None, None, None)
    assert answer(queries.team_efficiency, {TEAM_GAMES: team_games}) == [
        (1, 1, "defense", *zero_possession_metrics),
        (1, 1, "offense", *typical_metrics),
        (1, 2, "defense", *typical_metrics),
        (1, 2, "offense", *zero_possession_metrics),
    ]
