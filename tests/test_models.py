"""Test ratings and estimates against brute-force references, and forecasts on held-out games."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from courtlake import definitions
from courtlake.models import elo, forecasts, queries, sketches, styles
from courtlake.schemas import GAMES, PLAYER_GAMES, TEAM_GAMES
from courtlake.sources.tables import DataFolder
from tests.builders import make_game, later, make_player_game, make_team_game
from tests.support import (
    assert_same_rows,
    column,
    read_records,
    collect_records,
    run_sql,
)

CUTOFF = date(2026, 3, 1)


def run_reference_query(name: str, folder: str) -> pd.DataFrame:
    return run_sql(definitions.load()[name], folder).to_pandas()


def read_pandas_table(folder: str, table) -> pd.DataFrame:
    return pd.DataFrame(read_records(folder, table))


def compute_style_profiles(folder: str) -> pd.DataFrame:
    player_games = (
        read_pandas_table(folder, PLAYER_GAMES)
        .dropna(subset=styles.STYLE_STATS)
        .query("minutes > 0")
    )
    by_player = player_games.groupby("player_id")
    rates = by_player[styles.STYLE_STATS].sum().div(by_player.minutes.sum(), axis=0)
    rates = rates[by_player.size() >= 20]
    return (rates - rates.mean()) / rates.std(ddof=0)


def test_adjusted_ratings_match_linear_system_solution(spark, messy_folder):
    games = (
        read_pandas_table(messy_folder, GAMES)
        .dropna()
        .query("home_team_id != away_team_id")
    )
    team_ids = sorted({*games.home_team_id, *games.away_team_id})
    matchup_counts = np.zeros((len(team_ids), len(team_ids)))
    margins = np.zeros(len(team_ids))
    for played in games.itertuples():
        team_indices = [
            team_ids.index(played.home_team_id),
            team_ids.index(played.away_team_id),
        ]
        matchup_counts[team_indices, team_indices[::-1]] += 1
        margins[team_indices] += np.array([1, -1]) * (
            played.home_points - played.away_points
        )
    played = matchup_counts.sum(axis=1)
    expected_ratings = np.linalg.solve(
        np.diag(played + 10) - matchup_counts, 1000 + margins
    )

    actual = (
        queries.opponent_adjusted_ratings(spark, messy_folder)
        .orderBy("team_id")
        .toPandas()
    )
    assert (list(actual.team_id), list(actual.games)) == (team_ids, list(played))
    assert actual.avg_margin.to_numpy() == approx(margins / played)
    assert actual.rating.to_numpy() == approx(expected_ratings, rel=1e-5)
    assert actual.schedule_strength.to_numpy() == approx(
        matchup_counts @ expected_ratings / played, rel=1e-5
    )


def compute_reference_elo(games: list[dict]) -> list[dict]:
    ratings = defaultdict(lambda: 1500.0)
    rated_games = []
    for day in sorted({game["game_date"] for game in games}):
        start_of_day_ratings = ratings.copy()
        for game in (game for game in games if game["game_date"] == day):
            home, away = (
                (game["league_id"], game[f"{side}_team_id"])
                for side in ("home", "away")
            )
            expected_score = 1 / (
                1
                + 10
                ** ((start_of_day_ratings[away] - start_of_day_ratings[home]) / 400)
            )
            row = {name: game[name] for name in ("game_id", "league_id", "game_date")}
            pregame_ratings = {
                "home_rating": start_of_day_ratings[home],
                "away_rating": start_of_day_ratings[away],
            }
            rated_games.append(
                {**row, **pregame_ratings, "home_expected": expected_score}
            )
            if None not in (game["home_points"], game["away_points"]):
                actual_score = (
                    float(np.sign(game["home_points"] - game["away_points"]) + 1) / 2
                )
                ratings[home] += 20 * (actual_score - expected_score)
                ratings[away] -= 20 * (actual_score - expected_score)
    return rated_games


def test_elo_matches_sequential_reference(spark, messy_folder):
    expected = compute_reference_elo(read_records(messy_folder, GAMES))
    assert_same_rows(
        collect_records(queries.elo_entering_game(spark, messy_folder)), expected
    )


def test_elo_matches_reference_when_league_exceeds_task_limit(folder_of, messy_folder):
    games = [
        {**game, "game_date": later(n % 4), "league_id": min(game["league_id"], 2)}
        for n, game in enumerate(read_records(messy_folder, GAMES))
    ]
    min_league_games = min(Counter(game["league_id"] for game in games).values())
    ratings_df = elo.compute_pregame_ratings(
        folder_of({GAMES: games}).read(GAMES), max_task_games=min_league_games
    )
    assert_same_rows(collect_records(ratings_df), compute_reference_elo(games))


def test_active_player_estimates_are_exact_at_low_cardinality(spark, messy_folder):
    player_games = read_pandas_table(messy_folder, PLAYER_GAMES)

    def count_players(start_date: date, end_date: date) -> int:
        return player_games.player_id[
            player_games.game_date.between(start_date, end_date)
        ].nunique()

    expected = [
        (
            day,
            row_count,
            count_players(day, day),
            count_players(day - timedelta(27), day),
            count_players(date.min, day),
        )
        for day, row_count in sorted(Counter(player_games.game_date).items())
    ]
    assert (
        sorted(queries.approx_active_players(spark, messy_folder).collect()) == expected
    )


def test_active_player_estimates_are_close_and_deterministic_at_high_cardinality(spark):
    date_expr = "date_add(DATE '2026-01-01', int(id div 100000) * 20) AS game_date"
    player_games_df = spark.range(300_000).selectExpr("id AS player_id", date_expr)
    estimates = sorted(
        sketches.estimate_active_players(player_games_df.repartition(3)).collect()
    )
    assert estimates == sorted(
        sketches.estimate_active_players(player_games_df.repartition(7)).collect()
    )
    exact_counts = 100_000 * np.array([[1, 1, 1], [1, 2, 2], [1, 2, 3]])
    assert np.array([row[2:] for row in estimates]) == approx(exact_counts, rel=0.03)


@pytest.mark.parametrize("folder", ["messy_folder", "larger_folder"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, folder):
    folder = request.getfixturevalue(folder)
    player_games = read_pandas_table(folder, PLAYER_GAMES)
    months = player_games.game_date.map(lambda day: f"{day:%Y-%m}")
    actual = collect_records(queries.approx_stat_quantiles(spark, folder))
    assert len(actual) == len(sketches.BENCHMARK_STATS) * (months.nunique() + 1)
    for row in actual:
        values = player_games[row["stat"]][
            (months == row["period"]) | (row["period"] == "all")
        ].dropna()
        assert row["value_count"] == len(values)
        for name, probability in sketches.QUANTILES.items():
            assert (values == row[name]).any()
            assert (values < row[name]).mean() <= probability + 0.005
            assert (values <= row[name]).mean() >= probability - 0.005


def test_rest_effect_is_null_when_rest_never_differs(spark, folder_of):
    games = [make_game(str(n), day=later(n), home_points=80 + n) for n in range(9)]
    team_games = [
        make_team_game(str(n), team_id, later(n), plus_minus=float(n * team_id))
        for n in range(9)
        for team_id in (1, 2)
    ]
    fit_df = queries.adjusted_rest_effect(
        spark, folder_of({GAMES: games, TEAM_GAMES: team_games})
    )
    assert [row[1:] for row in fit_df.collect()] == [(None, None, 8)] * 3


def test_similar_players_match_exact_nearest_neighbours(spark, messy_folder):
    profiles = compute_style_profiles(messy_folder)
    expected = [
        {
            "player_id": player_id,
            "place": rank,
            "similar_player_id": neighbour_id,
            "distance": distance,
        }
        for player_id, profile in profiles.iterrows()
        for rank, (neighbour_id, distance) in enumerate(
            (profiles.drop(player_id) - profile)
            .apply(np.linalg.norm, axis=1)
            .nsmallest(5)
            .items(),
            1,
        )
    ]
    assert_same_rows(
        collect_records(queries.similar_players(spark, messy_folder)), expected
    )


def compute_converged_k_means_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        centroids = (
            pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().to_numpy()
        )
    return (distances.min(axis=1) ** 2).sum()


@pytest.mark.parametrize("folder", ["messy_folder", "larger_folder"])
def test_archetype_clustering_converges_with_low_inertia(spark, store, request, folder):
    folder = request.getfixturevalue(folder)
    player_games_df = DataFolder(spark, folder).read(PLAYER_GAMES)
    assignments = (
        styles.cluster_archetypes(store, styles.build_player_profiles(player_games_df))
        .orderBy("player_id")
        .toPandas()
    )

    profiles = compute_style_profiles(folder)
    centroids = profiles.groupby(assignments.archetype.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert assignments.distance.to_numpy() == approx(
        distances[assignments.index, assignments.archetype]
    )
    assert (distances.argmin(axis=1) == assignments.archetype).mean() >= 0.98
    best_cost = min(
        compute_converged_k_means_cost(profiles.to_numpy(), seed) for seed in range(10)
    )
    assert (assignments.distance**2).sum() <= 1.15 * best_cost

    stored_archetypes = store.read(styles.ARCHETYPES).orderBy("archetype").toPandas()
    assert list(stored_archetypes.players) == list(
        assignments.groupby("archetype").size()
    )
    assert stored_archetypes.filter(like="mean_").to_numpy() == approx(centroids)


@pytest.mark.parametrize("kinds", [1, 2, 5, 6])
def test_archetype_clustering_handles_few_distinct_profiles(spark, folder_of, kinds):
    player_games = [
        make_player_game(
            str(n), player_id, points=2 ** (player_id % kinds), minutes=30.0
        )
        for player_id in range(12)
        for n in range(20 + player_id)
    ]
    assignments_df = queries.player_archetypes(
        spark, folder_of({PLAYER_GAMES: player_games})
    )
    assert set(column(assignments_df, "archetype")) == set(range(min(kinds, 5)))
    assert assignments_df.where("distance > 1e-9").count() == (4 if kinds == 6 else 0)


def test_equal_rates_give_identical_profiles_despite_floating_point_error(folder_of):
    player_games = [
        make_player_game(str(n), p, minutes=30.1)
        for p in range(7)
        for n in range(20 + p)
    ]
    profiles_df = styles.build_player_profiles(
        folder_of({PLAYER_GAMES: player_games}).read(PLAYER_GAMES)
    )
    assert column(profiles_df, "vector") == [[0.0] * 6] * 7


def test_win_probabilities_beat_home_win_rate_on_held_out_games(
    spark, store, larger_folder
):
    tables = map(DataFolder(spark, larger_folder).read, (GAMES, TEAM_GAMES))
    predictions = forecasts.predict_win_probabilities(store, *tables, CUTOFF).toPandas()
    games = read_pandas_table(larger_folder, GAMES)
    assert sorted(predictions.game_id) == sorted(
        games.game_id[games.game_date >= CUTOFF]
    )
    assert predictions.home_win_probability.between(0, 1, inclusive="neither").all()

    training_games = (
        games[games.game_date < CUTOFF].dropna().query("home_points != away_points")
    )
    home_win_rate = (training_games.home_points > training_games.away_points).mean()
    eval_rows = predictions.dropna()
    model_log_loss, baseline_log_loss = (
        -np.log(np.where(eval_rows.home_win == 1, probability, 1 - probability)).mean()
        for probability in (eval_rows.home_win_probability, home_win_rate)
    )
    assert model_log_loss <= 0.97 * baseline_log_loss
    (metrics,) = collect_records(store.read(forecasts.MODEL_SCORES))
    assert (metrics["model"], metrics["baseline"]) == approx(
        (model_log_loss, baseline_log_loss)
    )


def test_points_forecasts_beat_rolling_average_on_held_out_games(
    spark, store, larger_folder
):
    tables = map(DataFolder(spark, larger_folder).read, (PLAYER_GAMES, TEAM_GAMES))
    eval_rows = forecasts.forecast_points(store, *tables, CUTOFF).toPandas().dropna()
    model_rmse, baseline_rmse = (
        np.sqrt(((forecast - eval_rows.points) ** 2).mean())
        for forecast in (eval_rows.predicted_points, eval_rows.baseline_points)
    )
    assert len(eval_rows) >= 5000 and model_rmse < baseline_rmse
    (metrics,) = collect_records(store.read(forecasts.MODEL_SCORES))
    assert (metrics["model"], metrics["baseline"]) == approx(
        (model_rmse, baseline_rmse)
    )


def test_baseline_is_mean_of_last_ten_games_on_earlier_dates(
    spark, messy_folder, small_blocks
):
    reference_sql = f"""
        SELECT game_id, player_id, points,
               (SELECT list_avg(list(e.points ORDER BY e.game_date DESC, e.game_id DESC)[1:10])
                FROM stg_player_game e
                WHERE e.player_id = p.player_id AND e.game_date < p.game_date) AS baseline_points
        FROM stg_player_game p WHERE game_date >= DATE '{CUTOFF}'"""
    predictions = collect_records(queries.points_forecast_model(spark, messy_folder))
    assert all(0 <= row.pop("predicted_points") < 100 for row in predictions)
    assert_same_rows(predictions, run_sql(reference_sql, messy_folder).to_pylist())


@pytest.mark.parametrize(
    "query, label",
    [
        (queries.win_probability_model, "home_win"),
        (queries.points_forecast_model, "points"),
    ],
)
def test_forecasts_use_only_earlier_dates(spark, folder_of, messy_folder, query, label):
    perturbation_date = CUTOFF + timedelta(5)
    overrides = {
        "home_points": 0,
        "win": 0,
        "points": 70,
        "minutes": 48.0,
        "plus_minus": -60.0,
    }
    tables = {
        table: [
            {**row, **overrides} if row["game_date"] >= perturbation_date else row
            for row in read_records(messy_folder, table)
        ]
        for table in (GAMES, TEAM_GAMES, PLAYER_GAMES)
    }
    future_game_ids = {
        row["game_id"]
        for rows in tables.values()
        for row in rows
        if row["game_date"] > perturbation_date
    }
    original_predictions, perturbed_predictions = (
        [
            row
            for row in collect_records(query(spark, source).drop(label))
            if row["game_id"] not in future_game_ids
        ]
        for source in (messy_folder, folder_of(tables))
    )
    assert original_predictions
    assert_same_rows(perturbed_predictions, original_predictions)


def test_win_probability_is_one_half_without_team_history(spark, folder_of):
    predictions_df = queries.win_probability_model(
        spark, folder_of({GAMES: [make_game("first", day=CUTOFF)]})
    )
    assert column(predictions_df, "home_win_probability") == [0.5]


@pytest.mark.parametrize(
    "query",
    [
        queries.opponent_adjusted_ratings,
        queries.elo_entering_game,
        queries.approx_active_players,
        queries.approx_stat_quantiles,
        queries.rest_advantage_intervals,
        queries.similar_players,
        queries.player_archetypes,
        queries.win_probability_model,
        queries.points_forecast_model,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
