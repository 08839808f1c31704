"""Ratings, estimates and forecasts over a table source. Models are saved to a scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlake.gold.building import read_or_compute
from courtlake.gold.marts import SCHEDULE_CONTEXT
from courtlake.models import elo, forecasts, ratings, rest_effects, sketches, styles
from courtlake.schemas import GAMES, PLAYER_GAMES, TEAM_GAMES
from courtlake.sources.store import TableStore
from courtlake.sources.tables import Source, open_source, read_table, read_tables

DEFAULT_CUTOFF = "2026-03-01"


def opponent_adjusted_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Rate all teams by point differential, adjusted for strength of schedule."""
    return ratings.compute_adjusted_ratings(read_table(spark, source, GAMES))


def elo_entering_game(spark: SparkSession, source: Source) -> DataFrame:
    """Compute both teams' pre-game Elo ratings for every game, using only earlier dates."""
    return elo.compute_pregame_ratings(read_table(spark, source, GAMES))


def approx_active_players(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct players per date, over the trailing 28 days and season to date."""
    return sketches.estimate_active_players(read_table(spark, source, PLAYER_GAMES))


def approx_stat_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles for typical, good and exceptional games, per stat and month."""
    return sketches.estimate_stat_quantiles(read_table(spark, source, PLAYER_GAMES))


def rest_advantage_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute bootstrap 95% confidence intervals for the win rate of the better-rested team."""
    schedule = read_or_compute(open_source(spark, source), SCHEDULE_CONTEXT)
    return rest_effects.bootstrap_win_rate_intervals(schedule)


def adjusted_rest_effect(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate an extra rest day's effect on point margin, controlling for venue and team form."""
    return rest_effects.fit_margin_regression(
        *read_tables(spark, source, GAMES, TEAM_GAMES)
    )


def similar_players(spark: SparkSession, source: Source) -> DataFrame:
    """Find each regular player's five nearest neighbours by stat profile across all leagues."""
    return styles.find_similar_players(
        styles.build_player_profiles(read_table(spark, source, PLAYER_GAMES))
    )


def player_archetypes(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster regular players into five archetypes by their per-minute stats."""
    profiles = styles.build_player_profiles(read_table(spark, source, PLAYER_GAMES))
    return styles.cluster_archetypes(TableStore.scratch(spark, "models"), profiles)


def win_probability_model(
    spark: SparkSession, source: Source, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict home win probabilities from form, rest and venue for games on or after the cutoff."""
    tables = read_tables(spark, source, GAMES, TEAM_GAMES)
    return forecasts.predict_win_probabilities(
        TableStore.scratch(spark, "models"), *tables, cutoff
    )


def points_forecast_model(
    spark: SparkSession, source: Source, cutoff: date | str = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast points from player form, team rest and venue for games on or after the cutoff."""
    tables = read_tables(spark, source, PLAYER_GAMES, TEAM_GAMES)
    return forecasts.forecast_points(
        TableStore.scratch(spark, "models"), *tables, cutoff
    )
