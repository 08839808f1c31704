"""Entry points for reports on a table source. Materialized marts are reused when up to date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtlake.gold import marts
from courtlake.gold.building import read_or_compute
from courtlake.reports import (
    availability,
    coverage,
    players,
    previews,
    rest,
    scoring,
    summary,
    teams,
)
from courtlake.schemas import GAMES, PLAYER_GAMES, PLAYERS, RUNS, TEAM_GAMES, TEAMS
from courtlake.sources.store import TableStore
from courtlake.sources.tables import Source, open_source, read_table, read_tables

DEFAULT_DAY = "2026-01-16"


def scoring_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's top twelve players by points per game (minimum 55 games)."""
    return scoring.rank_scoring_leaders(
        *read_tables(spark, source, PLAYER_GAMES, PLAYERS, TEAMS)
    )


def leader_form_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rolling form of each league's top five scorers over the season."""
    return scoring.compute_leader_trends(
        *read_tables(spark, source, PLAYER_GAMES, PLAYERS)
    )


def hottest_players(
    spark: SparkSession, source: Source, day: date | str = DEFAULT_DAY
) -> DataFrame:
    """Return each league's top eight players by form entering ``day``, with that day's points."""
    tables = open_source(spark, source)
    if tables.holds(marts.PLAYER_FORM):
        return scoring.rank_scorers_by_form(
            tables.read(marts.PLAYER_FORM), tables.read(PLAYERS), day
        )
    player_games = tables.read(PLAYER_GAMES)
    form = scoring.compute_form_for_date(player_games, day)
    return scoring.rank_scorers_by_form(
        form, tables.read(PLAYERS), day, lines=player_games
    )


def trending_players(
    spark: SparkSession, source: Source, day: date | str = DEFAULT_DAY
) -> DataFrame:
    """Return each league's eight biggest scoring risers and fallers entering ``day``."""
    return scoring.find_risers_and_fallers(
        *read_tables(spark, source, PLAYER_GAMES, PLAYERS), day
    )


def player_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's games and minutes played in the 7 and 28 days before every game."""
    return players.compute_workload(read_table(spark, source, PLAYER_GAMES))


def player_team_stints(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's team history as dated stints; the player dimension keeps no history."""
    return players.compute_team_stints(read_table(spark, source, PLAYER_GAMES))


def scouting_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return season scouting metrics for players with at least twenty games in a league."""
    return players.compute_scouting_metrics(
        *read_tables(spark, source, PLAYER_GAMES, PLAYERS)
    )


def form_as_known(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's point-in-time form, using only data loaded by noon UTC on game day."""
    return availability.compute_point_in_time_form(
        *read_tables(spark, source, PLAYER_GAMES, RUNS)
    )


def absence_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each team's results with and without each player during that player's tenure."""
    return availability.compute_with_without_splits(
        *read_tables(spark, source, PLAYER_GAMES, TEAM_GAMES)
    )


def team_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's pace and its offensive and defensive efficiency rates."""
    return teams.compute_efficiency(read_table(spark, source, TEAM_GAMES))


def team_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return wins and average point differential per team, with the league's median wins."""
    return teams.compute_team_performance(
        *read_tables(spark, source, TEAM_GAMES, TEAMS)
    )


def team_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return each team's recent record, margin and streak entering every game."""
    return teams.form(read_table(spark, source, TEAM_GAMES))


def daily_standings(spark: SparkSession, source: Source) -> DataFrame:
    """Return league standings as of the start of each game date."""
    return teams.compute_standings(read_table(spark, source, TEAM_GAMES))


def neutral_site_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return neutral-site games with both teams' abbreviations."""
    return teams.find_neutral_games(*read_tables(spark, source, GAMES, TEAMS))


def rest_advantage(spark: SparkSession, source: Source) -> DataFrame:
    """Return win rate by the difference in rest days between a team and its opponent."""
    return rest.compute_rest_advantage(_load_schedule(spark, source))


def back_to_back_games(spark: SparkSession, source: Source) -> DataFrame:
    """Return each league's first eight games on the second day of a back-to-back, with results."""
    return rest.find_back_to_backs(
        _load_schedule(spark, source), read_table(spark, source, TEAMS)
    )


def player_rest_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each player's scoring with their form, split by their team's days of rest."""
    games_with_form = marts.with_form(
        marts.player_history(read_table(spark, source, PLAYER_GAMES))
    )
    return rest.compute_player_rest_splits(
        games_with_form, _load_schedule(spark, source)
    )


def fatigue_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return team results by schedule density, venue and month, with all subtotals."""
    return rest.compute_fatigue_splits(read_table(spark, source, TEAM_GAMES))


def matchup_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return both teams' rest, form and prior head-to-head record for each game."""
    return previews.build_matchups(*read_tables(spark, source, GAMES, TEAM_GAMES))


def roster_form_entering_game(spark: SparkSession, source: Source) -> DataFrame:
    """Return the combined form of each team's expected lineup, using only earlier game dates."""
    return previews.compute_roster_form(
        *read_tables(spark, source, TEAM_GAMES, PLAYER_GAMES)
    )


def coverage_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single-row summary of the warehouse's row counts and date range."""
    return coverage.summarize_coverage(
        *read_tables(spark, source, GAMES, PLAYER_GAMES, TEAM_GAMES)
    )


def monthly_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Count games, player rows and complete dates per league and month."""
    return coverage.summarize_coverage_by_month(
        _load_completeness(spark, source), read_table(spark, source, PLAYER_GAMES)
    )


def quality_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return six completeness metrics in long format, with an overall completeness flag."""
    return coverage.summarize_quality_metrics(_load_completeness(spark, source))


def publish_season_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Write each league's JSON summary to a scratch directory and return the written documents."""
    return summary.publish_summaries(
        TableStore.scratch(spark, "reports"), open_source(spark, source)
    )


def _load_schedule(spark: SparkSession, source: Source) -> DataFrame:
    return read_or_compute(open_source(spark, source), marts.SCHEDULE_CONTEXT)


def _load_completeness(spark: SparkSession, source: Source) -> DataFrame:
    return read_or_compute(open_source(spark, source), marts.COMPLETENESS)
