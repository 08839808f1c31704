"""The season summary: one JSON document per league."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions.numbers import rounded_ratio
from courtlake.gold.building import read_or_compute
from courtlake.gold.marts import SCHEDULE_CONTEXT
from courtlake.reports import coverage, rest, scoring
from courtlake.schemas import GAMES, PLAYER_GAMES, PLAYERS, TEAM_GAMES, TEAMS, Table
from courtlake.sources.store import TableStore
from courtlake.sources.tables import TableReader

SEASON_SUMMARIES = Table(
    "season_summary",
    {
        "league_id": "bigint",
        **dict.fromkeys(
            ["games", "player_rows", "team_rows", "players", "game_dates"], "bigint"
        ),
        "first_date": "date",
        "last_date": "date",
        "scoring_leaders": (
            "array<struct<player_name:string,team:string,games:bigint,ppg:double,"
            "total_points:bigint>>"
        ),
        "rest_results": "array<struct<rest_advantage:string,win_pct:double,team_games:bigint>>",
    },
    key=["league_id"],
    format="json",
)


def build_season_summaries(reader: TableReader) -> DataFrame:
    """Build coverage metrics, scoring leaders and rest results for every league that has games."""
    games, player_games, team_games = map(
        reader.read, (GAMES, PLAYER_GAMES, TEAM_GAMES)
    )
    leaders = scoring.rank_scoring_leaders(
        player_games, reader.read(PLAYERS), reader.read(TEAMS)
    )
    rest_results = rest.aggregate_by_rest_edge(
        read_or_compute(reader, SCHEDULE_CONTEXT), by=["league_id"]
    )
    rest_results = rest_results.withColumn(
        "win_pct", rounded_ratio("100 * wins", "decided")
    )
    leader_struct = F.struct("player_name", "team", "games", "ppg", "total_points")
    rest_struct = F.struct("rest_advantage", "win_pct", "team_games")
    return (
        coverage.summarize_coverage(games, player_games, team_games, ["league_id"])
        .filter("games > 0")
        .transform(
            _with_array_column, "scoring_leaders", leaders, leader_struct, order="place"
        )
        .transform(
            _with_array_column,
            "rest_results",
            rest_results,
            rest_struct,
            order="sort_key",
        )
    )


def publish_summaries(store: TableStore, reader: TableReader) -> DataFrame:
    """Overwrite the season summaries as JSON Lines and return the stored table."""
    with store.change() as txn:
        txn.replace(SEASON_SUMMARIES, build_season_summaries(reader))
    return store.read(SEASON_SUMMARIES)


def _with_array_column(
    leagues: DataFrame, name: str, rows: DataFrame, entry: Column, order: str
) -> DataFrame:
    """Collect each league's ``rows`` into an array column sorted by ``order``.

    The arrays stay small: at most twelve leaders or five rest labels per league.
    """
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(order, entry.alias("entry")))
    )["entry"]
    aggregated = rows.groupBy("league_id").agg(sorted_entries.alias(name))
    return leagues.join(aggregated, "league_id", "left").withColumn(
        name, F.coalesce(name, F.array())
    )
