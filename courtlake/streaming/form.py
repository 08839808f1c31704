"""Incrementally update player form and rest edges from box-score rows that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtlake.gold.marts import FORM_GAMES, FORM_STATS, rest
from courtlake.operators.buckets import add_rows, read_rows_by_keys
from courtlake.operators.counting import union_all
from courtlake.operators.merge import read_date_partitions_for_keys, upsert
from courtlake.operators.ranking import top_per_group
from courtlake.operators.skew import find_hot_keys, salted_join
from courtlake.schemas import GAME_ORDER, PLAYER_GAMES, Table
from courtlake.session import run_concurrently
from courtlake.sources.scratch import materialize
from courtlake.sources.store import Transaction
from courtlake.streaming.sink import StreamJob

_FORM_COLUMNS = [*GAME_ORDER, *FORM_STATS]
_MEANS = {f"avg_{stat}_last_10": stat for stat in FORM_STATS}

CURRENT_FORM = Table(
    "current_player_form",
    {
        "player_id": "bigint",
        "games_seen": "bigint",
        "last_game_id": "string",
        "last_game_date": "date",
        "games_last_10": "bigint",
        **dict.fromkeys(_MEANS, "double"),
        "last_lines": f"array<struct<{','.join(f'{c}:{PLAYER_GAMES.types[c]}' for c in _FORM_COLUMNS)}>>",
    },
    key=["player_id"],
    day="last_game_date",
)

_GAME_SIDE_TYPES = {
    "game_id": "string",
    "team_id": "bigint",
    "game_date": "date",
    "win": "int",
}
_TEAM_DAY_KEY = ["team_id", "game_date"]

GAME_SIDES = Table("game_side", {"bucket": "int", **_GAME_SIDE_TYPES}, hashed="game_id")

# The first game per team and date within each micro-batch.
TEAM_DAYS = Table(
    "team_day",
    {"bucket": "int", "team_id": "bigint", "game_date": "date", "game_id": "string"},
    hashed="team_id",
)

REST_EDGES = Table(
    "rest_edge",
    {
        "game_id": "string",
        "team_id": "bigint",
        "opponent_id": "bigint",
        "game_date": "date",
        **dict.fromkeys(["win", "days_rest", "opponent_days_rest", "rest_edge"], "int"),
    },
    key=["game_id", "team_id", "opponent_id"],
    day="game_date",
)


def player_form_job(player_games: DataFrame) -> StreamJob:
    """Build a job that upserts the next-game form of every player in each micro-batch.

    A player's row stores their last ten games, which are all that a new or late game can displace.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        batch_counts = batch.groupBy("player_id").agg(F.count("*").alias("arrived"))
        existing = read_date_partitions_for_keys(txn, CURRENT_FORM, batch)
        affected_players = materialize(
            batch_counts.join(existing, "player_id", "left").selectExpr(
                "player_id", "arrived + nvl(games_seen, 0) AS games_seen", "last_lines"
            )
        )
        candidate_games = batch.select("player_id", *_FORM_COLUMNS).unionByName(
            affected_players.selectExpr("player_id", "inline(last_lines)")
        )
        form = (
            top_per_group(
                candidate_games,
                ["player_id"],
                [F.desc(c) for c in GAME_ORDER],
                FORM_GAMES,
            )
            .groupBy("player_id")
            .agg(
                F.min_by("game_id", "place").alias("last_game_id"),
                F.max("game_date").alias("last_game_date"),
                F.count("*").alias("games_last_10"),
                *[F.avg(stat).alias(name) for name, stat in _MEANS.items()],
                F.collect_list(F.struct(*_FORM_COLUMNS)).alias("last_lines"),
            )
        )
        upsert(
            txn,
            CURRENT_FORM,
            form.join(affected_players.drop("last_lines"), "player_id"),
        )

    return StreamJob(
        "player_form", player_games.select("player_id", *_FORM_COLUMNS), process_batch
    )


def rest_edges_job(team_games: DataFrame) -> StreamJob:
    """Build a job that compares opponents' rest days, correcting them when earlier games arrive late.

    Each micro-batch pairs only its own games and those whose rest it changes, even for a team that
    appears in every batch, and reads only the buckets for those games and their teams. A team's
    first game on a date gets the rest days since its previous game date; later games get zero.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        changed_games = _find_games_with_changed_rest(
            read_rows_by_keys(txn, TEAM_DAYS, batch), batch
        )
        affected_games = materialize(
            changed_games.union(batch.select("game_id")).distinct()
        )
        rows_by_table = {
            GAME_SIDES: batch,
            TEAM_DAYS: _first_game_per_team_day(batch, "game_id"),
        }
        run_concurrently(
            txn.spark, [partial(add_rows, txn, *item) for item in rows_by_table.items()]
        )

        sides = materialize(read_rows_by_keys(txn, GAME_SIDES, affected_games))
        team_days = _first_game_per_team_day(
            read_rows_by_keys(txn, TEAM_DAYS, sides), "first_game_id"
        )
        team_rest = team_days.withColumns(
            rest(Window.partitionBy("team_id").orderBy("game_date"))
        )
        hot_keys = find_hot_keys(sides, _TEAM_DAY_KEY, ["game_id"])
        days_rest = F.expr("if(game_id = first_game_id, days_rest, 0)")
        sides = materialize(
            salted_join(sides, team_rest, _TEAM_DAY_KEY, hot_keys).withColumn(
                "days_rest", days_rest
            )
        )
        opponents = sides.selectExpr(
            "game_id", "team_id AS opponent_id", "days_rest AS opponent_days_rest"
        )
        matchups = sides.join(opponents, "game_id").filter("team_id <> opponent_id")
        rest_edge = F.col("days_rest") - F.col("opponent_days_rest")
        upsert(txn, REST_EDGES, matchups.withColumn("rest_edge", rest_edge))

    return StreamJob("rest_edges", team_games.select(*_GAME_SIDE_TYPES), process_batch)


def _first_game_per_team_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(_TEAM_DAY_KEY).agg(F.min("game_id").alias(name))


def _find_games_with_changed_rest(
    stored_days: DataFrame, batch: DataFrame
) -> DataFrame:
    """Find stored first games of a team day that the batch displaces or that now follow a new date."""
    team_window = Window.partitionBy("team_id").orderBy("game_date")
    follows_new_date = F.lag(F.isnull("stored")).over(team_window)
    return (
        union_all([stored_days.withColumnRenamed("game_id", "stored"), batch])
        .groupBy(_TEAM_DAY_KEY)
        .agg(F.min("stored").alias("stored"), F.min("game_id").alias("arriving"))
        .withColumn(
            "is_changed", follows_new_date | (F.col("arriving") < F.col("stored"))
        )
        .filter("is_changed AND stored IS NOT NULL")
        .selectExpr("stored AS game_id")
    )
