"""Per-league Elo ratings as of the start of each game date.

Each date depends on the previous one, but leagues are independent. Normal-sized leagues are
therefore hash-bucketed and processed in memory within tasks. A league too large for one task is
processed with iterative joins, one date at a time, so that its games stay distributed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.counting import union_all
from courtlake.operators.merge import collect_distinct_dates
from courtlake.operators.skew import join_group_summary
from courtlake.schemas import GAMES, SIDES
from courtlake.session import get_shuffle_partitions
from courtlake.sources.scratch import new_scratch_path, stage_as_parquet
from courtlake.sources.tables import cluster_for_write

INITIAL_RATING = 1500.0
K_FACTOR = 20
SCALE = 400

_GAME_COLUMNS = ["game_id", "league_id", "game_date"]
_EXPECTED_HOME_SCORE = f"1 / (1 + power(10, (away_rating - home_rating) / {SCALE}))"


def compute_pregame_ratings(
    games: DataFrame, max_task_games: int = 1_000_000
) -> DataFrame:
    """Compute both teams' pre-game ratings and the home team's expected score for each game."""
    result_expr = "(signum(bigint(home_points) - away_points) + 1) / 2 AS result"
    games = games.selectExpr(
        *_GAME_COLUMNS, "home_team_id", "away_team_id", result_expr
    )
    counts = games.groupBy("league_id").agg(F.count("*").alias("games"))
    total_games, max_games = counts.selectExpr(
        "nvl(sum(games), 0)", "nvl(max(games), 0)"
    ).first()

    rating_dfs = []
    if max_games > max_task_games:
        oversized = counts.filter(F.col("games") > max_task_games)
        rating_dfs.append(
            _compute_ratings_with_joins(
                join_group_summary(games, oversized, ["league_id"], "left_semi")
            )
        )
        games = join_group_summary(games, oversized, ["league_id"], "left_anti")
    num_buckets = max(
        4 * total_games // max_task_games, get_shuffle_partitions(games.sparkSession)
    )
    rating_dfs.append(_compute_ratings_in_tasks(games, num_buckets))
    return union_all(rating_dfs).withColumn(
        "home_expected", F.expr(_EXPECTED_HOME_SCORE)
    )


def _compute_ratings_in_tasks(games: DataFrame, num_buckets: int) -> DataFrame:
    """Compute ratings per bucket of whole leagues, with one vectorized update per date."""

    def rate_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("game_date")
        team_keys = [
            np.column_stack([bucket["league_id"], bucket[f"{s}_team_id"]])
            for s in SIDES
        ]
        teams, team_indices = np.unique(
            np.concatenate(team_keys), axis=0, return_inverse=True
        )
        home, away = team_indices.reshape(2, -1)
        results = bucket["result"].to_numpy()
        _, day_starts = np.unique(bucket["game_date"].to_numpy(), return_index=True)

        ratings = np.full(len(teams), INITIAL_RATING)
        home_rating, away_rating = np.empty((2, len(bucket)))
        for rows in np.split(np.arange(len(bucket)), day_starts[1:]):
            home_rating[rows], away_rating[rows] = (
                ratings[home[rows]],
                ratings[away[rows]],
            )
            expected = 1 / (1 + 10 ** ((away_rating[rows] - home_rating[rows]) / SCALE))
            delta = np.nan_to_num(K_FACTOR * (results[rows] - expected))
            np.add.at(ratings, home[rows], delta)
            np.subtract.at(ratings, away[rows], delta)
        game_columns = {name: bucket[name] for name in _GAME_COLUMNS}
        return pa.table(
            {**game_columns, "home_rating": home_rating, "away_rating": away_rating}
        )

    schema = f"{games.select(_GAME_COLUMNS).schema.toDDL()}, home_rating double, away_rating double"
    bucketed = games.withColumn(
        "bundle", F.pmod(F.xxhash64("league_id"), F.lit(num_buckets))
    )
    return bucketed.groupBy("bundle").applyInArrow(rate_bucket, schema)


def _compute_ratings_with_joins(games: DataFrame) -> DataFrame:
    """Compute ratings date by date, writing each team's starting rating and delta at each step."""
    spark = games.sparkSession
    games = stage_as_parquet(cluster_for_write(GAMES, games), "elo-games")
    scratch_path = new_scratch_path(spark, "elo-ratings")
    home_delta = f"nvl({K_FACTOR} * (result - {_EXPECTED_HOME_SCORE}), 0)"
    unpivot_expr = f"""stack(2,
        home_team_id, home_rating, {home_delta},
        away_team_id, away_rating, -{home_delta}) AS (team_id, rating, gain)"""

    ratings = games.limit(0).selectExpr(
        "league_id", "home_team_id AS team_id", "0D AS rating"
    )
    for day in collect_distinct_dates("game_date", games):
        day_games = _with_ratings(
            games.filter(F.col("game_date") == day), ratings, ["league_id"]
        )
        snapshot = (
            union_all([ratings, day_games.selectExpr("league_id", unpivot_expr)])
            .groupBy("league_id", "team_id")
            .agg(F.max("rating").alias("before"), F.sum("gain").alias("gain"))
        )
        snapshot.write.parquet(f"{scratch_path}/game_date={day}")
        staged = spark.read.schema(snapshot.schema).parquet(
            f"{scratch_path}/game_date={day}"
        )
        ratings = staged.selectExpr(
            "league_id", "team_id", "before + nvl(gain, 0) AS rating"
        )

    pregame = spark.read.parquet(scratch_path).filter("gain IS NOT NULL")
    pregame = pregame.selectExpr(
        "league_id", "game_date", "team_id", "before AS rating"
    )
    rated_games = _with_ratings(games, pregame, ["league_id", "game_date"])
    return rated_games.select(*_GAME_COLUMNS, "home_rating", "away_rating")


def _with_ratings(games: DataFrame, ratings: DataFrame, keys: list[str]) -> DataFrame:
    for side in SIDES:
        lookup = ratings.selectExpr(
            *keys, f"team_id AS {side}_team_id", f"rating AS {side}_rating"
        )
        games = games.join(lookup, [*keys, f"{side}_team_id"], "left")
    return games.fillna(INITIAL_RATING, [f"{side}_rating" for side in SIDES])
