"""Team ratings from point differentials, adjusted for strength of schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.operators.linear import solve_conjugate_gradient
from courtlake.sources.scratch import materialize

MEAN_RATING = 100.0
PRIOR_DRAWS = 10


def compute_adjusted_ratings(
    games: DataFrame, max_relative_error: float = 1e-5
) -> DataFrame:
    """Rate each team as the per-game mean of its margin plus its opponent's rating.

    Ratings are regularized with a prior of ten draws against an average team. This shrinks teams
    with few games toward the mean and makes the solution unique even for disconnected leagues.
    """
    unpivot_expr = """stack(2,
        home_team_id, away_team_id, home_margin,
        away_team_id, home_team_id, -home_margin) AS (node, neighbour, margin)"""
    matchups = materialize(
        games.withColumn("home_margin", F.expr("double(home_points) - away_points"))
        .filter("home_margin IS NOT NULL AND home_team_id <> away_team_id")
        .selectExpr(unpivot_expr)
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("weight"), F.sum("margin").alias("margin"))
    )
    # Every team starts at the mean rating, so its initial residual is its total margin.
    equations = matchups.groupBy("node").agg(
        (F.sum("weight") + PRIOR_DRAWS).alias("diagonal"),
        F.lit(MEAN_RATING).alias("x"),
        F.sum("margin").alias("residual"),
    )
    # The matrix is diagonally dominant by PRIOR_DRAWS, so error <= residual / PRIOR_DRAWS.
    ratings = solve_conjugate_gradient(
        equations, matchups, max_relative_error * PRIOR_DRAWS
    )
    return (
        matchups.join(ratings.withColumnRenamed("node", "neighbour"), "neighbour")
        .groupBy("node")
        .agg(
            F.sum("weight").alias("games"),
            F.sum("margin").alias("margin"),
            F.expr("sum(weight * x) AS opposition"),
        )
        .join(ratings, "node")
        .selectExpr(
            "node AS team_id",
            "games",
            "margin / games AS avg_margin",
            "x AS rating",
            "opposition / games AS schedule_strength",
        )
    )
