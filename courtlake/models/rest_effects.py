"""Confidence intervals and effect size estimates for rest advantage."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.reports.previews import with_home_away_context
from courtlake.reports.rest import aggregate_by_rest_edge
from courtlake.schemas import SIDES

TERMS = {
    "home_court": "if(is_neutral = 0, 1, 0)",
    "rest_edge": "greatest(-2, least(2, home_days_rest - away_days_rest))",
    "form_edge": "home_margin_prior_10 - away_margin_prior_10",
}

# Terms are treated as collinear if the determinant of their correlation matrix is at most this.
SINGULARITY_TOLERANCE = 1e-12


def bootstrap_win_rate_intervals(
    schedule: DataFrame, resamples: int = 1000, seed: int = 0
) -> DataFrame:
    """Return the better-rested team's win rate and 95% bootstrap interval per rest advantage.

    The win count in a resample of n decided games is exactly binomial, so Spark aggregates the
    games once and each resample is a single random draw instead of a pass over the data.
    """

    def bootstrap_interval(games: int, wins: int) -> np.ndarray:
        resampled_wins = np.random.default_rng([seed, games]).binomial(
            games, wins / games, resamples
        )
        return np.percentile(100 * resampled_wins / games, [2.5, 97.5])

    @F.pandas_udf("array<double>")
    def bootstrap_interval_udf(games: pd.Series, wins: pd.Series) -> pd.Series:
        return pd.Series(map(bootstrap_interval, games, wins))

    outcomes = schedule.withColumn("win", F.expr("if(win IN (0, 1), win, NULL)"))
    return (
        aggregate_by_rest_edge(outcomes)
        .where("sort_key > 0 AND decided > 0")
        .withColumn("ends", bootstrap_interval_udf("decided", "wins"))
        .selectExpr(
            "rest_advantage",
            "decided AS team_games",
            "100 * (wins / decided) AS win_pct",
            "ends[0] AS low_pct",
            "ends[1] AS high_pct",
        )
    )


def fit_margin_regression(games: DataFrame, team_games: DataFrame) -> DataFrame:
    """Fit an OLS regression of the home margin on ``TERMS``, with classical standard errors.

    Spark aggregates all games into a small cross-product matrix of the terms and the margin, from
    which the normal equations are solved. Estimates are null if there is no unique solution.
    """
    term_names = list(TERMS)
    variables = [*TERMS.values(), "double(home_points) - away_points"]
    products = [
        f"nvl(sum(double({a}) * ({b})), 0)" for a in variables for b in variables
    ]

    def solve_ols(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            num_games = batch.games[0]
            sums = batch.products[0].reshape(len(variables), len(variables))
            xtx = sums[:-1, :-1]
            xty = sums[:-1, -1]
            yty = sums[-1, -1]
            coefficients = std_errors = np.nan
            if (
                num_games > len(term_names)
                and np.linalg.det(xtx) > SINGULARITY_TOLERANCE * xtx.diagonal().prod()
            ):
                coefficients = np.linalg.solve(xtx, xty)
                variance = max(yty - coefficients @ xty, 0) / (
                    num_games - len(term_names)
                )
                std_errors = np.sqrt(variance * np.linalg.inv(xtx).diagonal())
            yield pd.DataFrame(
                {
                    "term": term_names,
                    "coefficient": coefficients,
                    "std_error": std_errors,
                    "games": num_games,
                }
            )

    required_metrics = ("points", "days_rest", "margin_prior_10")
    return (
        with_home_away_context(games, team_games)
        .dropna(
            subset=[f"{side}_{metric}" for side in SIDES for metric in required_metrics]
        )
        .selectExpr("count(*) AS games", f"array({', '.join(products)}) AS products")
        .mapInPandas(
            solve_ols, "term string, coefficient double, std_error double, games bigint"
        )
    )
