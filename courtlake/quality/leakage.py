"""Data leakage audit: verify on the full dataset that the form mart uses only prior games."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import strict_date
from courtlake.gold.marts import FORM_MEANS, FORM_STATS, PLAYER_FORM, player_form
from courtlake.operators.counting import union_all
from courtlake.operators.ranking import latest_per_key
from courtlake.schemas import GAME_ORDER, LEAGUE_DAY_KEY
from courtlake.sources.scratch import materialize

RELATIVE_TOLERANCE = 1e-9


def audit_form_leakage(
    player_games: DataFrame,
    cutoff: date | str,
    build_mart: Callable[[DataFrame], DataFrame] = player_form,
) -> DataFrame:
    """Build the mart from the full and masked inputs, and count differing rows per league.

    The masked input ends at ``cutoff`` and has the stats of each player's latest game set to
    null. A mart without leakage returns the same results for both inputs up to the cutoff.
    """
    key = PLAYER_FORM.key
    within_cutoff = F.col("game_date") <= strict_date(cutoff)
    history = player_games.filter(within_cutoff)
    latest_rows = latest_per_key(history, ["player_id"], GAME_ORDER).selectExpr(
        *key, "true AS blinded"
    )
    masked = materialize(
        history.join(latest_rows, key, "left").selectExpr(
            *key,
            *LEAGUE_DAY_KEY,
            "blinded",
            *[f"if(blinded, NULL, {s}) AS {s}" for s in FORM_STATS],
        )
    )

    metric_cols = ["games_prior_10", *FORM_MEANS]
    baseline = (
        build_mart(player_games)
        .filter(within_cutoff)
        .select(*key, F.struct(*metric_cols).alias("whole"))
    )
    match_condition = " AND ".join(
        f"""({name} <=> whole.{name} OR abs({name} - whole.{name})
            <= {RELATIVE_TOLERANCE} * greatest(abs({name}), abs(whole.{name})))"""
        for name in metric_cols
    )
    compared = (
        build_mart(masked)
        .join(baseline, key, "left")
        .selectExpr(
            "league_id",
            f"({match_condition}) IS NOT TRUE AS changed",
            "games_prior_10 = 0 AS is_first",
            f"coalesce({', '.join(FORM_MEANS)}) IS NOT NULL AS has_form",
        )
    )
    return (
        union_all([compared, masked.filter("blinded").select("league_id", "blinded")])
        .groupBy("league_id")
        .agg(
            F.count("changed").alias("rows_checked"),
            F.count("blinded").alias("blinded_rows"),
            F.count_if("changed").alias("changed_rows"),
            F.count_if("is_first").alias("first_games"),
            F.expr("count_if(is_first AND has_form) AS first_games_with_form"),
        )
        .withColumn("passed", F.expr("changed_rows = 0 AND first_games_with_form = 0"))
    )
