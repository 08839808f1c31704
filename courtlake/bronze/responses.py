"""Select game-log rows directly from raw responses, before ingestion."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import cell, open_documents, explode_raw_rows
from courtlake.functions import cells
from courtlake.functions.dates import validate_date_range
from courtlake.operators.evaluation import with_pushdown_barrier
from courtlake.schemas import PLAYER_ENDPOINT, TEAM_ENDPOINT

ENDPOINT_BY_LEVEL = {"P": PLAYER_ENDPOINT, "T": TEAM_ENDPOINT}


def select_rows(
    responses: DataFrame,
    season: str,
    level: str,
    dates: tuple[date | str, date | str] | None = None,
) -> DataFrame:
    """Return the raw rows for a season and level whose row-level GAME_DATE is within ``dates``.

    Includes both daily and full-season responses, deduplicated by ``response_id``. If ``dates`` is
    omitted, returns every row of the season that has a valid date.
    """
    if level not in ENDPOINT_BY_LEVEL:
        raise ValueError(f"level must be 'P' (players) or 'T' (teams), got {level!r}")
    date_filter = (
        F.col("game_date").between(*validate_date_range(*dates))
        if dates
        else F.isnotnull("game_date")
    )
    deduped_df = (
        responses.filter(
            (F.col("season") == season)
            & (F.col("endpoint") == ENDPOINT_BY_LEVEL[level])
        )
        .selectExpr(
            "response_id", "league_id", "game_date IS NULL AS whole_season", "payload"
        )
        .dropDuplicates(["response_id"])
    )
    rows_df = explode_raw_rows(open_documents(deduped_df), ["GAME_DATE", "GAME_ID"])
    return (
        with_pushdown_barrier(rows_df, game_date=cells.calendar_date(cell("GAME_DATE")))
        .filter(date_filter)
        .withColumn("game_id", F.expr(cells.text(cell("GAME_ID"))))
        .select(
            "response_id",
            "row_no",
            "league_id",
            "game_date",
            "game_id",
            "whole_season",
            "raw_row",
        )
    )
