"""Split full-season responses into daily snapshots that can be replayed independently.

Responses are shuffled once, by league and season. Each subsequent group holds at most the two
payloads of one league season.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtlake.bronze.documents import (
    cell,
    fingerprint,
    parse_latest_pairs,
    explode_raw_rows,
)
from courtlake.bronze.landing import append_snapshots
from courtlake.functions import cells, payloads
from courtlake.schemas import PLAYER_ENDPOINT, TEAM_ENDPOINT, Table
from courtlake.session import run_concurrently
from courtlake.sources.scratch import stage_as_parquet
from courtlake.sources.store import Transaction

LEAGUE_SEASON = ["league_id", "season"]

REJECTED_SEASONS = Table(
    "refused_season",
    {
        "league_id": "bigint",
        "season": "string",
        "status": "string",
        "missing_player_dates": "array<date>",
        "missing_team_dates": "array<date>",
    },
    format="json",
)

QUARANTINED_ROWS = Table(
    "set_aside_row",
    {
        "response_id": "bigint",
        "row_no": "int",
        "league_id": "bigint",
        "season": "string",
        "endpoint": "string",
        "reason": "string",
        "raw_row": "string",
    },
)

# Fields copied from the season payload into each daily payload.
_ENVELOPE = (
    "struct(document.parameters, document.resource, document.headers, document.name)"
)
_DAY_PAYLOAD = payloads.build_daily_payload(
    "envelope", "entries.raw_row", "string(game_date)"
)


@dataclass(frozen=True)
class SeasonLandingResult:
    """Season split output: a validation result per league season and a row per written snapshot."""

    verdicts: DataFrame
    snapshots: DataFrame


def validate_seasons(responses: DataFrame) -> DataFrame:
    """Validate each league season without ingesting it.

    ``status`` is 'incomplete' if an endpoint's latest response is missing or unreadable,
    'date_mismatch' if the two endpoints cover different dates, and 'accepted' otherwise. The result
    lists each endpoint's missing dates, and ``undated_rows`` counts rows without a valid date.
    """
    return _summarize_validation(_group_by_date(_get_latest_documents(responses)))


def find_date_mismatches(responses: DataFrame) -> DataFrame:
    """Return dates found in only one of a league's readable player and team season responses."""
    other_endpoint = (
        f"if(endpoint = '{PLAYER_ENDPOINT}', '{TEAM_ENDPOINT}', '{PLAYER_ENDPOINT}')"
    )
    return (
        _group_by_date(_get_latest_documents(responses))
        .filter("is_unmatched")
        .selectExpr(
            *LEAGUE_SEASON,
            "game_date",
            f"{other_endpoint} AS missing_endpoint",
            "record_count AS raw_rows",
        )
    )


def land_seasons(draft: Transaction, responses: DataFrame) -> SeasonLandingResult:
    """Ingest accepted league seasons as one snapshot per endpoint and league day.

    Rejected seasons are written to ``REJECTED_SEASONS``, and undated rows to ``QUARANTINED_ROWS``.
    """
    days = _group_by_date(
        _get_latest_documents(responses).withColumn("envelope", F.expr(_ENVELOPE)),
        F.first("envelope").alias("envelope"),
        F.sort_array(F.collect_list(F.struct("row_no", "raw_row"))).alias("entries"),
    )
    columns = {
        "payload": F.expr(f"if(game_date IS NULL, NULL, {_DAY_PAYLOAD})"),
        "undated": F.expr("if(game_date IS NULL AND record_count > 0, entries, NULL)"),
    }
    days = stage_as_parquet(
        days.withColumns(columns).drop("envelope", "entries"), "season-days"
    )
    validation_df = _summarize_validation(days)
    accepted = days.filter("status = 'accepted'")

    # If two seasons of a league share a date, the later season's snapshot takes precedence.
    snapshots = accepted.filter("game_date IS NOT NULL").withColumn(
        "precedence", F.col("season")
    )
    quarantine_df = accepted.selectExpr(
        "*", "inline(undated)", "'no readable GAME_DATE' AS reason"
    )
    run_concurrently(
        draft.spark,
        [
            partial(append_snapshots, draft, fingerprint(snapshots)),
            partial(draft.append, QUARANTINED_ROWS, quarantine_df),
            partial(
                draft.append,
                REJECTED_SEASONS,
                validation_df.filter("status <> 'accepted'"),
            ),
        ],
    )
    output_cols = [
        *LEAGUE_SEASON,
        "endpoint",
        "game_date",
        "response_id",
        "record_count",
    ]
    return SeasonLandingResult(validation_df, snapshots.select(output_cols))


def _get_latest_documents(responses: DataFrame) -> DataFrame:
    """Parse each endpoint's latest season response; ``readable`` requires both to be readable."""
    pairs_df = parse_latest_pairs(
        responses.filter("game_date IS NULL"),
        LEAGUE_SEASON,
        order=["fetched_at", "response_id"],
        kept=["response_id"],
    )
    readable = (
        f"forall(logs, log -> {payloads.is_readable('log.document')}) AS readable"
    )
    return pairs_df.selectExpr("*", readable).selectExpr(
        *LEAGUE_SEASON, "readable", "inline(logs)"
    )


def _group_by_date(documents: DataFrame, *aggregates: Column) -> DataFrame:
    """Group each response's rows by date and add the league season's validation ``status``.

    Undated rows form a group with a null date, as does a response that yields no rows.
    """
    date_window = Window.partitionBy(*LEAGUE_SEASON, "game_date")
    is_unmatched = F.isnotnull("game_date") & (F.count("*").over(date_window) == 1)
    status = (
        F.when(~F.col("readable"), "incomplete")
        .when(
            F.bool_or("is_unmatched").over(Window.partitionBy(LEAGUE_SEASON)),
            "date_mismatch",
        )
        .otherwise("accepted")
    )
    return (
        explode_raw_rows(documents, ["GAME_DATE"])
        .withColumn("game_date", F.expr(cells.calendar_date(cell("GAME_DATE"))))
        .groupBy(*LEAGUE_SEASON, "game_date", "endpoint", "response_id", "readable")
        .agg(F.count("row_no").alias("record_count"), *aggregates)
        .withColumn("is_unmatched", is_unmatched)
        .withColumn("status", status)
    )


def _summarize_validation(days: DataFrame) -> DataFrame:
    def collect_unmatched_dates(endpoint: str) -> Column:
        is_unmatched = F.col("is_unmatched") & (F.col("endpoint") == endpoint)
        return F.sort_array(F.collect_list(F.when(is_unmatched, F.col("game_date"))))

    return days.groupBy(*LEAGUE_SEASON, "status").agg(
        collect_unmatched_dates(TEAM_ENDPOINT).alias("missing_player_dates"),
        collect_unmatched_dates(PLAYER_ENDPOINT).alias("missing_team_dates"),
        F.expr("sum(if(game_date IS NULL, record_count, 0)) AS undated_rows"),
    )
