"""Operational reports on quarantined rows and the run audit log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import matches_optional_date
from courtlake.operators.ranking import exact_median
from courtlake.schemas import LEAGUE_DAY_KEY


def count_rejects_by_reason(
    rejects: DataFrame, day: date | str | None = None
) -> DataFrame:
    """Count quarantined rows by league day and exact reason, optionally for a single date."""
    filtered = rejects.filter(matches_optional_date("game_date", day))
    return filtered.groupBy(*LEAGUE_DAY_KEY, "reason").agg(
        F.count("*").alias("rejected")
    )


def count_rejects_by_fault(
    rejects: DataFrame, day: date | str | None = None
) -> DataFrame:
    """Count quarantined rows with a non-null ``fault`` by league day, endpoint, header and kind."""
    with_fault = rejects.filter(
        matches_optional_date("game_date", day) & F.isnotnull("fault")
    )
    group_cols = [
        *LEAGUE_DAY_KEY,
        "endpoint",
        "fault.header",
        F.col("fault.kind").alias("fault"),
    ]
    return with_fault.groupBy(group_cols).agg(F.count("*").alias("rejected"))


def summarize_monthly_loads(runs: DataFrame) -> DataFrame:
    """Summarize attempts, failures, replays, row counts and median run time per league and month.

    Row counts use only each date's latest successful run to avoid double-counting replays.
    """
    month_key = ["league_id", "month"]
    runs = runs.withColumn("month", F.trunc("logical_date", "month"))
    daily_stats = runs.groupBy(*month_key, "logical_date").agg(
        F.count("*").alias("runs"),
        F.expr("count_if(status = 'success') AS successes"),
        F.expr("count_if(status = 'failed') AS failures"),
        F.expr("count_if(finished_at IS NULL) AS unfinished"),
        F.expr("""max_by(struct(rows_loaded, rows_rejected), struct(started_at, run_id))
            FILTER (WHERE status = 'success') AS last_success"""),
    )
    totals = daily_stats.groupBy(month_key).agg(
        *[
            F.sum(name).alias(name)
            for name in ("runs", "successes", "failures", "unfinished")
        ],
        F.expr("count_if(successes > 0) AS loaded_dates"),
        F.expr("count_if(successes > 1) AS replayed_dates"),
        F.expr("nvl(sum(last_success.rows_loaded), 0) AS rows_loaded"),
        F.expr("nvl(sum(last_success.rows_rejected), 0) AS rows_rejected"),
    )
    seconds = F.expr("double(CAST(finished_at - started_at AS decimal(24, 6)))")
    durations = runs.filter("status = 'success'").withColumn("seconds", seconds)
    medians = exact_median(durations, month_key, "seconds", identity="run_id")
    return totals.join(
        medians.withColumnRenamed("median", "median_seconds"), month_key, "left"
    )
