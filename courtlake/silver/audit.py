"""The load audit log: one row per attempt to load a league day."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions.dates import timestamp, utc_now
from courtlake.schemas import LEAGUE_DAY_KEY


@dataclass(frozen=True)
class LoadAttempt:
    """One execution of a load, which may cover many league days."""

    token: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=utc_now)

    @property
    def run_id(self) -> Column:
        """The ID linking a league day's audit row to its rejects, deterministic across task retries."""
        return F.expr(f"md5(concat_ws('/', '{self.token}', league_id, game_date))")

    def audit_rows(self, outcomes: DataFrame) -> DataFrame:
        """Build audit rows from per-day outcomes, with ``finished_at`` set to the current time.

        Days that were not loaded are marked 'failed'. On success, ``detail`` holds the latest
        landing batch that the load read for that day.
        """
        return outcomes.withColumns(
            {
                "run_id": self.run_id,
                "logical_date": F.col("game_date"),
                "started_at": timestamp(self.started_at),
                "finished_at": timestamp(utc_now()),
                "status": F.expr("if(status = 'success', status, 'failed')"),
                "detail": F.expr("""CASE status
                    WHEN 'success' THEN last_landing
                    WHEN 'missing' THEN 'an endpoint has no snapshot'
                    WHEN 'failed' THEN 'a latest snapshot is unreadable' END"""),
            }
        )


def get_successful_runs(runs: DataFrame) -> DataFrame:
    """Return the successful runs, with ``logical_date`` renamed to ``game_date``."""
    return runs.filter("status = 'success'").withColumnRenamed(
        "logical_date", "game_date"
    )


def get_last_success_times(runs: DataFrame) -> DataFrame:
    """Return the start time of each league day's last successful load as ``last_success_at``."""
    return (
        get_successful_runs(runs)
        .groupBy(LEAGUE_DAY_KEY)
        .agg(F.max("started_at").alias("last_success_at"))
    )
