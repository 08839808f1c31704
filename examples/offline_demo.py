"""Run two synthetic games through every warehouse layer. No input data is required.

Run from the repository root: python -m examples.offline_demo
"""

import json
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from courtlake.gold.marts import PLAYER_FORM, SCHEDULE_CONTEXT
from courtlake.plans import runs
from courtlake.plans.warehouse import Warehouse
from courtlake.quality.reconciliation import read_reconciliation_results
from courtlake.schemas import REJECTS, RESPONSES
from courtlake.session import build_session
from courtlake.silver.rules import BOTH_LOGS

OTTERS = {
    "TEAM_ID": 1,
    "TEAM_ABBREVIATION": "OTT",
    "PLAYER_ID": 11,
    "PLAYER_NAME": "Ari Quill",
}
ELKS = {
    "TEAM_ID": 2,
    "TEAM_ABBREVIATION": "ELK",
    "PLAYER_ID": 21,
    "PLAYER_NAME": "Bo Reed",
}

# One player per team, so the player and team logs share rows. The last row has a null player ID.
GAMES = {
    date(2026, 2, 6): [
        {**OTTERS, "GAME_ID": "001", "MATCHUP": "OTT vs. ELK", "WL": "W", "PTS": 21},
        {**ELKS, "GAME_ID": "001", "MATCHUP": "ELK @ OTT", "WL": "L", "PTS": 17},
    ],
    date(2026, 2, 7): [
        {**OTTERS, "GAME_ID": "002", "MATCHUP": "OTT @ ELK", "WL": "L", "PTS": 14},
        {
            **ELKS,
            "GAME_ID": "002",
            "MATCHUP": "ELK vs. OTT",
            "WL": "W",
            "PLAYER_ID": None,
        },
    ],
}


def build_sample_responses(spark: SparkSession) -> DataFrame:
    rows = []
    for day, records in GAMES.items():
        for log in BOTH_LOGS:
            headers = log.expected_headers
            row_set = [
                [{**rec, "GAME_DATE": str(day)}.get(h) for h in headers]
                for rec in records
            ]
            payload = json.dumps(
                {"resultSets": [{"headers": headers, "rowSet": row_set}]}
            )
            rows.append(
                (
                    len(rows),
                    1,
                    "2025-26",
                    log.endpoint,
                    day,
                    datetime(2026, 2, 8),
                    payload,
                )
            )
    return spark.createDataFrame(rows, RESPONSES.ddl)


def main(spark: SparkSession) -> None:
    warehouse = Warehouse.create(spark)
    runs.bootstrap(warehouse, build_sample_responses(spark))
    warehouse.read(PLAYER_FORM).show()
    warehouse.read(SCHEDULE_CONTEXT).show()
    warehouse.read(REJECTS).select("game_date", "endpoint", "reason").show(
        truncate=False
    )
    read_reconciliation_results(warehouse).select(
        "game_date", "player_games", "rejected", "status"
    ).show()
    print(f"The warehouse is at {warehouse.root}")


if __name__ == "__main__":
    main(build_session("local[*]", {"spark.sql.shuffle.partitions": "4"}))
