"""Ingest responses as immutable snapshots with a checksummed manifest.

Snapshots are partitioned by season, endpoint and date. Each snapshot stores the unmodified payload
as one line of a JSON Lines file sorted by league. Writing one file per snapshot would create
billions of small files.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import add_payload_metrics
from courtlake.functions.dates import timestamp, utc_now
from courtlake.schemas import BRONZE_TABLES, RESPONSES, SNAPSHOTS, Table
from courtlake.session import run_concurrently
from courtlake.sources.scratch import materialize
from courtlake.sources.store import Transaction, new_write_id
from courtlake.sources.tables import partition_path_expr

REJECTED_RESPONSES = Table("refused_response", RESPONSES.types)


def land_responses(
    draft: Transaction, responses: DataFrame, days: Collection[date] | None = None
) -> DataFrame:
    """Deduplicate and ingest responses, quarantining any that are not one complete JSON object.

    Returns one status row per response, with a null checksum and counts unless ``landed`` is true.
    Pass ``days`` if the response dates are known, so runs for other dates can skip listing the files.
    """
    metrics_df = materialize(
        add_payload_metrics(responses.dropDuplicates(["response_id"]))
    )
    fetch_time = F.col("fetched_at").cast("string")
    complete_df = metrics_df.filter("is_complete").withColumn("precedence", fetch_time)
    run_concurrently(
        draft.spark,
        [
            partial(append_snapshots, draft, complete_df, days),
            partial(
                draft.append, REJECTED_RESPONSES, metrics_df.filter("NOT is_complete")
            ),
        ],
    )
    return metrics_df.selectExpr(
        *[column for column in RESPONSES.columns if column != "payload"],
        "is_complete AS landed",
        *[
            f"if(is_complete, {c}, NULL) AS {c}"
            for c in ("sha256", "byte_count", "record_count")
        ],
    )


def append_snapshots(
    draft: Transaction, payloads: DataFrame, days: Collection[date] | None = None
) -> None:
    """Append materialized payloads with checksums and counts to the snapshot and manifest tables.

    New snapshots supersede all earlier versions. Within a batch, the highest ``precedence`` string
    wins, with ties broken by the highest ``response_id``. A snapshot's ``file_path`` is its
    partition directory followed by the league and response IDs that identify its record.
    """
    write_id = new_write_id()
    landed_at = timestamp(utc_now())
    partition_path = partition_path_expr(SNAPSHOTS)
    path_template = f"write={write_id}/%s#league_id=%d&response_id=%d"
    snapshots = payloads.withColumns(
        {
            "file_path": F.format_string(
                path_template, partition_path, "league_id", "response_id"
            ),
            "written_at": landed_at,
            "ingested_at": landed_at,
            "landing": F.struct(
                landed_at.alias("landed_at"), "precedence", "response_id"
            ),
            "line_no": F.lit(None),
        }
    )
    appends = [
        partial(draft.append, table, snapshots, write_id, days)
        for table in BRONZE_TABLES
    ]
    run_concurrently(draft.spark, appends)
