"""Retrieve snapshot payloads from the locations recorded in the manifest."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import fingerprint
from courtlake.functions.dates import strict_date
from courtlake.schemas import SNAPSHOTS
from courtlake.sources.store import StoreSnapshot


def read_payload(bronze: StoreSnapshot, location: str) -> str:
    """Return the payload of any ingested or imported snapshot, reading only its date's files."""
    if date_match := re.search(r".*/game_date=(\d{4}-\d\d-\d\d)[/#]", location):
        partition_df = bronze.read_days(SNAPSHOTS, [strict_date(date_match[1])])
    else:
        partition_df = bronze.read(SNAPSHOTS).filter("game_date IS NULL")
    row = partition_df.filter(F.col("file_path") == location).select("payload").first()
    if row is None:
        raise LookupError(f"there is no snapshot at {location}")
    return row.payload


def retrieve_payloads(bronze: StoreSnapshot, manifest: DataFrame) -> DataFrame:
    """Join manifest entries to their ``payload`` on ``file_path`` and verify the checksums.

    ``intact`` is true if the recomputed ``sha256`` matches the manifest. An entry with no matching
    snapshot raises an error.
    """
    missing_error = F.raise_error(
        F.concat(F.lit("there is no snapshot at "), "file_path")
    )
    joined_df = (
        manifest.withColumnRenamed("sha256", "noted_sha256")
        .join(
            bronze.read(SNAPSHOTS).select("file_path", "payload"), "file_path", "left"
        )
        .withColumn("payload", F.coalesce("payload", missing_error))
    )
    return fingerprint(joined_df).withColumn(
        "intact", F.col("sha256") == F.col("noted_sha256")
    )
