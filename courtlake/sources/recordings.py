"""Read responses recorded as one JSON file each, as written by a simple fetcher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtlake.operators.counting import with_surrogate_ids
from courtlake.schemas import RESPONSES
from courtlake.sources import files
from courtlake.sources.tables import DataFolder

# Microsecond-precision UTC timestamp in a file name, e.g. snapshot-20260111T040000123456Z.json.
_TIMESTAMP_PATTERN = "([0-9]{8}T[0-9]{6})([0-9]{6})Z"


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's response table if it exists, otherwise its recorded JSON files."""
    if files.exists(spark, f"{folder}/{RESPONSES.name}.parquet"):
        return DataFolder(spark, folder).read(RESPONSES)
    return read_recorded_files(spark, folder)


def read_recorded_files(
    spark: SparkSession, folder: str, league_id: int = 0
) -> DataFrame:
    """Read ``league_id=/season=/endpoint=/game_date=/*.json`` files as responses with raw payloads.

    Without a league partition, all files belong to ``league_id``. Without a date partition, they
    cover whole seasons. Response IDs are unique only within this result.
    """
    reader = spark.read.schema("payload string, season string")
    raw = reader.text(folder, wholetext=True, pathGlobFilter="*.json")
    defaults = {"league_id": F.lit(league_id), "game_date": F.lit(None)}
    missing_columns = [
        value.alias(name) for name, value in defaults.items() if name not in raw.columns
    ]
    with_metadata = raw.select(
        "*", *missing_columns, "_metadata.file_path", _fetched_at()
    )
    with_ids = with_surrogate_ids(with_metadata, "response_id", ["file_path"])
    return with_ids.to(StructType.fromDDL(RESPONSES.ddl))


def _fetched_at() -> Column:
    """Parse the fetch timestamp from the file name, falling back to the modification time."""
    seconds, fraction = (
        F.regexp_extract("_metadata.file_name", _TIMESTAMP_PATTERN, n) for n in (1, 2)
    )
    timestamp_str = F.when(seconds != "", F.concat_ws(".", seconds, fraction))
    filename_timestamp = F.to_timestamp_ntz(
        timestamp_str, F.lit("yyyyMMdd'T'HHmmss.SSSSSS")
    )
    modified_at = F.expr(
        """timestampadd(
        MICROSECOND, unix_micros(_metadata.file_modification_time), TIMESTAMP_NTZ '1970-01-01')"""
    )
    return F.coalesce(filename_timestamp, modified_at).alias("fetched_at")
