"""Shared fixtures for the corpus tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtlake.llm.layout import MAX_BROADCAST_ROWS_SETTING
from tests.llm.corpora import CLASHING_COLUMNS, DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that builds a Parquet table from tuples, by default ``(doc_id, text)``."""

    def make_table(rows, ddl: str = DOCUMENT_SCHEMA) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        path = str(tmp_path_factory.mktemp("table") / "rows.parquet")
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, schema), path)
        return spark.read.schema(ddl).parquet(path)

    return make_table


@pytest.fixture(scope="session")
def odd_documents(table) -> DataFrame:
    return table(EDGE_CASE_ROWS).select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS)
    )


@pytest.fixture
def as_if_huge(configure, small_blocks):
    """Disable broadcast joins and treat any key with a few hundred rows as a hot key."""
    configure(MAX_BROADCAST_ROWS_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
