"""Parse JSON payloads and flatten their header and row arrays into DataFrame rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.functions import payloads
from courtlake.operators.evaluation import with_pushdown_barrier
from courtlake.schemas import ENDPOINTS


@dataclass(frozen=True)
class HeaderFix:
    """Rules for handling header drift: optionally uppercase ASCII letters, then apply renames."""

    renames: Mapping[str, str] = field(default_factory=dict)
    upper_case: bool = False

    def apply(self, documents: DataFrame) -> DataFrame:
        """Normalize the headers of parsed documents, leaving the raw payloads unchanged."""

        def normalize_header(name: Column) -> Column:
            if self.upper_case:
                name = F.translate(name, ascii_lowercase, ascii_uppercase)
            rename_exprs = [
                F.when(name == old, new) for old, new in self.renames.items()
            ]
            return F.coalesce(*rename_exprs, name)

        headers = F.transform("document.headers", normalize_header)
        return documents.withColumn(
            "document", F.col("document").withField("headers", headers)
        )


def open_documents(df: DataFrame) -> DataFrame:
    """Parse ``payload`` once, adding ``document`` (null for incomplete JSON) and ``readable``."""
    parsed_df = with_pushdown_barrier(df, document=payloads.document("payload"))
    return parsed_df.withColumn("readable", F.expr(payloads.is_readable("document")))


def parse_latest_pairs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """For each key, parse each endpoint's latest payload by ``order`` into the ``logs`` array.

    Each element contains ``endpoint``, ``document`` and the ``kept`` columns; all but ``endpoint``
    are null if the endpoint has no row. A single aggregation selects the latest versions and pairs
    the two logs, so they can be validated together without a join.
    """
    order_fields = ", ".join(order)
    value_fields = ", ".join([*kept, "payload"])
    latest_exprs = ", ".join(
        f"""('{endpoint}' AS endpoint, max_by(struct({value_fields}), struct({order_fields}))
            FILTER (WHERE endpoint = '{endpoint}') AS row)"""
        for endpoint in ENDPOINTS
    )
    pairs_df = df.groupBy(*keys).agg(F.expr(f"array({latest_exprs}) AS latest"))
    columns = ", ".join(f"log.row.{name} AS {name}" for name in kept)
    logs_expr = f"""transform(latest, log -> (
        log.endpoint AS endpoint, {columns}, {payloads.document("log.row.payload")} AS document))"""
    return with_pushdown_barrier(pairs_df, logs=logs_expr).drop("latest")


def fingerprint(df: DataFrame) -> DataFrame:
    """Add the ``sha256`` and ``byte_count`` of the UTF-8 encoded ``payload``."""
    byte_count = F.octet_length("payload").cast("bigint")
    return df.withColumns({"sha256": F.sha2("payload", 256), "byte_count": byte_count})


def add_payload_metrics(df: DataFrame) -> DataFrame:
    """Add each payload's ``sha256``, ``byte_count``, ``record_count`` and ``is_complete`` flag."""
    metrics_df = open_documents(df).selectExpr(
        *df.columns,
        "document IS NOT NULL AS is_complete",
        "nvl(document.record_count, 0) AS record_count",
    )
    return fingerprint(metrics_df)


def explode_raw_rows(documents: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Explode ``readable`` documents into one row per record, with ``row_no`` and ``raw_row``.

    The cell for each of ``headers`` is looked up by name and stored in the column ``cell(header)``,
    which is null if the cell is missing. ``cells`` holds all cells of the row, and ``places`` holds
    each header's index into it. A document without rows yields one row with a null ``row_no``, so
    no document is silently dropped.
    """
    lineage_cols = [
        name for name in documents.columns if name not in ("payload", "document")
    ]
    explode_expr = (
        "posexplode_outer(if(readable, document.raw_rows, NULL)) AS (row_no, raw_row)"
    )
    rows_df = (
        documents.selectExpr(
            "*", f"{payloads.header_positions('document', headers)} AS places"
        )
        .selectExpr(*lineage_cols, "places", explode_expr)
        .selectExpr("*", f"{payloads.split_on_commas('raw_row')} AS pieces")
        .selectExpr("*", f"{payloads.extract_cells('raw_row', 'pieces')} AS cells")
    )
    cell_exprs = {
        cell(header): f"get(cells, places[{i}])" for i, header in enumerate(headers)
    }
    return with_pushdown_barrier(rows_df, **cell_exprs).drop("pieces")


def cell(header: str) -> str:
    """Return the column name ``explode_raw_rows`` uses for the raw JSON value of ``header``."""
    return f"cell_{header.lower()}"
