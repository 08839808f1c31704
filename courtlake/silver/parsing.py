"""Parse raw game logs into typed rows, tagging invalid rows with a rejection reason."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlake.bronze.documents import HeaderFix, cell, open_documents, explode_raw_rows
from courtlake.bronze.snapshots import get_latest_documents
from courtlake.functions.cells import is_blank
from courtlake.operators.evaluation import with_pushdown_barrier
from courtlake.schemas import REJECTS
from courtlake.silver.rules import BOTH_LOGS, GameLog

MAX_DETAIL_LENGTH = 200

IS_FIRST_OF_SNAPSHOT = "(row_no = 0 OR row_no IS NULL)"

# Spark generates one method per step, and the JVM does not JIT-compile methods over 8,000 bytes.
_FIELDS_PER_STEP = 6


def parse_snapshots(
    snapshots: DataFrame, logs: Sequence[GameLog] = BOTH_LOGS
) -> DataFrame:
    """Parse all snapshot versions of ``logs``. See ``parse_documents`` for the output columns."""
    return parse_documents(open_documents(snapshots), logs)


def parse_latest(
    snapshots: DataFrame,
    logs: Sequence[GameLog] = BOTH_LOGS,
    *,
    days: DataFrame | None = None,
    header_fix: HeaderFix | None = None,
) -> DataFrame:
    """Parse the input of a load: documents from ``get_latest_documents`` whose day has status 'success'."""
    documents = get_latest_documents(snapshots, days)
    documents = documents.withColumn("readable", F.col("status") == "success")
    return parse_documents(
        header_fix.apply(documents) if header_fix else documents, logs
    )


def parse_documents(documents: DataFrame, logs: Sequence[GameLog]) -> DataFrame:
    """Cast and validate the raw rows of snapshot documents, processing all logs in one pass.

    Each row keeps its snapshot's columns, with the snapshot's date as ``snapshot_date``. Invalid
    rows have a ``reason``, a ``fault`` (``header`` and ``kind``), a ``detail`` and a ``raw_row``;
    these are null for valid rows. A snapshot with no rows yields a placeholder with a null ``row_no``.
    """
    fields = {field.header: field for log in logs for field in log.fields}
    log_documents = documents.filter(
        F.col("endpoint").isin([log.endpoint for log in logs])
    )
    rows = explode_raw_rows(
        log_documents.withColumnRenamed("game_date", "snapshot_date"), list(fields)
    )
    for field_batch in batched(fields.values(), _FIELDS_PER_STEP):
        rows = with_pushdown_barrier(
            rows, **{field.column: field.value for field in field_batch}
        )
    return _validate(rows, logs, list(fields)).drop(
        "places", "cells", *map(cell, fields)
    )


def select_valid_rows(parsed: DataFrame, log: GameLog) -> DataFrame:
    """Select the parsed rows of one log that passed validation."""
    return parsed.filter(
        f"endpoint = '{log.endpoint}' AND row_no IS NOT NULL AND reason IS NULL"
    )


def select_invalid_rows(parsed: DataFrame) -> DataFrame:
    """Select the parsed rows to quarantine, with the snapshot date as ``game_date``."""
    return parsed.filter("reason IS NOT NULL").selectExpr(
        "file_path",
        "row_no",
        "league_id",
        "endpoint",
        "snapshot_date AS game_date",
        "reason",
        "fault",
        "detail",
        "raw_row",
    )


def select_parsed_snapshots(parsed: DataFrame) -> DataFrame:
    """Select one row per parsed snapshot, including empty ones, with the snapshot date as ``game_date``."""
    return parsed.filter(IS_FIRST_OF_SNAPSHOT).withColumn(
        "game_date", F.col("snapshot_date")
    )


def parse_valid_log_rows(snapshots: DataFrame, log: GameLog) -> DataFrame:
    """Return one log's valid rows across all snapshot versions, with their file path and row number."""
    columns = [field.column for field in log.fields]
    valid_rows = select_valid_rows(parse_snapshots(snapshots, [log]), log)
    return valid_rows.select("file_path", "row_no", "league_id", *columns)


def _validate(df: DataFrame, logs: Sequence[GameLog], headers: list[str]) -> DataFrame:
    """Add ``reason``, ``fault`` and ``detail``, and keep ``raw_row`` only for invalid rows."""
    fault_exprs = {
        f"{log.endpoint}_fault": _first_invalid_header_sql(log, headers) for log in logs
    }
    for name, expr in fault_exprs.items():
        df = with_pushdown_barrier(df, **{name: expr})
    reason_cases = " ".join(f"WHEN '{log.endpoint}' THEN {log.reason}" for log in logs)
    header_sql = f"split('{' '.join(headers)}', ' ')[faulty]"
    value_sql = "get(cells, places[faulty])"
    kind_sql = f"""CASE
        WHEN places[faulty] IS NULL THEN 'no_header'
        WHEN {value_sql} IS NULL THEN 'no_cell'
        WHEN {is_blank(value_sql)} THEN 'blank'
        WHEN {header_sql} = 'PTS' AND points < 0 THEN 'negative'
        ELSE 'unreadable' END"""
    detail_sql = f"{header_sql} || nvl(' cannot be ' || {value_sql}, ' is absent')"
    reject_exprs = {
        "reason": f"CASE endpoint {reason_cases} END",
        "fault": f"CAST(({header_sql}, {kind_sql}) AS {REJECTS.types['fault']})",
        "detail": f"left({detail_sql}, {MAX_DETAIL_LENGTH})",
        "raw_row": "raw_row",
    }
    return df.selectExpr(
        "*", f"coalesce({', '.join(fault_exprs)}) AS faulty"
    ).selectExpr(
        f"* EXCEPT (raw_row, faulty, {', '.join(fault_exprs)})",
        *[
            f"if(faulty IS NULL, NULL, {expr}) AS {name}"
            for name, expr in reject_exprs.items()
        ],
    )


def _first_invalid_header_sql(log: GameLog, headers: list[str]) -> str:
    """Build SQL for the index in ``headers`` of the first field that fails validation.

    Evaluates to null for valid rows, placeholder rows and rows from other logs.
    """
    cases = [
        f"WHEN {condition} THEN {headers.index(name)}"
        for name, condition in log.faults().items()
    ]
    skip_condition = f"endpoint <> '{log.endpoint}' OR row_no IS NULL"
    return f"CASE WHEN {skip_condition} THEN NULL {' '.join(cases)} END"
