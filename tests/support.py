"""Helpers for comparing results and moving small test tables between Python, Spark and DuckDB."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from courtlake.schemas import INPUT_TABLES, Table

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Return the sorted values of a column."""
    return sorted(value for (value,) in df.select(name).collect())


def read_records(data_dir, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def write_records(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a Parquet input file, filling missing columns with nulls."""
    fields = [
        (c, _ARROW_TYPES[dtype])
        for c, dtype in table.types.items()
        if dtype in _ARROW_TYPES
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write atomically so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), temp_path)
    temp_path.rename(path)


def write_data_folder(data_dir: Path, tables: dict[Table, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        write_records(data_dir / f"{table.name}.parquet", table, tables.get(table, []))
    return str(data_dir)


@contextmanager
def unreadable(files: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily corrupt files so that any job reading them fails, then restore them on exit."""
    originals = {
        path: path.read_bytes() for path in (Path(urlparse(str(f)).path) for f in files)
    }
    assert originals
    for path, content in originals.items():
        path.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def run_sql(query: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir) -> int:
    """Assert that columns, types and rows match a DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    return actual.num_rows


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats within ``tolerance``."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def _row_sort_key(row: dict) -> str:
    return repr(
        [
            (c, v)
            for c, v in sorted(row.items())
            if not isinstance(v, float | list | None)
        ]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(value, expected[name], tolerance)
            for name, value in actual.items()
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return _is_close(dict(enumerate(actual)), dict(enumerate(expected)), tolerance)
    return actual == expected
