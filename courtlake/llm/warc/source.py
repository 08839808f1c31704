"""Python data source providing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Paths are opened with ``pyarrow.fs``, so they can point to a shared mount, HDFS or an object store.
"""

import base64
import hashlib
import io
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtlake.llm.warc.records import (
    Headers,
    MalformedArchiveError,
    encode_record,
    extract_payload,
    read_records,
)

# WARC headers exposed as top-level columns. All others go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string, string>",
    "payload": "binary",
    "file": "string",
}
PARTITION_BYTES = 128 << 20
FILE_BYTES = 128 << 20

_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 4096
_COLUMN_BY_HEADER = {
    header.lower(): column for column, header in HEADER_COLUMNS.items()
}
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, members: value in members
    or (None if None in members else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source with the session and enable filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a file, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates in ``where`` on the header columns and ``content_length`` are pushed down and
    evaluated before a record's block is read. Blocks are only decoded if ``payload`` is selected.

    Missing headers are null and an empty directory returns no rows. A corrupt file fails the read.
    """
    register(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{c} {COLUMNS[c]}" for c in columns)
    )
    records = reader.option(
        "minPartitions", spark.sparkContext.defaultParallelism
    ).load(path)
    # The generator blocks pushdown of downstream filters, so every scan pushes the same filters.
    return records.where(where).selectExpr("inline(array(struct(*)))")


class WarcSource(api.DataSource):
    """WARC data source. Read options: ``maxPartitionBytes``, ``minPartitions``.

    Spark 4.1 caches the last pushed filters on a loaded Python table and also applies them to its
    other scans. Reload the table for each query, or use ``read_warc``, which works around this.

    Write options: ``maxFileBytes`` and ``compression`` (``gzip`` or ``none``). Archives are
    append-only, so the write mode must be ``append``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in COLUMNS.items()
        )

    def reader(self, schema: StructType) -> api.DataSourceReader:
        return WarcReader(dict(self.options), schema)

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append to them or use a new folder"
            )
        return WarcWriter(dict(self.options))


class WarcReader(api.DataSourceReader):
    """Parses headers first, and reads blocks only for records that match the pushed filters."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.options = options
        self.schema = schema
        self.filters = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.filters = [f for f in filters if _filter_to_predicate(f)]
        return [f for f in filters if not _filter_to_predicate(f)]

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack whole files into partitions, largest first."""
        filesystem, path = _resolve_filesystem(self.options["path"])
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = sum(file.size for file in files) / int(
            self.options.get("minpartitions", 1)
        )
        max_bytes = min(
            int(self.options.get("maxpartitionbytes", PARTITION_BYTES)), target_bytes
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if groups[-1] and group_bytes + file.size > max_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = to_arrow_schema(self.schema)
        rows = []
        batch_bytes = 0
        for row in (row for path in partition.value for row in self._wanted_rows(path)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _wanted_rows(self, path: str) -> Iterator[dict]:
        filesystem, _ = _resolve_filesystem(self.options["path"])
        predicates = list(map(_filter_to_predicate, self.filters))
        needs_payload = "payload" in self.schema.names
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 16) as file:
            try:
                for headers, read_block in read_records(file):
                    row = _headers_to_row(headers, path)
                    if all(predicate(row) for predicate in predicates):
                        if needs_payload:
                            row["payload"] = extract_payload(headers, read_block())
                        yield row
            except (MalformedArchiveError, EOFError, zlib.error) as error:
                raise MalformedArchiveError(f"{path}: {error}") from error


def _headers_to_row(headers: Headers, path: str) -> dict:
    remaining = dict(headers)
    row = {
        column: remaining.pop(header, None)
        for header, column in _COLUMN_BY_HEADER.items()
    }
    row.update(
        content_length=int(remaining.pop("content-length")),
        headers=remaining,
        file=path,
    )
    return row


def _filter_to_predicate(pushed: api.Filter) -> Callable[[dict], bool | None] | None:
    """Convert a header filter to a predicate using SQL three-valued logic; None if unsupported."""
    if isinstance(pushed, api.Not):
        predicate = _filter_to_predicate(pushed.child)
        return predicate and (
            lambda row: {True: False, False: True}.get(predicate(row))
        )
    column = pushed.attribute[0]
    if column not in (*HEADER_COLUMNS, "content_length"):
        return None
    if isinstance(pushed, api.IsNull | api.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(pushed, api.IsNull)
    compare = _COMPARISONS.get(type(pushed))
    return compare and (
        lambda row: None if row[column] is None else compare(row[column], pushed.value)
    )


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The final paths of the files that one task staged under temporary names."""

    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows with any subset of the read schema, generating missing ids, dates and digests.

    A response or revisit without a content type is wrapped in a minimal HTTP response. Files are
    renamed on commit, after all tasks succeed, so failed or retried tasks cannot add duplicates.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.max_bytes = int(options.get("maxfilebytes", FILE_BYTES))
        self.level, self.suffix = {"gzip": (1, "warc.gz"), "none": (None, "warc")}[
            options.get("compression", "gzip")
        ]
        self.date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, out_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(out_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        names = (
            f"{out_dir}/{uuid.uuid4().hex}-{index:05d}.{self.suffix}"
            for index in count()
        )
        paths = []
        for first_record in records:
            paths.append(next(names))
            with filesystem.open_output_stream(
                f"{paths[-1]}.open", None, 1 << 20
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.max_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, out_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(out_dir)
        for path in _get_written_paths(messages):
            filesystem.move(f"{path}.open", path)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_filesystem(self.path)
        for path in _get_written_paths(messages):
            filesystem.delete_file(f"{path}.open")

    def _encode(self, row: dict) -> bytes:
        record_type = row.get("record_type") or "response"
        block = row.get("payload") or b""
        headers = {"WARC-Type": record_type, "WARC-Record-ID": f"<{uuid.uuid4().urn}>"}
        headers["WARC-Date"] = self.date
        if record_type in ("response", "revisit"):
            headers["Content-Type"] = _HTTP_RESPONSE
        if record_type != "revisit" and not row.get("payload_digest"):
            digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
            headers["WARC-Payload-Digest"] = f"sha1:{digest}"
        headers |= {
            name: row[c] for c, name in HEADER_COLUMNS.items() if row.get(c) is not None
        }
        extras = {
            name: value for name, value in row.get("headers") or () if value is not None
        }
        if record_type == "revisit" and "warc-profile" not in map(str.lower, extras):
            headers["WARC-Profile"] = _REVISIT_PROFILE
        reserved = {*_COLUMN_BY_HEADER, "content-length", "warc-block-digest"}
        headers |= {
            name: value
            for name, value in extras.items()
            if name.lower() not in reserved
        }
        if headers.get("Content-Type", "").startswith("application/http"):
            block = b"HTTP/1.1 200 OK\r\n\r\n" + block
        return encode_record(headers, block, self.level)


def _get_written_paths(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else os.path.abspath(path))
