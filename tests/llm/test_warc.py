"""Test reading and writing WARC files. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from courtlake.llm.warc import source
from courtlake.llm.warc.pages import archive_pages, list_pages
from courtlake.llm.warc.records import MalformedArchiveError, encode_record
from tests.llm.corpora import collect_multiset

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


HTTP_RECORD_HEADERS = "Content-Type: application/http;\r\n msgtype=response\r\nWARC-Target-URI: http://a.test/\r\n"
CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\nTransfer-Encoding: chunked\n\n2\r\nab\r\n1\r\nc\r\n0\r\n"
)
THIRD_PARTY_RECORDS = [
    make_warc_record("warcinfo", b"software: none"),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + make_warc_record("resource", b"inner"),
        HTTP_RECORD_HEADERS,
    ),
    make_warc_record("response", CHUNKED_RESPONSE, HTTP_RECORD_HEADERS),
]


def read(path, columns=("record_type", "payload"), filters=()) -> list[tuple]:
    """Read all partitions directly with WarcReader, without running a Spark job."""
    schema = StructType()
    for column in columns:
        schema.add(column, BinaryType() if column == "payload" else StringType())
    reader = source.WarcReader({"path": str(path)}, schema)
    assert not reader.pushFilters(list(filters))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member per record"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc.gz").write_bytes(content)
    payloads = [b"software: none", make_warc_record("resource", b"inner"), b"abc"]
    assert read(tmp_path) == list(zip(["warcinfo", "response", "response"], payloads))


@pytest.mark.parametrize(
    "pushed, rows",
    [
        (api.EqualTo(("record_type",), "response"), 2),
        (api.IsNull(("target_uri",)), 1),
        (api.Not(api.StringStartsWith(("target_uri",), "https")), 2),
        (api.Not(api.In(("record_type",), ("response", None))), 0),
        (api.LessThan(("content_length",), 15), 1),
    ],
)
def test_pushed_filters_follow_sql_semantics(tmp_path, pushed, rows):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    assert len(read(tmp_path, filters=[pushed])) == rows


def test_pruned_or_filtered_payload_is_not_decoded(tmp_path):
    corrupt_record = bytearray(
        encode_record({"WARC-Type": "resource"}, os.urandom(50_000), 1)
    )
    corrupt_record[-100] ^= 0xFF
    valid_record = encode_record({"WARC-Type": "metadata"}, b"x", 1)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    assert read(tmp_path, ["record_type"]) == [("resource",), ("metadata",)]
    metadata_filter = api.EqualTo(("record_type",), "metadata")
    assert read(tmp_path, filters=[metadata_filter]) == [("metadata", b"x")]
    with pytest.raises(MalformedArchiveError, match="a.warc.gz"):
        read(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[1][:-9],
        gzip.compress(THIRD_PARTY_RECORDS[1])[:-20],
        encode_record({}, b"x", 1)[:-3],
        b"<html>",
    ],
    ids=["plain", "gzip", "sized gzip", "no archive"],
)
def test_truncated_file_raises_even_if_payload_is_skipped(tmp_path, content):
    (tmp_path / "a.warc").write_bytes(content)
    with pytest.raises(MalformedArchiveError):
        read(tmp_path, ["record_type"])


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_reads_only_committed_files_and_packs_small_files_into_partitions(
    tmp_path, compression
):
    options = {"path": str(tmp_path), "maxfilebytes": "1", "compression": compression}
    writer = source.WarcWriter(options)
    batch = pa.record_batch({"payload": [b"a"] * 6})
    _ = writer.write(iter([batch]))
    retry_message = writer.write(iter([batch]))
    writer.abort([writer.write(iter([batch])), None])
    assert read(tmp_path) == []
    writer.commit([retry_message])
    assert read(tmp_path) == [("response", b"a")] * 6
    max_partition_bytes = 2 * max(file.stat().st_size for file in tmp_path.iterdir())
    reader = source.WarcReader(
        {"path": str(tmp_path), "maxpartitionbytes": max_partition_bytes}, StructType()
    )
    assert [len(partition.value) for partition in reader.partitions()] == [2, 2, 2]


def test_spark_pushes_down_only_header_filters(spark, tmp_path, capsys):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    condition = "record_type = 'response' AND length(payload) = 3"
    filtered_df = source.read_warc(spark, str(tmp_path), where=condition)
    (record,) = filtered_df.collect()
    assert (record.content_type, record.payload) == (
        "application/http; msgtype=response",
        b"abc",
    )
    filtered_df.explain()
    (post_scan_filter,) = [
        line for line in capsys.readouterr().out.splitlines() if "Filter " in line
    ]
    assert (
        "length(payload" in post_scan_filter and "record_type" not in post_scan_filter
    )


def test_filter_does_not_leak_when_dataframe_is_reused(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    records_df = source.read_warc(spark, str(tmp_path))
    assert records_df.filter("record_type = 'warcinfo'").union(
        records_df
    ).count() == 1 + len(THIRD_PARTY_RECORDS)


def test_edge_case_pages_round_trip(spark, table, tmp_path):
    large_html = "<p>é🏀</p>" * 900_000
    embedded_warc = THIRD_PARTY_RECORDS[1].decode()
    pages = [
        (5, "u", large_html),
        (2, "v\r\nWARC-Type: x", large_html),
        (None, "w", large_html),
        (3, None, embedded_warc),
    ]
    pages += [
        (3, None, embedded_warc),
        (7, "u", None),
        (6, "u", ""),
        (8, "u", "ab"),
        (9, "u", "ab"),
    ]
    refers_to = [2, None, 2, None, None, None, None, None, 8]
    conflicting_columns = {
        name: F.lit(0) for name in ("payload", "sha", "record_id", "original")
    }
    archive_pages(
        table(pages, PAGE_SCHEMA).withColumns(conflicting_columns),
        str(tmp_path),
        min_revisit_bytes=2,
    )

    expected = Counter()
    for (page_id, _, html), original_id in zip(pages, refers_to):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected[page_id, len(payload), digest, record_type, original_id] += 1
    assert collect_multiset(list_pages(spark, str(tmp_path))) == expected
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 1


def test_empty_table_round_trip(spark, table, tmp_path):
    archive_pages(table([], PAGE_SCHEMA), str(tmp_path / "archives"))
    assert list_pages(spark, str(tmp_path / "archives")).isEmpty()
