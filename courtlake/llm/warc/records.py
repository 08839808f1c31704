"""Encode and parse WARC records in uncompressed and multi-member gzip files."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

Headers = dict[str, str]
# A record's headers, keyed by lowercase name, and a callable that lazily reads its content block.
Record = tuple[Headers, Callable[[], bytes]]

# A gzip header whose only extra field, "sl", holds the member's compressed and uncompressed sizes.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR_FORMAT = "<II"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + struct.calcsize(_UINT32_PAIR_FORMAT)
_MAX_LINE_BYTES = 1 << 20


class MalformedArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated."""


def encode_record(
    headers: Headers, block: bytes, compression_level: int | None
) -> bytes:
    """Encode a record as a length-prefixed gzip member, or uncompressed if the level is None."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    header_text = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([header_text.encode(), block, b"\r\n\r\n"])
    if compression_level is None:
        return record
    deflated = zlib.compress(record, compression_level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack(_UINT32_PAIR_FORMAT, zlib.crc32(record), len(record))
    lengths = struct.pack(
        _UINT32_PAIR_FORMAT,
        _MEMBER_HEADER_BYTES + len(deflated) + len(trailer),
        len(record),
    )
    return b"".join([_SIZED_MEMBER_PREFIX, lengths, deflated, trailer])


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records in a file, skipping any block not read before the iterator advances.

    Uncompressed files and length-prefixed gzip members are skipped with a seek. Other gzip data
    must be decompressed to find the end of the block, but is discarded chunk by chunk.
    """
    while header := file.read(_MEMBER_HEADER_BYTES):
        start = file.tell() - len(header)
        if len(header) < _MEMBER_HEADER_BYTES or not header.startswith(
            _SIZED_MEMBER_PREFIX
        ):
            file.seek(start)
            yield from _read_uncompressed_records(
                gzip.GzipFile(fileobj=file) if header[0] == 0x1F else file
            )
            return
        member = io.BufferedReader(_Inflater(file, header), buffer_size=512)
        yield next(_read_uncompressed_records(member, ends_with_record=True))
        _skip_to(
            file,
            start
            + struct.unpack_from(
                _UINT32_PAIR_FORMAT, header, len(_SIZED_MEMBER_PREFIX)
            )[0],
        )


def _read_uncompressed_records(
    stream: BinaryIO, ends_with_record: bool = False
) -> Iterator[Record]:
    def read_block() -> bytes:
        # Read a gzip member to EOF so that its checksum is verified.
        content = stream.read(-1 if ends_with_record else length)[:length]
        if len(content) < length:
            raise MalformedArchiveError("a record is cut off")
        return content

    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"expected a WARC record, found {line[:20]!r}")
        headers = read_headers(stream)
        if not headers.get("content-length", "").isdecimal():
            raise MalformedArchiveError("a record does not state its length")
        length = int(headers["content-length"])
        end = None if ends_with_record else stream.tell() + length
        yield headers, read_block
        _skip_to(stream, end)


def _skip_to(stream: BinaryIO, position: int) -> None:
    if stream.tell() < position:
        stream.seek(position - 1)
        if not stream.read(1):
            raise MalformedArchiveError("a record is cut off")
    stream.seek(position)


def read_headers(stream: BinaryIO) -> Headers:
    """Parse headers up to a blank line, unfolding continuations and comma-joining duplicates."""
    headers, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def extract_payload(headers: Headers, block: bytes) -> bytes:
    """Return the HTTP body with any chunked encoding removed, or the whole block if not HTTP."""
    if not headers.get("content-type", "").startswith("application/http"):
        return block
    message = io.BytesIO(block)
    message.readline()
    is_chunked = "chunked" in read_headers(message).get("transfer-encoding", "").lower()
    body = block[message.tell() :]
    if not is_chunked:
        return body
    chunks = []
    try:
        while (size := int(message.readline().partition(b";")[0], 16)) > 0:
            chunks.append(message.read(size))
            message.readline()
    except (ValueError, OverflowError):
        # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
        return body
    return b"".join(chunks)


class _Inflater(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, header: bytes) -> None:
        self.file = file
        self.state = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        self.state.decompress(header)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.state.eof:
            compressed = self.state.unconsumed_tail or self.file.read(len(buffer))
            if not compressed:
                raise MalformedArchiveError("a record is cut off")
            data = self.state.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)
