"""Streaming parser and serializer for WARC records, operating on one chunk at a time."""

from __future__ import annotations

import base64
import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
RECORD_END = b"\r\n\r\n"

# A header block larger than this indicates a malformed stream.
MAX_HEADER_BYTES = 16 << 20

GZIP_WBITS = 16 + zlib.MAX_WBITS


class Chunk(NamedTuple):
    """A slice of a record's payload. The WARC ``headers`` and ``http_head`` are only set on chunk 0."""

    record_id: str
    chunk_no: int
    is_last: bool
    headers: dict[str, str] | None
    http_head: bytes | None
    data: bytes


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


def serialize_record(
    first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> Iterator[bytes]:
    """Yield the bytes of the record starting at ``first_chunk``, consuming the rest from ``remaining_chunks``."""
    headers = {
        name: value
        for name, value in dict(first_chunk.headers or ()).items()
        if value is not None
    }
    lines = (
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in headers.items()
    )
    yield "\r\n".join([VERSION, *lines, "", ""]).encode() + (
        first_chunk.http_head or b""
    )

    remaining_bytes = int(_get_header(headers, "content-length") or -1) - len(
        first_chunk.http_head or b""
    )
    for chunk_no, chunk in enumerate(itertools.chain([first_chunk], remaining_chunks)):
        if (chunk.record_id, chunk.chunk_no) != (first_chunk.record_id, chunk_no):
            break
        remaining_bytes -= len(chunk.data or b"")
        yield chunk.data or b""
        if chunk.is_last and not remaining_bytes:
            yield RECORD_END
            return
    raise ValueError(
        f"the chunks of {first_chunk.record_id} are out of order or do not match its Content-Length"
    )


def write_gzip_member(file: BinaryIO, parts: Iterable[bytes], level: int) -> None:
    """Write ``parts`` as a single gzip member, so that readers can seek to any record."""
    compressor = zlib.compressobj(level, wbits=GZIP_WBITS)
    for part in parts:
        file.write(compressor.compress(part))
    file.write(compressor.flush())


def read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple[Chunk, int, str]]:
    """Yield each chunk of a decompressed archive with the running length and SHA-1 of its payload."""
    while line := stream.readline(MAX_HEADER_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record starts with {line[:40]!r}")
        headers = _parse_headers(_read_header_block(stream, MAX_HEADER_BYTES))
        record_id = _get_header(headers, "warc-record-id")
        content_length = _get_header(headers, "content-length")
        if not record_id or not content_length.isdecimal():
            raise CorruptArchiveError("a record lacks its identifier or its length")

        remaining_bytes = int(content_length)
        http_head = b""
        if _get_header(headers, "content-type").lower().startswith("application/http"):
            http_head = _read_header_block(
                stream, min(remaining_bytes, MAX_HEADER_BYTES)
            )
        payload_bytes = remaining_bytes = remaining_bytes - len(http_head)
        digest = hashlib.sha1()
        for chunk_no in range(max(1, -(-payload_bytes // chunk_bytes))):
            data = stream.read(min(remaining_bytes, chunk_bytes))
            if len(data) < min(remaining_bytes, chunk_bytes):
                raise CorruptArchiveError(f"the record {record_id} is cut short")
            remaining_bytes -= len(data)
            digest.update(data)
            chunk = Chunk(
                record_id, chunk_no, not remaining_bytes, headers, http_head, data
            )
            yield chunk, payload_bytes - remaining_bytes, base64.b32encode(
                digest.digest()
            ).decode()
            headers = http_head = None
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise CorruptArchiveError(
                f"the record {record_id} does not end where its length says"
            )


def _read_header_block(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse a header block, unfolding continuation lines and joining repeated headers with commas."""
    headers = {}
    for line in (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            value = value.strip(" \t\r")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _get_header(headers: dict[str, str], name: str) -> str:
    return next((value for key, value in headers.items() if key.lower() == name), "")
