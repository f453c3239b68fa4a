from __future__ import annotations

import base64
import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest

from farfield.functions.frames import create_local_df
from farfield.llm import queries, warc
from farfield.llm.warc_format import (
    Chunk,
    CorruptArchiveError,
    read_chunks,
    serialize_record,
    write_gzip_member,
)
from farfield.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_conflicting_columns

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic record as a third-party WARC writer might emit it. Also used to build corrupt inputs.
THIRD_PARTY_RECORD = b"WARC/1.0\r\nwarc-record-id: <urn:a>\r\nNote: one\r\n two\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_index(pages: list[tuple], min_revisit_bytes: int = 0) -> list[tuple]:
    index = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same_payload_ids = [
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        ]
        canonical_id = max(same_payload_ids, default=None)
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        record = ("revisit", canonical_id) if is_revisit else ("response", None)
        index.append((page_id, len(payload), digest(payload), *record))
    return index


@pytest.mark.parametrize("in_order", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, tight_limits, in_order):
    payloads = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        THIRD_PARTY_RECORD.decode(),
        "y" * 1000,
        *["hot"] * 400,
    ]
    pages = [
        (i, [None, "http://a/\r\nWARC-Type: x", "é"][i % 3], html)
        for i, html in enumerate(payloads)
    ]
    pages += [pages[3], pages[-1], (None, "u", "hot"), (None, "u", "alone")]
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, PAGE_SCHEMA), "payload", "sha1"
    )
    archives = warc.write_archives(
        warc.build_page_records(pages_df, 1, 1000), str(tmp_path), in_order, 5000
    )
    expected_pages = pages if in_order else list(set(pages))
    assert_same_rows(
        warc.build_page_index(warc.read_archives(archives, 777)),
        reference_index(expected_pages, 1),
    )


def test_chunks_have_running_digests_and_files_are_standard_gzip(spark, tmp_path):
    payload = "aé🙂" * 100
    records = warc.build_page_records(
        create_local_df(spark, [(7, "http://a/", payload)], PAGE_SCHEMA), chunk_bytes=64
    )
    archives = warc.write_archives(records, tmp_path.as_uri(), in_order=True)
    chunks = warc.read_archives(archives, 300).orderBy("chunk_no").collect()
    assert b"".join(chunk.data for chunk in chunks) == payload.encode()
    assert [(c.bytes_so_far, c.digest_so_far, c.is_last) for c in chunks] == [
        (n, digest(payload.encode()[:n]), n == 700) for n in (300, 600, 700)
    ]
    assert (
        chunks[0].headers["WARC-Payload-Digest"] == f"sha1:{digest(payload.encode())}"
    )
    header, block = gzip.decompress(
        Path.from_uri(archives.first().path).read_bytes()
    ).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(THIRD_PARTY_RECORD)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_RECORD))
    chunks = warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
    records = [(chunk.record_id, chunk.headers["Note"], chunk.data) for chunk in chunks]
    assert records == [("<urn:a>", "one two", b"hello")] * 2


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk_size, n_chunks = 1 << 16, 1000
    first = Chunk(
        "<a>",
        0,
        False,
        {"WARC-Record-ID": "<a>", "Content-Length": str(chunk_size * n_chunks)},
        None,
        b"",
    )
    rest = (
        Chunk("<a>", i, i == n_chunks, None, None, bytes(chunk_size))
        for i in range(1, n_chunks + 1)
    )
    tracemalloc.start()
    with open(tmp_path / "big.gz", "wb") as file:
        write_gzip_member(file, serialize_record(first, rest), 1)
    with gzip.open(tmp_path / "big.gz") as stream:
        assert (
            max(bytes_read for _, bytes_read, _ in read_chunks(stream, chunk_size))
            == chunk_size * n_chunks
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 50 * chunk_size


@pytest.mark.parametrize(
    "data",
    [
        THIRD_PARTY_RECORD[:-7],
        THIRD_PARTY_RECORD[2:],
        THIRD_PARTY_RECORD.replace(b": 5", b": 3"),
        THIRD_PARTY_RECORD[:30],
    ],
)
def test_corrupt_archive_raises(data):
    with pytest.raises(CorruptArchiveError):
        list(read_chunks(io.BytesIO(data), 4))


def test_missing_chunk_raises():
    first, last = (
        Chunk("<a>", i, i == 2, {"Content-Length": "3"}, None, b"x") for i in (0, 2)
    )
    with pytest.raises(ValueError, match="out of order"):
        list(serialize_record(first, iter([last])))


def test_empty_input_produces_empty_index(spark, tmp_path):
    archives = warc.write_archives(
        warc.build_page_records(create_local_df(spark, [], PAGE_SCHEMA)), str(tmp_path)
    )
    assert warc.build_page_index(warc.read_archives(archives)).collect() == []


def test_index_matches_reference_on_sample_pages(spark, sample_dir):
    pages = read_table(spark, sample_dir, "pages").collect()
    assert_same_rows(queries.archived_pages(spark, sample_dir), reference_index(pages))
