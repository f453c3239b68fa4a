"""Read and write WARC archives as a table of record chunks.

Each record's payload is split across rows keyed by ``record_id, chunk_no``, so neither reading nor
writing has to hold a whole record in memory. Rows produced by the reader include the running length
and digest of the payload, so the values on a record's last chunk cover the full payload.
"""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farfield.functions.frames import add_columns, aggregate
from farfield.limits import Limits
from farfield.llm.texts import text_or_empty
from farfield.llm.warc_format import (
    Chunk,
    CorruptArchiveError,
    read_chunks,
    serialize_record,
    write_gzip_member,
)
from farfield.operators.shuffles import join_lookup
from farfield.sources.scratch import materialize, materialize_with_metrics

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 256 << 20

# Maximum number of rows converted between Python objects and Arrow at a time.
BATCH_ROWS = 256

CHUNK_SCHEMA = (
    "record_id STRING, chunk_no INT, is_last BOOLEAN, headers MAP<STRING, STRING>, http_head BINARY, "
    "data BINARY, bytes_so_far BIGINT, digest_so_far STRING, path STRING"
)

HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "X-Page-ID"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Build a WARC record for each ``page_id, url, html`` row, as contiguous, ordered chunks.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes the response record and the others become revisit records. Null IDs sort lowest. A
    null ``html`` or ``url`` is treated as empty. Rows with the same ID and payload get the same
    record ID. Empty input produces empty output, and other columns are ignored. ``date`` defaults
    to the current time.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select("page_id", text_or_empty("url").alias("url"), payload)
    pages = add_columns(pages, sha1="sha1(payload)", size="length(payload)")
    duplicates = pages.where(F.col("size") >= min_revisit_bytes)
    duplicates = aggregate(
        duplicates, ["sha1"], original="max(page_id)", copies="count(*)"
    ).where("copies > 1")
    duplicates, metrics = materialize_with_metrics(duplicates, most="max(copies)")
    pages = join_lookup(
        pages,
        duplicates,
        ["sha1"],
        "left",
        lookup_rows=metrics.n_rows,
        rows_per_key=metrics.most,
    )

    pages = add_columns(
        pages, revisit="original IS NOT NULL AND NOT page_id <=> original"
    )
    pages = add_columns(
        pages, payload="IF(revisit, X'', payload)", record_id=_record_id("page_id")
    )
    pages = pages.withColumn(
        "http_head", F.format_string(HTTP_HEADER_TEMPLATE, "size").cast("binary")
    )
    header_exprs = {
        "WARC-Type": "IF(revisit, 'revisit', 'response')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": f"'{(date or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
        "WARC-Target-URI": "url",
        "WARC-Payload-Digest": f"concat('sha1:', {_hex_to_base32('sha1')})",
        "WARC-Profile": f"IF(revisit, '{REVISIT_PROFILE}', NULL)",
        "WARC-Refers-To": f"IF(revisit, {_record_id('original')}, NULL)",
        PAGE_ID_HEADER: "STRING(page_id)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "STRING(length(http_head) + BIGINT(length(payload)))",
    }
    map_entries = ", ".join(
        f"'{name}', {value}" for name, value in header_exprs.items()
    )
    last_chunk_no = f"INT(greatest(length(payload) - 1, 0) DIV {chunk_bytes})"
    return add_columns(
        pages, chunk_no=f"explode(sequence(0, {last_chunk_no}))"
    ).selectExpr(
        "record_id",
        "chunk_no",
        f"chunk_no = {last_chunk_no} AS is_last",
        f"IF(chunk_no = 0, map({map_entries}), NULL) AS headers",
        "IF(chunk_no = 0, http_head, NULL) AS http_head",
        f"substring(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data",
    )


def _record_id(page_id_col: str) -> str:
    """Return a SQL expression for a name-based UUID, which is deterministic across task retries."""
    uuid_pattern = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})'"
    return f"regexp_replace(md5(concat_ws(' ', {page_id_col}, sha1)), {uuid_pattern}, '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _hex_to_base32(sha1_hex: str) -> str:
    """Return a SQL expression that converts a hex SHA-1 digest to Base32.

    Every ten hex digits become eight base-32 digits, which are then mapped to the standard alphabet.
    """
    parts = (
        f"lpad(conv(substr({sha1_hex}, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return f"translate(concat({', '.join(parts)}), '{digits}', '{alphabet}')"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 3,
) -> DataFrame:
    """Write a chunk table as gzipped archives to a new directory on shared storage; return the manifest.

    Set ``in_order`` to skip the shuffle when each record's chunks are already contiguous and ordered,
    as in the output of :func:`build_page_records` and :func:`read_archives`. Otherwise chunks are
    deduplicated and sorted first. Missing chunks raise an error. The writer rolls over to a new
    archive after the record that reaches ``archive_bytes``. Each task attempt writes its own files,
    and only those from the successful attempt appear in the manifest (``path, n_records, n_bytes``),
    which Spark commits.
    """
    chunks = chunks.select(*Chunk._fields)
    if not in_order:
        key_cols = ["record_id", "chunk_no"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(key_cols)
            .sortWithinPartitions(key_cols)
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, archive_dir = _resolve_filesystem(f"{output_dir}/archives")
        rows = _iter_chunks(batches)
        while first_chunk := next(rows, None):
            filesystem.create_dir(archive_dir)
            filename = f"{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            with filesystem.open_output_stream(
                f"{archive_dir}/{filename}", None, 1 << 20
            ) as file:
                while first_chunk:
                    write_gzip_member(file, serialize_record(first_chunk, rows), level)
                    n_records, n_bytes = n_records + 1, file.tell()
                    first_chunk = next(rows, None) if n_bytes < archive_bytes else None
            manifest_entry = {
                "path": f"{output_dir}/archives/{filename}",
                "n_records": n_records,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([manifest_entry])

    manifest = chunks.mapInArrow(
        write_partition, "path STRING, n_records BIGINT, n_bytes BIGINT"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(chunks.sparkSession, output_dir)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_ROWS):
            yield from map(Chunk, *batch.slice(start, BATCH_ROWS).to_pydict().values())


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read the manifest from a directory written by :func:`write_archives`."""
    return spark.read.parquet(f"{directory}/manifest")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file in an externally written directory."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    return reader.load(path, pathGlobFilter="*.{warc,warc.gz}").select("path")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in the ``path`` column into a chunk table, skipping null paths.

    An empty payload produces one empty chunk. A corrupt archive fails the job with an error that
    includes its path.
    """
    paths, metrics = materialize_with_metrics(archives.select("path").dropna())
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA)))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_paths = (
            path for batch in batches for path in batch.column("path").to_pylist()
        )
        rows = (row for path in file_paths for row in _read_file(path, chunk_bytes))
        for row_batch in itertools.batched(rows, BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(row_batch, struct_type))

    n_partitions = max(
        1, min(metrics.n_rows, Limits.of(archives.sparkSession).widest_shuffle)
    )
    return paths.repartition(n_partitions).mapInArrow(read_partition, CHUNK_SCHEMA)


def _read_file(path: str, chunk_bytes: int) -> Iterator[tuple]:
    filesystem, resolved_path = _resolve_filesystem(path)
    try:
        with io.BufferedReader(
            filesystem.open_input_stream(resolved_path), CHUNK_BYTES
        ) as stream:
            for chunk, bytes_so_far, digest_so_far in read_chunks(stream, chunk_bytes):
                yield *chunk, bytes_so_far, digest_so_far, path
    except (CorruptArchiveError, OSError) as error:
        error.add_note(f"while reading {path}")
        raise


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return ``record_id, headers, copies`` and the computed ``payload_bytes, payload_digest`` per record."""
    return aggregate(
        chunks.where("chunk_no = 0 OR is_last"),
        ["record_id"],
        headers="first(headers, true)",
        copies="count_if(is_last)",
        payload_bytes="max(bytes_so_far)",
        payload_digest="max(IF(is_last, digest_so_far, NULL))",
    )


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` for each page record.

    A revisit record resolves to the payload length, digest and page ID of the response it refers
    to. These are null if that response is not in ``chunks``.
    """
    records = build_record_index(chunks).selectExpr(
        "coalesce(headers['WARC-Refers-To'], record_id) AS source_id",
        f"try_cast(headers['{PAGE_ID_HEADER}'] AS BIGINT) AS page_id",
        "headers['WARC-Type'] AS record_type",
        "copies",
        "struct(payload_bytes, payload_digest) AS measured",
    )
    records = materialize(records)
    responses = records.where("record_type != 'revisit'")
    sources = responses.selectExpr("source_id", "measured", "page_id AS source")
    resolved = join_lookup(records.drop("measured"), sources, ["source_id"], "left")
    return add_columns(resolved, copy="explode(sequence(1, copies))").selectExpr(
        "page_id",
        "measured.*",
        "record_type",
        "IF(record_type = 'revisit', source, NULL) AS refers_to",
    )
