"""Read and write point files: headerless text with one point per line, as comma-separated numbers.

A single byte order mark at the start of a file is stripped; any other makes its line invalid. As
usual in Spark, files whose name starts with ``_`` or ``.`` are ignored. A *path* may be a
comma-separated list of files, directories or glob patterns. A file matched by two entries is read
twice.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from farfield.functions.frames import add_columns
from farfield.functions.geometry import MAX_MAGNITUDE, double

# Regex character classes for the padding allowed around a number.
BLANK_PATTERN = r"[ \t\r]"
ASCII_WHITESPACE_PATTERN = r"\s"

# Decimal or scientific notation. Possessive quantifiers prevent backtracking, so a line of any
# length is matched in linear time and constant stack space.
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Split on LF only, so the CR of a CRLF ending is treated as padding and a lone CR doesn't end a line.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

LINE_TEXT = "value AS line_text"
BAD_LINE_MESSAGE = "concat(reason, ' in ', file_path, ': \"', line_text, '\"')"


def _with_file_metadata(df: DataFrame, *extra_columns: str) -> DataFrame:
    def url_decode_expr(segment: str) -> str:
        return f"IF(contains({segment}, '%'), url_decode(replace({segment}, '+', '%2B')), {segment})"

    parent_dir = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return df.selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_size AS file_size",
        "_metadata.file_modification_time AS modified",
        f"{url_decode_expr(parent_dir)} AS folder",
        f"{url_decode_expr('_metadata.file_name')} AS file_name",
        *extra_columns,
    )


def split_paths(path: str) -> list[str]:
    """Split a comma-separated path list, ignoring commas that are escaped or inside braces."""
    entries, depth = [""], 0
    for token in re.findall(r"\\?.", path, re.DOTALL):
        depth += (token == "{") - (token == "}")
        if token == "," and not depth:
            entries.append("")
        else:
            entries[-1] += token
    return entries


def _read_paths(reader: DataFrameReader, path: str, *extra_columns: str) -> DataFrame:
    dfs = (
        _with_file_metadata(reader.load(entry), *extra_columns)
        for entry in split_paths(path)
    )
    return functools.reduce(DataFrame.union, dfs)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_path, file_size, modified, folder, file_name`` for each non-empty file."""
    return _read_paths(spark.read.format("binaryFile").options(**TEXT_OPTIONS), path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line under a path as ``line_text``, with the file metadata of :func:`list_files`.

    Large files are read in parallel splits; ``split_start`` is the byte offset of the line's split.
    """
    reader = spark.read.format("text").options(**TEXT_OPTIONS)
    return _read_paths(
        reader, path, "_metadata.file_block_start AS split_start", LINE_TEXT
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_lines` that picks up new files as they arrive."""
    reader = spark.readStream.options(**TEXT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(path), LINE_TEXT)


def parse_lines(
    lines: DataFrame, dim: int | None = None, padding: str = BLANK_PATTERN
) -> DataFrame:
    """Parse each line into ``coords``. Invalid lines get null ``coords`` and a rejection ``reason``.

    If ``dim`` is set, lines with a different number of fields are also rejected.
    """
    field_pattern = f"{padding}*+{NUMBER_PATTERN}{padding}*+"
    is_well_formed = rf"line_text RLIKE r'\A{field_pattern}(?:,{field_pattern})*+\z'"
    coords_expr = (
        f"IF({is_well_formed}, CAST(split(line_text, ',') AS ARRAY<DOUBLE>), NULL)"
    )
    reason_expr = rf"""CASE
        WHEN coords IS NULL AND line_text RLIKE r'\A\s*+\z' THEN 'blank_line'
        WHEN coords IS NULL THEN 'not_numbers'
        WHEN greatest(array_max(coords), -array_min(coords)) > {double(MAX_MAGNITUDE)}
            THEN 'out_of_range'
        WHEN {f"size(coords) != {dim}" if dim else "false"} THEN 'wrong_dimension'
    END"""
    validated = add_columns(add_columns(lines, coords=coords_expr), reason=reason_expr)
    return add_columns(validated, coords="IF(reason IS NULL, coords, NULL)")


def to_points(parsed: DataFrame) -> DataFrame:
    """Convert parsed lines to ``point_id, coords``.

    Lines have no id, so ``point_id`` is a hash of the coordinates. This makes results independent
    of line order and of how lines are split across files. Duplicate points share an id.
    """
    return parsed.selectExpr("xxhash64(coords) AS point_id", "coords")


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read the points under a path. Reading an invalid line raises an error that quotes it."""
    parsed = parse_lines(read_lines(spark, path), padding=ASCII_WHITESPACE_PATTERN)
    return to_points(
        parsed.selectExpr(
            f"coalesce(coords, raise_error({BAD_LINE_MESSAGE})) AS coords"
        )
    )


def write_points(points: DataFrame, path: str) -> None:
    """Write point files to a new directory. Coordinates round-trip without loss of precision."""
    points.selectExpr("array_join(CAST(coords AS ARRAY<STRING>), ',')").write.text(path)
