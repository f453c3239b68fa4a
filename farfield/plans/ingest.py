"""Validate point files, ingest them into a table, and export cleaned points."""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import DataFrame, SparkSession

from farfield.functions.cells import CELL_COLUMNS_2D
from farfield.functions.frames import add_columns, aggregate
from farfield.operators.grid import (
    cell_counts,
    pruned_neighborhood_counts,
    label_rows,
    outlier_totals,
)
from farfield.operators.shuffles import join_lookup
from farfield.sources.point_files import (
    list_files,
    parse_lines,
    read_lines,
    split_paths,
    write_points,
)
from farfield.sources.scratch import materialize, materialize_with_metrics
from farfield.sources.stored import (
    CommitLog,
    literal_path,
    glob_paths,
    read_folders,
    format_revision,
)

FILE_COLUMNS = ["folder", "file_name"]
VERSION_COLUMNS = ["file_path", "file_size", "modified"]
VERSION_SCHEMA = (
    "file_path STRING, file_size BIGINT, modified TIMESTAMP, revision BIGINT"
)
LINE_SCHEMA = (
    f"{VERSION_SCHEMA}, folder STRING, file_name STRING, coords ARRAY<DOUBLE>, "
    "line_text STRING, reason STRING"
)


def validate_files(lines: DataFrame) -> DataFrame:
    """Validate each file and report the text and line number of its first invalid line.

    ``lines`` is either the output of :func:`read_lines` or a table with columns ``folder, file_name,
    line_no, line_text``.
    """
    has_line_no = "line_no" in lines.columns
    file_keys = FILE_COLUMNS if has_line_no else ["file_path", *FILE_COLUMNS]
    if not has_line_no:
        lines = add_columns(lines, line_no="monotonically_increasing_id()")
    stats = aggregate(
        parse_lines(lines),
        file_keys if has_line_no else [*file_keys, "split_start"],
        first_line="min(line_no)",
        n_lines="count(*)",
        n_bad="count(reason)",
        first_bad_line="min(IF(reason IS NULL, NULL, line_no))",
        first_bad_text="min_by(line_text, line_no) FILTER (WHERE reason IS NOT NULL)",
        min_dim="min(IF(reason IS NULL, size(coords), NULL))",
        max_dim="max(IF(reason IS NULL, size(coords), NULL))",
    )
    verdict_expr = """CASE
        WHEN n_bad > 0 THEN 'bad_lines'
        WHEN min_dim < max_dim THEN 'ragged'
        WHEN max_dim = 1 THEN 'one_dimension'
        ELSE 'ok'
    END"""
    return add_columns(
        (
            stats.drop("first_line")
            if has_line_no
            else _merge_file_splits(stats, file_keys)
        ),
        verdict=verdict_expr,
    )


def _merge_file_splits(split_stats: DataFrame, file_keys: list[str]) -> DataFrame:
    """Aggregate split statistics per file, offsetting line numbers by the lines in preceding splits."""
    line_offset = (
        "sum(n_lines) OVER (PARTITION BY file_path ORDER BY split_start) - n_lines"
    )
    return aggregate(
        add_columns(
            split_stats,
            first_bad_line=f"{line_offset} + first_bad_line - first_line + 1",
        ),
        file_keys,
        n_lines="sum(n_lines)",
        n_bad="sum(n_bad)",
        first_bad_line="min(first_bad_line)",
        first_bad_text="min_by(first_bad_text, first_bad_line)",
        min_dim="min(min_dim)",
        max_dim="max(max_dim)",
    )


class PointStore:
    """A point table ingested from text files, with a quarantine table for invalid lines.

    Both are written in a single pass and commit, so every ingested line is in exactly one of them.
    A file version is identified by its path, size and modification time. The commit that loads a
    changed file also writes a tombstone for its previous version.
    """

    def __init__(self, spark: SparkSession, path: str, dim: int | None = None):
        self.spark = spark
        self.dim = dim
        self.commits = CommitLog(spark, path)

    def load_files(self, path: str, mirror: bool = False) -> DataFrame:
        """Incrementally load the files under ``path`` and return the stored lines of all of them.

        Unchanged files are not parsed or stored again. With ``mirror``, files that are no longer
        under the path are soft-deleted from the store.
        """
        revision = self.commits.next_revision()
        if not revision and len(split_paths(path)) == 1:
            return self.add(read_lines(self.spark, path), revision)
        source_files, source_metrics = materialize_with_metrics(
            list_files(self.spark, path).select(VERSION_COLUMNS)
        )
        loaded_files = materialize(self._current("files", VERSION_SCHEMA))
        stale_files = loaded_files.join(source_files, VERSION_COLUMNS, "left_anti")
        stale_files = (
            stale_files
            if mirror
            else stale_files.join(source_files, "file_path", "left_semi")
        )
        new_files, new_metrics = materialize_with_metrics(
            source_files.distinct().join(loaded_files, VERSION_COLUMNS, "left_anti"),
            oldest="unix_micros(min(modified))",
        )
        tombstones = stale_files if revision and not stale_files.isEmpty() else None
        if new_metrics.n_rows or tombstones is not None:
            self.add(
                self._lines_of(new_files, new_metrics.n_rows, new_metrics.oldest, path),
                revision,
                tombstones,
            )
        source_paths = source_files.select("file_path")
        return join_lookup(
            self.lines(), source_paths, ["file_path"], lookup_rows=source_metrics.n_rows
        )

    def _lines_of(
        self, files: DataFrame, n_files: int, min_modified_micros: int | None, path: str
    ) -> DataFrame:
        """Read the lines of ``files``, deduplicating files that match multiple entries in ``path``."""
        # Spark pushes this predicate down to the file listing, so older files are never opened.
        modified_filter = (
            f"modified >= timestamp_micros({min_modified_micros}L)"
            if n_files
            else "false"
        )
        line_dfs = []
        for previous_entry, entry in itertools.pairwise([None, *split_paths(path)]):
            if previous_entry:
                files = files.join(
                    list_files(self.spark, previous_entry), "file_path", "left_anti"
                )
            lines = read_lines(self.spark, entry).filter(modified_filter)
            line_dfs.append(
                join_lookup(
                    lines, files, VERSION_COLUMNS, "left_semi", lookup_rows=n_files
                )
            )
        return functools.reduce(DataFrame.unionByName, line_dfs)

    def add(
        self, lines: DataFrame, revision: int, tombstones: DataFrame | None = None
    ) -> DataFrame:
        """Commit the lines as ``revision`` unless it already exists, and return that revision's rows."""
        commit_name = format_revision(revision)
        folder = self.commits.find(commit_name)
        if folder is None:
            parsed = parse_lines(lines, self.dim).selectExpr(
                *VERSION_COLUMNS,
                f"{revision}L AS revision",
                *FILE_COLUMNS,
                "coords",
                "IF(reason IS NULL, NULL, line_text) AS line_text",
                "reason",
                "IF(reason IS NULL, 'points', 'quarantine') AS kind",
            )
            with self.commits.writing(commit_name) as folder:
                parsed.write.partitionBy("kind").parquet(folder)
                self._read([folder], "kind=*", VERSION_SCHEMA).distinct().write.parquet(
                    f"{folder}/files"
                )
                if tombstones is not None:
                    tombstones.write.parquet(f"{folder}/retired")
        return self._read([folder], "kind=*", LINE_SCHEMA)

    def _read(self, commit_folders: list[str], pattern: str, schema: str) -> DataFrame:
        matched_paths = (
            glob_paths(self.spark, f"{literal_path(folder)}/{pattern}")
            for folder in commit_folders
        )
        return read_folders(self.spark, list(itertools.chain(*matched_paths)), schema)

    def _current(self, pattern: str, schema: str = LINE_SCHEMA) -> DataFrame:
        commit_folders = self.commits.folders()
        rows = self._read(commit_folders, pattern, schema)
        tombstones = self._read(commit_folders, "retired", VERSION_SCHEMA)
        if not tombstones.inputFiles():
            return rows
        join_keys = ["file_path", "revision"]
        return join_lookup(
            rows,
            tombstones.select(join_keys),
            join_keys,
            "left_anti",
            lookup_rows=tombstones.count(),
        )

    def lines(self) -> DataFrame:
        return self._current("kind=*")

    def points(self) -> DataFrame:
        """Return ``folder, file_name, dim, coords`` for each valid line."""
        return self._current("kind=points").selectExpr(
            *FILE_COLUMNS, "size(coords) AS dim", "coords"
        )

    def quarantine(self) -> DataFrame:
        """Return ``folder, file_name, line_text, reason`` for each invalid line."""
        return self._current("kind=quarantine").select(
            *FILE_COLUMNS, "line_text", "reason"
        )

    def file_totals(self, d: float, m: int) -> DataFrame:
        """Return ``n_points``, ``n_rejected`` and outlier totals per file, using density across all files."""
        lines = self.lines()
        cells = materialize(
            cell_counts(lines.filter("reason IS NULL"), d, FILE_COLUMNS)
        )
        neighborhoods = pruned_neighborhood_counts(
            aggregate(cells, CELL_COLUMNS_2D, n="sum(n)"), m
        ).drop("n")
        totals = outlier_totals(
            join_lookup(cells, neighborhoods, CELL_COLUMNS_2D), m, FILE_COLUMNS
        )
        file_stats = (
            aggregate(lines, FILE_COLUMNS, n_rejected="count(reason)")
            .join(totals, FILE_COLUMNS, "left")
            .fillna(0)
        )
        return file_stats.select(
            *FILE_COLUMNS, "n_points", "n_rejected", "sure_outliers", "uncertain_points"
        )


class CleanExport:
    """An export of point files without sure outliers, plus a table of the removed rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = CommitLog(spark, path)

    def write(self, rows: DataFrame, d: float, m: int) -> None:
        """Clean and export unvalidated rows, atomically replacing both previous outputs."""
        labeled = materialize(
            label_rows(rows, d, m).select("point_id", "coords", "outlier_class")
        )
        is_removed = "outlier_class IN ('sure', 'invalid')"
        reason_expr = (
            "IF(outlier_class = 'sure', 'sure_outlier', 'invalid_coords') AS reason"
        )
        with self.commits.writing() as folder:
            write_points(labeled.filter(f"NOT {is_removed}"), f"{folder}/points")
            labeled.filter(is_removed).selectExpr(
                "point_id", reason_expr
            ).write.parquet(f"{folder}/removed")

    def point_files(self) -> str:
        """Return the folder of the latest point files, usable as the report job's input path."""
        return literal_path(f"{self.commits.latest()}/points")

    def removed(self) -> DataFrame:
        folder = f"{self.commits.latest()}/removed"
        return read_folders(self.spark, [folder], "point_id BIGINT, reason STRING")
