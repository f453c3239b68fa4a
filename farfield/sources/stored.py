"""Atomic job output on any Hadoop file system.

Each write goes to its own directory and finishes by creating a commit marker. Readers only see
committed directories, so a job that fails midway leaves the previous data intact. Nothing is
renamed, overwritten or deleted. Each path supports one writer per commit name at a time.
"""

from __future__ import annotations

import bisect
import itertools
import re
import uuid
from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farfield.functions.frames import add_columns, aggregate, create_local_df
from farfield.sources.scratch import materialize

COMMIT_MARKER_DIR = "_commits"

# Data directories are named NAME-ATTEMPT, where the attempt id is a random UUID in hexadecimal.
ATTEMPT_ID_LENGTH = 32

# A table compacts its newest commits once a generation has more than this many.
COMPACT_AFTER = 16

PARTITION_COLUMN = "part"


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def format_revision(revision: int) -> str:
    """Zero-pad a revision number so that lexicographic order matches numeric order."""
    return f"{revision:010d}"


def read_folders(
    spark: SparkSession, directories: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet data from the directories, or return an empty DataFrame if there are none."""
    if not directories:
        return create_local_df(spark, [], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*map(literal_path, directories))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, glob_path = _hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or ()]


class Commit(NamedTuple):
    """A committed write. A compaction of numbered revisions is named ``LAST.GENERATION.FIRST``."""

    name: str
    folder: str

    @property
    def generation(self) -> int:
        return int(self.name.split(".")[1]) if "." in self.name else 0

    @property
    def first(self) -> str:
        return self.name.rpartition(".")[2]


class CommitLog:
    """Tracks the committed writes under a path by name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _markers(self, pattern: str) -> Sequence:
        glob = f"{literal_path(self.path)}/{COMMIT_MARKER_DIR}/{pattern}-{'?' * ATTEMPT_ID_LENGTH}"
        fs, glob_path = _hadoop_path(self.spark, glob)
        return fs.globStatus(glob_path) or ()

    def _commit(self, marker) -> Commit:
        dir_name = marker.getPath().getName()
        return Commit(dir_name.rpartition("-")[0], f"{self.path}/{dir_name}")

    def newest_first(self, pattern: str = "*") -> Iterator[Commit]:
        """Iterate over the commits whose name matches the glob pattern, in descending name order."""
        return map(self._commit, reversed(self._markers(pattern)))

    def unmerged(self) -> list[Commit]:
        """Return the numbered commits not superseded by a later compaction, oldest first."""
        markers, active_commits = self._markers("*"), []
        end = len(markers)
        while end:
            end -= 1
            active_commits.append(commit := self._commit(markers[end]))
            if commit.generation:
                end = bisect.bisect_left(
                    markers, commit.first, hi=end, key=lambda m: self._commit(m).name
                )
        return active_commits[::-1]

    def folders(self) -> list[str]:
        """Return one directory per commit name."""
        return list(dict(self.newest_first()).values())

    def find(self, name: str) -> str | None:
        """Return the directory committed under ``name``, or None if there is none."""
        return next(
            (commit.folder for commit in self.newest_first(literal_path(name))), None
        )

    def latest(self) -> str:
        """Return the directory of the latest commit."""
        for commit in self.newest_first():
            return commit.folder
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    def next_revision(self) -> int:
        """Return the next revision number. Only valid for a path whose commits are numbered."""
        return next(
            (int(commit.name.partition(".")[0]) + 1 for commit in self.newest_first()),
            0,
        )

    @contextmanager
    def writing(self, name: str | None = None) -> Iterator[str]:
        """Yield a new output directory and commit it if the block exits without an exception."""
        if name and not re.fullmatch(r"[A-Za-z0-9][\w.+-]*", name, re.ASCII):
            raise ValueError(f"{name!r} cannot be the name of a folder")
        dir_name = f"{name or format_revision(self.next_revision())}-{uuid.uuid4().hex}"
        yield f"{self.path}/{dir_name}"
        fs, marker_path = _hadoop_path(
            self.spark, f"{self.path}/{COMMIT_MARKER_DIR}/{dir_name}"
        )
        fs.create(marker_path, False).close()

    def once(
        self, name: str, schema: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the rows committed under ``name``, first writing them with ``build_fn`` if missing."""
        directory = self.find(name)
        if directory is None:
            with self.writing(name) as directory:
                build_fn().write.parquet(directory)
        return read_folders(self.spark, [directory], schema)


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Commit the rows as the current version of the table at ``path``, and read them back."""
    with CommitLog(rows.sparkSession, path).writing() as directory:
        rows.write.partitionBy(list(partition_by)).parquet(directory)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(directory))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish`."""
    return spark.read.parquet(literal_path(CommitLog(spark, path).latest()))


class _VersionedTable:
    """A table written in numbered revisions. Writes are idempotent per revision.

    Compaction is tiered by generation, so both the number of times a row is rewritten and the
    number of directories a read opens are logarithmic in the number of revisions. ``part`` is an
    integer partition expression, such as a day; reads can pass ``parts`` to prune other partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        self.part = part
        self.columns = StructType.fromDDL(schema).names
        self.commits = CommitLog(spark, path)

    def has(self, revision: int) -> bool:
        return self.commits.find(format_revision(revision)) is not None

    def next_revision(self) -> int:
        return self.commits.next_revision()

    def changes(self, revision: int) -> DataFrame:
        """Return the rows written by a revision, or an empty DataFrame if it does not exist."""
        directory = self.commits.find(format_revision(revision))
        return read_folders(self.spark, [directory] if directory else [], self.schema)

    def parts_of(self, rows: DataFrame) -> set[int] | None:
        """Return the distinct partition values of the rows, or None if the table is unpartitioned."""
        return (
            {part for (part,) in rows.selectExpr(self.part).distinct().collect()}
            if self.part
            else None
        )

    def _rows(
        self, commits: Sequence[Commit], parts: Container[int] | None = None
    ) -> DataFrame:
        directories = [commit.folder for commit in commits]
        if self.part and parts is not None:
            partition_dirs = (
                glob_paths(
                    self.spark, f"{literal_path(directory)}/{PARTITION_COLUMN}=*"
                )
                for directory in directories
            )
            directories = [
                path
                for path in itertools.chain(*partition_dirs)
                if int(path.rpartition("=")[2]) in parts
            ]
        return read_folders(self.spark, directories, f"{self.schema}, revision BIGINT")

    def _merged(self, commits: Sequence[Commit], whole: bool) -> DataFrame:
        return self._rows(commits)

    def _write(self, rows: DataFrame, name: str) -> None:
        writer = (
            add_columns(rows, **{PARTITION_COLUMN: self.part}).write.partitionBy(
                PARTITION_COLUMN
            )
            if self.part
            else rows.write
        )
        with self.commits.writing(name) as directory:
            writer.parquet(directory)

    def _revise(self, rows: DataFrame, revision: int) -> None:
        if self.has(revision):
            return
        name = format_revision(revision)
        self._write(rows.selectExpr(*self.columns, f"{revision}L AS revision"), name)
        for generation in itertools.count():
            active_commits = self.commits.unmerged()
            candidates = [
                commit for commit in active_commits if commit.generation <= generation
            ]
            if len(candidates) <= COMPACT_AFTER:
                return
            compacted = self._merged(candidates, whole=candidates == active_commits)
            self._write(compacted, f"{name}.{generation + 1:02d}.{candidates[0].first}")


class AppendOnlyTable(_VersionedTable):
    """A versioned table in which each revision appends rows."""

    def append(self, rows: DataFrame, revision: int) -> None:
        self._revise(rows, revision)

    def read(self, parts: Container[int] | None = None) -> DataFrame:
        return self._rows(self.commits.unmerged(), parts).drop("revision")

    def last_added(self) -> DataFrame:
        return self.changes(self.next_revision() - 1)


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Keys must be non-null and determine ``part``.

    A revision stores only the upserted rows, so its cost scales with the size of the change
    rather than the size of the table. Rows that fail the ``live`` condition are tombstones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        live: str = "true",
        part: str | None = None,
    ):
        super().__init__(spark, path, schema, part)
        self.key, self.live = list(key), live

    def _merged(
        self,
        commits: Sequence[Commit],
        whole: bool,
        parts: Container[int] | None = None,
    ) -> DataFrame:
        """Return the latest row per key. Tombstones must be kept unless merging the ``whole`` table."""
        rows = self._rows(commits[:1], parts)
        if len(commits) > 1:
            updates = self._rows(commits[1:], parts)
            if len(commits) > 2:
                window_spec = (
                    f"PARTITION BY {', '.join(self.key)} ORDER BY revision DESC"
                )
                updates = add_columns(
                    updates, age=f"row_number() OVER ({window_spec})"
                ).filter("age = 1")
            rows = updates.drop("age").unionByName(
                rows.join(updates, self.key, "left_anti")
            )
        return rows.filter(self.live) if whole else rows

    def read(self, parts: Container[int] | None = None) -> DataFrame:
        return self._merged(self.commits.unmerged(), True, parts).drop("revision")

    def upsert(self, rows: DataFrame, revision: int) -> None:
        """Insert the rows, replacing existing rows with the same key."""
        self._revise(rows, revision)

    def accumulate(
        self,
        rows: DataFrame,
        revision: int,
        merge_exprs: Mapping[str, str] | None = None,
    ) -> None:
        """Sum one new row per key into the stored row; ``merge_exprs`` overrides the sum per column."""
        if self.next_revision():
            rows = materialize(rows)
            sum_exprs = {
                name: f"sum({name})" for name in self.columns if name not in self.key
            }
            existing = self.read(self.parts_of(rows)).join(rows, self.key, "left_semi")
            rows = aggregate(
                existing.unionByName(rows),
                self.key,
                **(sum_exprs | dict(merge_exprs or {})),
            )
        self.upsert(rows, revision)
