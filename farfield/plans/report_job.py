"""Run the outlier report on point files with parameters M, K and L, and append it to a report table."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from farfield.functions.frames import add_columns, create_local_df
from farfield.plans.ingest import PointStore
from farfield.plans.report import outlier_report, write_report
from farfield.sources.point_files import (
    ASCII_WHITESPACE_PATTERN,
    BAD_LINE_MESSAGE,
    to_points,
    parse_lines,
    read_lines,
    split_paths,
)
from farfield.sources.scratch import materialize_with_metrics
from farfield.sources.stored import AppendOnlyTable, glob_paths

MAX_CONCURRENT_RUNS = 8
REQUEST_BATCH_SIZE = 256

RESULT_COLUMNS = ["n_points", "centers", "radius", "sure_outliers", "uncertain_points"]
OUTCOME_SCHEMA = (
    "request_id BIGINT, status STRING, message STRING, n_points BIGINT, "
    "centers ARRAY<ARRAY<DOUBLE>>, radius DOUBLE, sure_outliers BIGINT, uncertain_points BIGINT"
)


class RunFailed(ValueError):
    """Raised when a run fails with status 'bad_arguments', 'no_input', 'bad_input' or 'zero_radius'."""

    def __init__(self, status: str, message: str):
        super().__init__(message)
        self.status = status


class Arguments(NamedTuple):
    path: str
    m: int
    k: int
    l: int

    @classmethod
    def parse(cls, args: Sequence[object] | None) -> Arguments:
        """Parse and validate the raw job arguments."""
        if args is None or len(args) != 4 or None in args:
            raise RunFailed(
                "bad_arguments", f"expected a path, M, K and L, not {args!r}"
            )
        m, k, l = (
            _parse_integer(name, str(value)) for name, value in zip("MKL", args[1:])
        )
        if k < 1 or l < 1:
            raise RunFailed(
                "bad_arguments", f"K and L must be at least 1, not {k} and {l}"
            )
        return cls(str(args[0]), m, k, l)


def _parse_integer(name: str, text: str) -> int:
    match = re.fullmatch(r"\s*([+-]?)0*([0-9]{1,10})\s*", text, re.ASCII)
    if not match or not -(2**31) <= (value := int("".join(match.groups()))) < 2**31:
        raise RunFailed(
            "bad_arguments", f"{name} must be a 32-bit integer, not {text!r}"
        )
    return value


def _require_input(spark: SparkSession, path: str) -> None:
    for entry in split_paths(path):
        if not entry or not glob_paths(spark, entry):
            raise RunFailed("no_input", f"nothing matches {entry!r}")


def _load_validated_points(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Parse and validate the files once; return the materialized points and their dimension."""
    _require_input(spark, path)
    parsed = parse_lines(read_lines(spark, path), padding=ASCII_WHITESPACE_PATTERN)
    parsed, metrics = materialize_with_metrics(
        parsed.selectExpr("coords", f"{BAD_LINE_MESSAGE} AS problem"),
        problem="min(problem)",
        fewest="min(size(coords))",
        most="max(size(coords))",
    )
    if not metrics.n_rows:
        raise RunFailed("no_input", f"{path} holds no lines")
    if metrics.problem is not None:
        raise RunFailed("bad_input", metrics.problem)
    if metrics.fewest != metrics.most:
        raise RunFailed(
            "bad_input", f"lines have from {metrics.fewest} to {metrics.most} fields"
        )
    if metrics.most < 2:
        raise RunFailed(
            "bad_input", "the outlier grid needs at least two coordinates per point"
        )
    return to_points(parsed), metrics.most


def run_report(
    spark: SparkSession,
    path: str,
    m: int,
    k: int,
    l: int,
    reports: str,
    seed: int | None = None,
) -> DataFrame:
    """Compute the report for the point files under ``path`` and append it to the table at ``reports``.

    Raises :class:`RunFailed` on invalid arguments, missing input, any invalid line or a zero radius.
    """
    path, m, k, l = Arguments.parse([path, m, k, l])
    points, dim = _load_validated_points(spark, path)
    report = outlier_report(points, m, k, l, seed, dim=dim)
    report, metrics = materialize_with_metrics(report, radius="max(radius)")
    if not metrics.radius:
        raise RunFailed(
            "zero_radius", f"{path} has at most K={k} distinct points, so D would be 0"
        )
    return write_report(report.select(F.lit(path).alias("path"), "*"), reports)


def run_tolerant_report(
    spark: SparkSession,
    path: str,
    m: int,
    k: int,
    l: int,
    reports: str,
    store_path: str,
    seed: int | None = None,
) -> DataFrame:
    """Like :func:`run_report` for 2D files, but count invalid lines as ``n_rejected`` instead of failing.

    The files are loaded into the :class:`PointStore` at ``store_path``, which quarantines those lines.
    The report covers only the current files under ``path``, even if the store contains others.
    """
    path, m, k, l = Arguments.parse([path, m, k, l])
    _require_input(spark, path)
    lines = PointStore(spark, store_path, dim=2).load_files(path)
    lines, metrics = materialize_with_metrics(
        lines.select("coords"), n_points="count(coords)"
    )
    report = outlier_report(
        to_points(lines.filter("coords IS NOT NULL")), m, k, l, seed
    )
    report = add_columns(report, n_rejected=f"{metrics.n_rows - metrics.n_points}L")
    return write_report(report.select(F.lit(path).alias("path"), "*"), reports)


def run_requests(
    requests: DataFrame,
    resolve_path: Callable[[str], str],
    reports: str,
    outcomes_path: str,
) -> DataFrame:
    """Run each pending ``request_id, args`` request and return the outcomes table.

    ``resolve_path`` maps a request's folder name to a path. Runs are independent Spark jobs and are
    submitted concurrently. A run that raises :class:`RunFailed` records only ``status`` and ``message``.
    Other errors, such as Spark failures, record no outcome, so the next call retries the request.
    They are raised as an ``ExceptionGroup`` after all other outcomes have been stored.
    """
    spark = requests.sparkSession
    outcomes_table = AppendOnlyTable(spark, outcomes_path, OUTCOME_SCHEMA)

    def run_request(args: tuple | None) -> tuple:
        try:
            folder, m, k, l = Arguments.parse(args)
            report = run_report(spark, resolve_path(folder), m, k, l, reports)
        except RunFailed as exc:
            return exc.status, str(exc), *[None] * len(RESULT_COLUMNS)
        return "ok", None, *report.select(RESULT_COLUMNS).collect()[0]

    pending_requests = requests.join(
        outcomes_table.read(), "request_id", "left_anti"
    ).toLocalIterator()
    errors = []
    with ThreadPoolExecutor(MAX_CONCURRENT_RUNS) as pool:
        while batch := list(itertools.islice(pending_requests, REQUEST_BATCH_SIZE)):
            batch_args = [
                None if request.args is None else tuple(request.args)
                for request in batch
            ]
            futures = {
                args: pool.submit(inheritable_thread_target(spark)(run_request), args)
                for args in dict.fromkeys(batch_args)
            }
            errors += filter(None, (future.exception() for future in futures.values()))
            results = {
                args: future.result()
                for args, future in futures.items()
                if not future.exception()
            }
            rows = [
                (request.request_id, *results[args])
                for request, args in zip(batch, batch_args)
                if args in results
            ]
            outcomes_table.append(
                create_local_df(spark, rows, OUTCOME_SCHEMA),
                outcomes_table.next_revision(),
            )
    if errors:
        raise ExceptionGroup("some runs broke off and are still waiting", errors)
    return outcomes_table.read()
