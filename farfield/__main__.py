"""Cluster the points of some text files, and count the outliers at the clustering radius."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from farfield.plans.report_job import (
    Arguments,
    RunFailed,
    run_report,
    run_tolerant_report,
)
from farfield.session import get_job_session
from farfield.sources.scratch import new_folder


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="farfield", description=__doc__)
    parser.add_argument(
        "path", help="point files, folders or patterns, separated by commas"
    )
    parser.add_argument(
        "M", help="an outlier has at most M points near it, itself included"
    )
    parser.add_argument("K", help="number of centers")
    parser.add_argument("L", help="number of subsets that are clustered in parallel")
    parser.add_argument(
        "--reports", help="report table to add to; by default a new one"
    )
    parser.add_argument(
        "--quarantine", help="set bad lines aside here instead of failing (2-D only)"
    )
    parser.add_argument(
        "--seed", type=int, help="start the traversals from other points"
    )
    options = parser.parse_args(argv)
    try:
        job_args = Arguments.parse([options.path, options.M, options.K, options.L])
        spark = get_job_session("farfield outlier report")
        reports_path = options.reports or new_folder(spark, "reports")
        if options.quarantine:
            report_df = run_tolerant_report(
                spark, *job_args, reports_path, options.quarantine, options.seed
            )
        else:
            report_df = run_report(spark, *job_args, reports_path, options.seed)
    except RunFailed as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    for name, value in report_df.drop("centers").collect()[0].asDict().items():
        print(f"{name} = {value}")
    print(f"reports = {reports_path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
