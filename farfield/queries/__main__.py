"""Run one of the built-in analyses on a data folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from farfield.queries import (
    clustering,
    distances,
    feed,
    grid,
    layouts,
    learning,
    reports,
    upkeep,
)
from farfield.session import get_job_session

MODULES = (reports, grid, clustering, layouts, distances, upkeep, learning, feed)
ANALYSES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farfield-query", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="ANALYSIS")
    for name, query in ANALYSES.items():
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=query.__doc__)
        subparser.add_argument(
            "data_dir", help="folder with one NAME.parquet for each table"
        )
        subparser.add_argument(
            "--out", help="new Parquet folder for the result; else it is previewed"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    result = args.query(
        get_job_session(f"farfield {args.query.__name__}"), args.data_dir
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
