"""Run one query over an archive: `python -m skyledger.plans <query> <archive> [--output ...]`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    climate,
    estimates,
    loading,
    modelling,
    narratives,
    quality,
    runs,
    spatial,
    steps,
    streams,
)
from skyledger.session import build_session


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    job_modules = [loading, modelling, quality, narratives, runs, streams]
    return {
        name: function
        for module in [*job_modules, climate, spatial, estimates, steps]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Show the first rows of a query's result, or write it to a new directory as Parquet."""
    parser = ArgumentParser(prog="python -m skyledger.plans")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in all_queries().items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("archive", help="folder of the input tables")
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    result = args.query(build_session(), args.archive)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
