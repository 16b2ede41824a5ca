"""Applies one corpus operator, with its production settings, to a folder of tables and stores the result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from basketloom.llm import queries
from basketloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, parsing the command line before starting Spark."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="basketloom.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--tables", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        SparkSession.getActiveSession() or build_session(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
