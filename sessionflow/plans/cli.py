"""CLI for the built-in queries: list them, or run one and write its result."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sessionflow import plans
from sessionflow.sources.storage import Folder
from sessionflow.sources.tables import publish_table

Query = Callable[[SparkSession, str], DataFrame]

_NON_QUERY_MODULES = {"__main__", "cli", "inputs", "sql_parts"}


def discover_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` query functions, keyed by name."""
    module_names = {
        info.name for info in pkgutil.iter_modules(plans.__path__)
    } - _NON_QUERY_MODULES
    modules = (
        import_module(f"{plans.__name__}.{name}") for name in sorted(module_names)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one of the queries found by :func:`discover_queries`."""
    run_one_of(discover_queries(), plans.__name__, arguments)


def run_one_of(
    queries: Mapping[str, Query], program: str, arguments: Sequence[str] | None
) -> None:
    """Run one query and write its result as a new Parquet table."""
    descriptions = (
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        prog=program,
        description=run_one_of.__doc__,
        epilog="queries:\n" + "\n".join(descriptions),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the Parquet tables to read"
    )
    parser.add_argument("--output", required=True, help="folder for the result")
    options = parser.parse_args(arguments)

    logging.basicConfig()
    logging.getLogger("sessionflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(options.query).getOrCreate()
    output_dir = Folder(spark, options.output)
    if output_dir.exists():
        parser.error(f"{options.output} already exists")
    publish_table(queries[options.query](spark, options.data), output_dir)
