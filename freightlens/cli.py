"""Command-line interface for listing queries and running a query or a daily pipeline job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans import audit, export, load, publish, refresh
from freightlens.queries.catalog import discover_queries
from freightlens.session import build_session
from freightlens.sources.csv_files import write_csv
from freightlens.sources.warehouse import Warehouse


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse_dir, args.namespace)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline, from loading CSV files to writing the six dashboard exports."""
    return refresh.full_refresh(spark, args.input_dir, args.output_dir, args.namespace)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a directory of CSV files into the nine source tables."""
    return load.load_files(
        args.input_dir, _create_warehouse(spark, args), args.constraints
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the loaded tables and store the results."""
    warehouse = _create_warehouse(spark, args)
    return audit.run_audit(warehouse.tables, warehouse)[audit.SUMMARY_TABLE]


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the four marts from the loaded tables."""
    warehouse = _create_warehouse(spark, args)
    return publish.publish_marts(warehouse.tables, warehouse)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run both models on the published marts and write the six dashboard exports."""
    export.export_all(_create_warehouse(spark, args), args.export_dir)
    return export.export_manifest(spark, args.export_dir)


#: Maps each command to its handler and positional arguments.
COMMANDS = {
    "query": (_run_query, ["name", "data_dir"]),
    "refresh": (_run_refresh, ["input_dir", "output_dir"]),
    "load": (_load, ["input_dir", "warehouse_dir"]),
    "audit": (_run_audit, ["warehouse_dir"]),
    "publish": (_run_publish, ["warehouse_dir"]),
    "export": (_run_export, ["warehouse_dir", "export_dir"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="freightlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        subparser.add_argument(
            "--csv", metavar="DIR", help="write the result to DIR/<name> instead"
        )
        if handler is not _run_query:
            subparser.add_argument(
                "--namespace", help="the catalog database that lists the tables"
            )
        if handler is _load:
            subparser.add_argument(
                "--constraints",
                action="store_true",
                help="set aside records that break a rule",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30} {query.__doc__}")
        return
    if args.command == "query" and args.name not in discover_queries():
        parser.error(
            f"there is no query {args.name!r}; the list command shows them all"
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("freightlens").setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    result = handler(build_session(), args)
    if args.csv:
        write_csv(result, f"{args.csv}/{getattr(args, 'name', args.command)}")
    else:
        result.show(args.rows, truncate=False)
