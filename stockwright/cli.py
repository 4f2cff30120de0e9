"""Command-line interface for running the nightly job, running a query and listing queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from stockwright.catalog import all_queries, summary
from stockwright.clock import today
from stockwright.plans.forecast import forecast_backfill
from stockwright.plans.loads.feed import ControlTotalError
from stockwright.plans.nightly import run_nightly
from stockwright.plans.structure import publish_structure
from stockwright.session import get_spark_session
from stockwright.sources.schemas import SchemaError
from stockwright.sources.tables import Table
from stockwright.sources.workspace import scratch_space

PREVIEW_ROWS = 40
# Errors caused by bad input data. Their messages say what to fix; a traceback would obscure that.
INPUT_ERRORS = (SchemaError, ControlTotalError, SparkRuntimeException)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print a preview of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30} {summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockwright").setLevel(logging.INFO)
    spark = get_spark_session()
    try:
        with scratch_space(spark):
            arguments.action(spark, arguments).show(PREVIEW_ROWS)
    except INPUT_ERRORS as error:
        raise SystemExit(f"stockwright: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stockwright", description="Supply planning on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    nightly = commands.add_parser(
        "nightly", help="publish the forecast and the balance"
    )
    nightly.set_defaults(action=_run_nightly)
    nightly.add_argument(
        "--rerun", action="store_true", help="rebuild a date that is published"
    )
    nightly.add_argument(
        "--erp-layout",
        action="store_true",
        help="use the planning system's own table layout",
    )
    backfill = commands.add_parser(
        "backfill", help="store forecast snapshots for several dates"
    )
    backfill.set_defaults(action=_run_backfill)
    backfill.add_argument("dates", nargs="+", type=date.fromisoformat, metavar="DATE")
    backfill.add_argument(
        "--rerun", action="store_true", help="replace existing snapshots"
    )
    structure = commands.add_parser(
        "structure", help="publish the cleaned bill of materials"
    )
    structure.set_defaults(action=_run_structure)
    run = commands.add_parser("run", help="run one query")
    run.set_defaults(action=_run)
    run.add_argument("query", choices=sorted(all_queries()), metavar="QUERY")
    run.add_argument(
        "--structure", help="folder in which the bill of materials was published"
    )

    for command in (nightly, backfill, structure, run):
        command.add_argument(
            "--data", required=True, help="folder of the planning extract"
        )
        command.add_argument(
            "--output", required=command is not run, help="folder for results"
        )
    for command in (nightly, run):
        command.add_argument(
            "--as-of", type=date.fromisoformat, help="planning date (today)"
        )
    return parser


def _run_nightly(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    totals_df = run_nightly(
        spark,
        arguments.data,
        arguments.output,
        arguments.as_of,
        rerun=arguments.rerun,
        erp_layout=arguments.erp_layout,
    )
    return totals_df.orderBy("table_name", "location")


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    history_df = forecast_backfill(
        spark, arguments.data, arguments.output, arguments.dates, arguments.rerun
    )
    return history_df.groupBy("planning_date").count().orderBy("planning_date")


def _run_structure(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    bom_links_df = publish_structure(spark, arguments.data, arguments.output)
    return bom_links_df.groupBy("parent_level").count().orderBy("parent_level")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one query. With ``--output``, jobs write their own tables; reports are saved by name."""
    query = all_queries()[arguments.query]
    query_params = inspect.signature(query).parameters
    available_options = {
        "as_of": arguments.as_of or today(spark),
        "output_dir": arguments.output,
        "structure_dir": arguments.structure,
    }
    options = {
        name: value for name, value in available_options.items() if name in query_params
    }
    result_df = query(spark, arguments.data, **options)
    if arguments.output and "output_dir" not in query_params:
        return Table(spark, arguments.output, arguments.query).publish(result_df)
    return result_df
