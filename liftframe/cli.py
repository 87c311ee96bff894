"""Command-line interface for running full readouts or individual queries by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from liftframe.catalog import get_all_queries
from liftframe.design import Design
from liftframe.errors import ReadoutError
from liftframe.plans.raw_files import QUARANTINE, load_feeds
from liftframe.plans.readout import run_readout
from liftframe.plans.rebuild import rebuild_warehouse
from liftframe.session import create_session
from liftframe.shop import Shop
from liftframe.sources.landing import read_lines
from liftframe.sources.workspace import write_table

_QUERY_OPTIONS = ("as_of", "cutoff", "experiment_id", "strict")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if strict validation fails."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("liftframe").setLevel(logging.INFO)
    try:
        result_df = options.run(create_session(options.master), options)
    except ReadoutError as error:
        print(error, file=sys.stderr)
        return 1
    result_df.show(options.show, truncate=40)
    return 0


def _handle_readout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = Shop(spark, options.input, options.format, options.strict).base_tables
    return run_readout(tables, options.output, _build_design(options), options.strict)


def _handle_raw_readout(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = load_feeds(
        read_lines(spark, options.input), options.output, options.strict
    )
    print(
        f"{tables[QUARANTINE].count()} lines were rejected; see {options.output}/{QUARANTINE}"
    )
    return run_readout(tables, options.output, _build_design(options))


def _handle_rebuild(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return rebuild_warehouse(spark, options.input, options.output)


def _handle_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = get_all_queries()[options.name]
    parameters = inspect.signature(query).parameters
    kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if _get_design_overrides(options).keys() <= parameters.keys():
        kwargs |= _get_design_overrides(options)
    else:
        kwargs["design"] = _build_design(options)
    if unsupported := sorted(kwargs.keys() - parameters.keys()):
        sys.exit(f"{options.name} has no setting for: {', '.join(unsupported)}")
    if "output_dir" in parameters:
        kwargs["output_dir"] = options.output
    result_df = query(spark, options.input, **kwargs)
    return (
        write_table(result_df, options.output, "result")
        if options.output
        else result_df
    )


def _get_design_overrides(options: argparse.Namespace) -> dict[str, float]:
    """Return the ``Design`` fields that were set on the command line."""
    field_names = [field.name for field in fields(Design)]
    return {name: value for name in field_names if (value := getattr(options, name))}


def _build_design(options: argparse.Namespace) -> Design:
    return Design(**_get_design_overrides(options))


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not strictly between 0 and 1")
    return float(text)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    session_args.add_argument(
        "--show", type=int, default=50, help="result rows to print"
    )

    common_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    design_group = common_args.add_argument_group("experiment design")
    for field in fields(Design):
        flag = f"--{field.name.replace('_', '-')}"
        design_group.add_argument(
            flag, type=_parse_fraction, help=f"default {field.default}"
        )

    readout_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    readout_args.add_argument("input", help="folder of the input files")
    readout_args.add_argument(
        "output", help="folder for the results; earlier ones are replaced"
    )
    readout_args.add_argument(
        "--strict", action="store_true", help="write nothing if a check fails"
    )

    parser = argparse.ArgumentParser(
        prog="liftframe", description="Funnels and experiments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    readout_cmd = subparsers.add_parser(
        "readout", parents=[readout_args], help="the whole run from tables"
    )
    readout_cmd.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    readout_cmd.set_defaults(run=_handle_readout)

    raw_readout_cmd = subparsers.add_parser(
        "raw-readout", parents=[readout_args], help="the whole run from raw CSV"
    )
    raw_readout_cmd.set_defaults(run=_handle_raw_readout)

    rebuild_cmd = subparsers.add_parser(
        "rebuild", parents=[session_args], help="a warehouse from raw CSV"
    )
    rebuild_cmd.add_argument(
        "input", help="folder of users.csv, assignments.csv and so on"
    )
    rebuild_cmd.add_argument(
        "output", help="folder of the warehouse; unchanged if a key repeats"
    )
    rebuild_cmd.set_defaults(run=_handle_rebuild)

    query_cmd = subparsers.add_parser(
        "query", parents=[common_args], help="run one query"
    )
    query_cmd.add_argument("name", choices=sorted(get_all_queries()), metavar="name")
    query_cmd.add_argument("input", help="folder of the Parquet tables")
    query_cmd.add_argument(
        "--output", help="folder for the query's own files and its `result` table"
    )
    query_cmd.add_argument(
        "--as-of",
        type=_parse_timestamp,
        help="the moment that a report looks back from",
    )
    query_cmd.add_argument(
        "--cutoff", type=_parse_timestamp, help="where a model or backfill divides time"
    )
    query_cmd.add_argument(
        "--experiment-id", help="the new experiment that users are assigned to"
    )
    query_cmd.add_argument(
        "--strict", action="store_true", help="fail instead of reporting a fault"
    )
    query_cmd.set_defaults(run=_handle_query)
    return parser
