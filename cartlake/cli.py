"""Command-line interface: a subcommand per job, with options derived from its keyword parameters, plus `tables`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cartlake.jobs.report_run import ReportsFailed
from cartlake.plans.lineage import scratch_space
from cartlake.registry import JOBS, Job
from cartlake.session import build_session
from cartlake.sources.store import Store
from cartlake.streaming.runner import Pacing


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or 'now'. Timestamps without an offset are treated as UTC."""
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


_CONVERTERS = {datetime: moment, date: date.fromisoformat}
_MAX_DISPLAY_CHARS = 40


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cartlake", description="Spark jobs for an online shop."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(action=_run_job, job=job)
        subparser.add_argument(
            "data_dir", help="folder of the shop's tables, or of a delivery"
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    subparser = subparsers.add_parser(
        "tables", help="List the tables in an output folder and where their files lie."
    )
    subparser.set_defaults(action=_list_tables)
    subparser.add_argument("output_dir")
    subparser.add_argument(
        "--unused",
        action="store_true",
        help="list the folders that no table uses any more instead",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cartlake").setLevel(logging.INFO)
    try:
        args["action"](build_session(), args)
    except (FileNotFoundError, ValueError, AnalysisException, ReportsFailed) as error:
        raise SystemExit(f"cartlake: {error}") from error


def _run_job(spark: SparkSession, given: dict) -> None:
    with scratch_space(spark):
        result_df = given["job"](
            spark, given["data_dir"], **_build_kwargs(given["job"], given)
        )
        if given["save"]:
            result_df.write.parquet(given["save"])
            result_df = spark.read.schema(result_df.schema).parquet(given["save"])
        if given["show"]:
            result_df.show(given["show"], truncate=_MAX_DISPLAY_CHARS)


def _list_tables(spark: SparkSession, given: dict) -> None:
    store = Store(spark, given["output_dir"])
    table_lines = [
        "\t".join([name, *table.folders, *table.updates])
        for name, table in sorted(store.tables.items())
    ]
    for line in store.unused_folders() if given["unused"] else table_lines:
        print(line)


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(function).parameters.values()
        if param.default is not param.empty
    ]


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return [
        option
        for parameter in _get_optional_parameters(job)
        for option in (
            _get_optional_parameters(Pacing)
            if parameter.annotation is Pacing
            else [parameter]
        )
    ]


def _build_kwargs(function: Callable, given: dict) -> dict:
    return {
        param.name: (
            Pacing(**_build_kwargs(Pacing, given))
            if param.annotation is Pacing
            else given[param.name]
        )
        for param in _get_optional_parameters(function)
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if arg_type is bool:
        subparser.add_argument(flag, action="store_true")
        return
    is_list = get_origin(arg_type) is Sequence
    if is_list or isinstance(arg_type, UnionType):
        arg_type = get_args(arg_type)[0]
    subparser.add_argument(
        flag,
        type=_CONVERTERS.get(arg_type, arg_type),
        nargs="+" if is_list else None,
        default=parameter.default,
        help=None if parameter.default in (None, ()) else "default: %(default)s",
    )
