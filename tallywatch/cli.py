"""Command-line interface with one subcommand per job, exposing that job's options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from types import UnionType

from pyspark.sql import SparkSession

from tallywatch import jobs
from tallywatch.plans.dashboard.checks import PublishBlocked
from tallywatch.plans.dashboard.refresh import curate
from tallywatch.session import build_session
from tallywatch.sources import SchemaError, temporary_tables
from tallywatch.sources.formats import save
from tallywatch.sources.schemas import SCHEMAS
from tallywatch.sources.warehouse import get_table_locations

log = logging.getLogger("tallywatch")

# The library defaults for these (a temporary path or a fixed date) are unsafe for scheduled runs.
_REQUIRED_OPTIONS = (
    "output",
    "first",
    "last",
    "first_day",
    "score_from",
    "holdout_from",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if schema validation or a publish check fails."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with temporary_tables(spark):
            arguments.command(spark, arguments)
    except (PublishBlocked, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand's help text."""
    parser = argparse.ArgumentParser(
        "tallywatch", description="Payment-monitoring analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name in jobs.__all__:
        _add_job(subparsers, getattr(jobs, name))

    curate_parser = _add_command(subparsers, curate)
    curate_parser.add_argument("--output", required=True, help="the publication folder")
    curate_parser.add_argument("--section", required=True)
    curate_parser.add_argument(
        "--text-file", required=True, type=Path, help="holds the new text"
    )
    curate_parser.set_defaults(command=_curate)
    return parser


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.partition("\n")[0].replace("%", "%%")
    return subparsers.add_parser(
        function.__name__, help=summary, description=description
    )


def _add_job(subparsers, job: Callable) -> None:
    parser = _add_command(subparsers, job)
    parser.add_argument(
        "--source", metavar="FOLDER", help="holds <table>.parquet for each table"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_location,
        metavar="NAME=LOCATION",
        help="read one table from another path, or from table:<catalog name>",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder, as Parquet unless named .orc, .json or .csv",
    )
    parser.add_argument(
        "--show", default=40, type=int, metavar="ROWS", help="or print this many"
    )
    for option in _get_job_options(job):
        parser.add_argument(
            f"--{option.name.replace('_', '-')}", **_get_argument_kwargs(option)
        )
    parser.set_defaults(command=_run_job, job=job)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _get_argument_kwargs(option: inspect.Parameter) -> dict:
    """Derive ``add_argument`` kwargs from an option's annotation. Report dates default to today."""
    today = datetime.now(timezone.utc).date()
    date_defaults = {"as_of": today, "report_dates": [today], "cutoffs": [today]}
    default = date_defaults.get(option.name, option.default)
    if option.name in _REQUIRED_OPTIONS:
        default = option.empty
    kwargs = {"required": True} if default is option.empty else {"default": default}

    value_type = option.annotation
    origin = typing.get_origin(option.annotation)
    if origin in (UnionType, Sequence):
        value_type = typing.get_args(value_type)[0]
    if origin is Sequence:
        kwargs["nargs"] = "+"
    if default not in (None, option.empty):
        display_default = " ".join(map(str, default)) if origin is Sequence else default
        kwargs["help"] = f"default: {display_default}"
    if value_type is bool:
        return {**kwargs, "action": argparse.BooleanOptionalAction}
    return {**kwargs, "type": date.fromisoformat if value_type is date else value_type}


def _table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LOCATION with one of {', '.join(SCHEMAS)}"
        )
    return name, location


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source = (get_table_locations(arguments.source) if arguments.source else {}) | dict(
        arguments.table
    )
    option_names = [option.name for option in _get_job_options(arguments.job)]
    result_df = arguments.job(
        spark, source, **{name: getattr(arguments, name) for name in option_names}
    )
    if arguments.save:
        save(result_df, arguments.save)
    else:
        result_df.show(arguments.show, truncate=60)


def _curate(spark: SparkSession, arguments: argparse.Namespace) -> None:
    text = arguments.text_file.read_text(encoding="utf-8")
    log.info("wrote %s", curate(spark, arguments.output, arguments.section, text).path)
