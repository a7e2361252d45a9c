"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import re
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import moment
from clickmill.jobs.commands import COMMANDS
from clickmill.session import build_session
from clickmill.sources.shop import SCHEMAS, create_table_source
from clickmill.sources.source import Source
from clickmill.streaming.run import Run, Until, await_queries

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected by `argv` and wait for it to finish."""
    args = build_parser().parse_args(argv)
    job = args.job
    job_kwargs = {
        name: _resolve_argument(name, param_type, args)
        for name, param_type in _get_parameter_types(job).items()
    }
    result = job(build_session(job.__name__), **job_kwargs)
    if isinstance(result, StreamingQuery):
        await_queries(result)
    elif isinstance(result, list):
        await_queries(*result)
    elif isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Run a behaviour-log or warehouse job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in COMMANDS:
        doc = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        for name, param_type in _get_parameter_types(job).items():
            if param_type is Source:
                _add_source_arguments(subparser, name)
            elif param_type is Run:
                _add_run_arguments(subparser)
            else:
                _add_value_argument(subparser, parameters[name], param_type)
        if typing.get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--save",
                metavar="PATH",
                help="write the result to a new Parquet folder",
            )
    return parser


def duration(text: str) -> dt.timedelta:
    """Parse a duration such as `500ms`, `30s`, `10m`, `30h` or `7d`."""
    match = re.fullmatch(rf"([0-9]+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(f"{text} is not a duration")
    return dt.timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def option(text: str) -> tuple[str, str]:
    """Parse a `name=value` pair."""
    name, value = text.split("=", 1)
    return name, value


_ARGUMENT_PARSERS = {
    dt.timedelta: duration,
    dt.datetime: moment,
    dt.date: dt.date.fromisoformat,
}


def _get_parameter_types(job: Callable) -> dict[str, type]:
    hints = typing.get_type_hints(job)
    return {
        name: hint
        for name, hint in hints.items()
        if name != "return" and hint is not SparkSession
    }


def _add_source_arguments(parser: argparse.ArgumentParser, name: str) -> None:
    flag = f"--{_to_kebab_case(name)}"
    group = parser.add_argument_group(f"source {name}")
    location_help = (
        "Parquet files, lines:<text files>, kafka://<brokers>/<topic> or a JDBC address"
    )
    group.add_argument(flag, required=True, metavar="LOCATION", help=location_help)
    if "arrived_at" in SCHEMAS[name]:
        group.add_argument(
            f"{flag}-start",
            type=moment,
            metavar="TIME",
            help="skip what arrived earlier",
        )
    group.add_argument(
        f"{flag}-option",
        type=option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark's reader",
    )


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="where progress and state are kept",
    )
    group.add_argument("--name", help="the name of the running job")
    group.add_argument(
        "--interval",
        type=duration,
        default=Run.interval,
        help="between commits; default: %(default)s",
    )
    group.add_argument(
        "--until",
        type=Until,
        choices=list(Until),
        default=Run.until,
        help="default: %(default)s",
    )


def _add_value_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    is_list = typing.get_origin(param_type) is tuple
    if is_list or isinstance(param_type, types.UnionType):
        param_type = typing.get_args(param_type)[0]
    is_required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{_to_kebab_case(parameter.name)}",
        type=_ARGUMENT_PARSERS.get(param_type, param_type),
        nargs="+" if is_list else None,
        required=is_required,
        default=None if is_required else parameter.default,
        help=None if is_required else "default: %(default)s",
    )


def _resolve_argument(name: str, param_type: type, args: argparse.Namespace) -> object:
    if param_type is Run:
        return Run(args.checkpoint, args.name, args.interval, args.until)
    if param_type is Source:
        source = create_table_source(name, getattr(args, name)).starting_at(
            getattr(args, f"{name}_start")
        )
        return source.with_options(**dict(getattr(args, f"{name}_option")))
    return getattr(args, name)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
