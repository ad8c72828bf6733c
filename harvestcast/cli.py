"""Command-line interface: `python -m harvestcast JOB --data-dir ... --output-dir ...`.

Options are generated from each job's parameters. Config dataclasses expand to one option per field.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from harvestcast.errors import DataError
from harvestcast.jobs import JOBS
from harvestcast.session import build_session


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _parse_datetime,
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add an option for a scalar, optional or sequence type; other types are available to Python callers only."""
    required = default is inspect.Parameter.empty and NoneType not in get_args(
        annotation
    )
    default = None if default is inspect.Parameter.empty else default
    is_sequence = get_origin(annotation) not in (None, UnionType)
    if converter := ARGUMENT_PARSERS.get(
        get_args(annotation)[0] if get_args(annotation) else annotation
    ):
        parser.add_argument(
            "--" + name.replace("_", "-"),
            type=converter,
            nargs="*" if is_sequence else None,
            required=required,
            default=default,
            help=None if default in (None, ()) else "default: %(default)s",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="harvestcast", description="Run one forecasting job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="rows of the result to print; default: 20",
        )
        for parameter in _get_job_parameters(job):
            if is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def get_job_arguments(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed options."""
    option_values, arguments = vars(options), {}
    for parameter in _get_job_parameters(JOBS[options.job]):
        if is_dataclass(parameter.default):
            field_values = {
                field.name: option_values[field.name]
                for field in fields(parameter.default)
            }
            arguments[parameter.name] = replace(parameter.default, **field_values)
        elif parameter.name in option_values:
            arguments[parameter.name] = option_values[parameter.name]
    return arguments


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and print the first rows of its result. Return 1 if it raises a `DataError`."""
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        arguments = get_job_arguments(options)
    except ValueError as error:
        parser.error(str(error))
    try:
        JOBS[options.job](build_session(), **arguments).show(options.show, truncate=40)
    except DataError as error:
        print(f"{options.job}: {error}", file=sys.stderr)
        return 1
    return 0
