"""Command-line interface: one subcommand per job or query, with an option for each of its parameters."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tillroll import analytics, exports, matching, models, plans, quality, streaming
from tillroll.exports.log import log_folder
from tillroll.session import build_session
from tillroll.sources import files
from tillroll.sources.editions import Editions

# Every job and query that a package exports, keyed by name.
COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, exports, quality, analytics, matching, models, streaming)
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, publish its output if a folder is given, and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    name = options["command"]
    spark = build_session(f"tillroll {name}")
    arguments = _build_arguments(COMMANDS[name], options | {"spark": spark})
    result = COMMANDS[name](**arguments)
    if options["output_dir"] and "output_dir" not in arguments:
        result = Editions(spark, options["output_dir"]).publish_tables({name: result})[
            name
        ]
    result.show(options["show"], truncate=60)
    if options["output_dir"] and files.exists(
        spark, log_dir := log_folder(options["output_dir"])
    ):
        print(f"Log: {log_dir}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Receipt warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _flatten_parameters(command):
            if parameter.name not in ("spark", "output_dir"):
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--output-dir", help="folder to publish to; without it nothing is kept"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def _flatten_parameters(function: Callable) -> Iterator[inspect.Parameter]:
    """Yield a function's parameters, recursively expanding dataclasses (e.g. thresholds) into their fields."""
    for parameter in inspect.signature(function).parameters.values():
        if is_dataclass(parameter.annotation):
            yield from _flatten_parameters(parameter.annotation)
        else:
            yield parameter


def _build_arguments(
    function: Callable, options: dict[str, object]
) -> dict[str, object]:
    arguments = {}
    for name, parameter in inspect.signature(function).parameters.items():
        arg_type = parameter.annotation
        arguments[name] = (
            arg_type(**_build_arguments(arg_type, options))
            if is_dataclass(arg_type)
            else options[name]
        )
    return arguments


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, nargs="+" if parameter.annotation == Sequence[str] else None
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation == datetime | None:
        parser.add_argument(
            flag,
            type=_parse_utc_time,
            default="now",
            help="ISO time, in UTC; default: now",
        )
    else:
        converter = {int: int, Decimal: Decimal, date: date.fromisoformat}.get(
            parameter.annotation, str
        )
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def _parse_utc_time(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp into a naive UTC datetime, assuming UTC if no offset is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
