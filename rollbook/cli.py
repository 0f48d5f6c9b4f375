"""Command-line interface with one subcommand per report, job and stream."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from rollbook import catalogue
from rollbook.session import get_session
from rollbook.streaming.runner import Pace

# Option parsers by parameter type. Parameters of unsupported types can only be set from Python.
_ARG_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Pace: Pace,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one entry point and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    entry_point, save_to, num_rows = (
        options.pop(name) for name in ("run", "save_to", "show")
    )
    result = entry_point(get_session(), **options)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the entry points' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "rollbook", description="Account and activity analytics."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, function in catalogue.discover_entry_points().items():
        summary = inspect.getdoc(function).partition("\n")[0]
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(function)
        )
        command.set_defaults(run=function)
        command.add_argument("data_dir", help="the warehouse to read")
        command.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print if not saving"
        )
        _add_options(command, function)
    return parser


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in list(inspect.signature(function).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": default, "help": "default: %(default)s"}
        if param_type is bool:
            command.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
        elif param_type == tuple[str, str]:
            command.add_argument(
                flag,
                nargs="+",
                type=_parse_table_column,
                metavar="TABLE.COLUMN",
                **kwargs,
            )
        elif param_type in _ARG_PARSERS:
            command.add_argument(flag, type=_ARG_PARSERS[param_type], **kwargs)


def _parse_table_column(text: str) -> tuple[str, str]:
    table, column = text.split(".", 1)
    return table, column
