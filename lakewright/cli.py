"""The ``lakewright`` command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from lakewright import commands
from lakewright.errors import LakeError
from lakewright.queries import get_all_queries, get_public_functions
from lakewright.session import build_session

log = logging.getLogger("lakewright")

# Exit code for deterministic failures that a retry cannot fix. Other failures exit with 1.
NON_RETRYABLE_EXIT_CODE = 3

_CONVERTERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, float: float}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a CLI argument for each parameter after the session. Parameters with defaults become options."""
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        converter = _CONVERTERS.get(parameter.annotation, str)
        if parameter.default is parameter.empty:
            parser.add_argument(
                parameter.name, type=converter, metavar=parameter.name.upper()
            )
        elif parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=converter,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakewright", description="Spark jobs that build and keep up a data lake."
    )
    parser.add_argument(
        "--master", help="where Spark runs; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for name, command in get_public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=_get_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = vars(build_parser().parse_args(argv))
    command, master, settings = (
        arguments.pop(name) for name in ("command", "master", "conf")
    )
    if command is None:
        for name, query in get_all_queries().items():
            print(f"{name:36}{_get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = command(build_session(master, dict(settings or ())), **arguments)
    except LakeError as error:
        log.error("%s", error)
        return NON_RETRYABLE_EXIT_CODE
    if result is not None:
        result.show(truncate=48)
    return 0
