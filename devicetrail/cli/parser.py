"""Build a subcommand from each function in ``commands``, with its parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from typing import Any, Literal, get_args, get_origin

from devicetrail.cli import commands
from devicetrail.jobs.lease import AlreadyRunningError
from devicetrail.operators.policies import LookupFailedError
from devicetrail.plans.scratch import scratch_scope
from devicetrail.session import build_session

# Errors with self-explanatory messages, reported without a traceback.
_USER_FACING_ERRORS = (
    ValueError,
    FileNotFoundError,
    FileExistsError,
    AlreadyRunningError,
    LookupFailedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("devicetrail").setLevel(logging.INFO)
    spark = build_session(f"devicetrail {command.__name__}")
    try:
        with scratch_scope(spark):
            command(spark, **options)
    except _USER_FACING_ERRORS as error:
        print(f"devicetrail: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="devicetrail",
        description="Device detection and analytics for HTTP traffic.",
        epilog="@FILE stands for the arguments in that file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        doc = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_options(parameter),
            )
    return parser


def _build_argument_options(parameter: inspect.Parameter) -> dict[str, Any]:
    arg_type = parameter.annotation
    default = parameter.default
    if arg_type is bool:
        return {"action": "store_true"}
    options = {"required": True} if default is parameter.empty else {"default": default}
    if options.get("default"):
        options["help"] = "default: %(default)s"
    if get_origin(arg_type) is Literal:
        return options | {
            "choices": get_args(arg_type),
            "metavar": "NAME",
            "help": "%(choices)s",
        }
    if get_origin(arg_type) is Sequence:
        return options | {"nargs": "+"}
    arg_type, *_ = get_args(arg_type) or (arg_type,)
    return options | {
        "type": datetime.fromisoformat if arg_type is datetime else arg_type
    }
