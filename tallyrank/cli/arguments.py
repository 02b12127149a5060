"""Helpers for registering subcommands and validating their arguments before Spark starts."""

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

TEXT_INPUT_HELP = "a UTF-8 text file, a folder of them or a glob"
DUMP_INPUT_HELP = "a tab-separated article dump: a file, a folder or a glob"
OUTPUT_DIR_HELP = "a folder that does not exist yet"


def add_command(
    subparsers,
    run: Callable[[SparkSession, argparse.Namespace], None],
    **path_args: str,
) -> argparse.ArgumentParser:
    """Register a subcommand named after ``run``, with a required path per ``name=help`` pair."""
    name = run.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for arg_name, help_text in path_args.items():
        parser.add_argument(arg_name, type=path, help=help_text)
    return parser


def path(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("a path cannot be empty")
    return text


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not at least 1")
    return int(text)


def share(text: str) -> float:
    if not 0 <= float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)
