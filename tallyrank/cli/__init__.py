"""Command-line interface. See ``python -m tallyrank --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tallyrank.cli import articles, counting, queries, ranking, streams
from tallyrank.errors import TallyrankError
from tallyrank.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 0 on success, 1 on job failure and 2 for invalid arguments."""
    parser = argparse.ArgumentParser(
        prog="tallyrank", description="Word frequencies and link rankings on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND", dest="command")
    for module in (counting, articles, ranking, streams, queries):
        module.register(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyrank").setLevel(logging.INFO)
    try:
        args.run(build_session(f"tallyrank {args.command}"), args)
    except (TallyrankError, AnalysisException, ValueError) as error:
        print(f"tallyrank {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
