"""Run a predefined query and write its result. See ``python -m tallyrank.llm --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyrank.llm import queries
from tallyrank.session import build_session
from tallyrank.sources.tables import require_path_absent, write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyrank.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("data_dir", help="holds the tables as NAME.parquet")
            subparser.add_argument("output", help="a folder that does not exist yet")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    logging.basicConfig()
    logging.getLogger("tallyrank").setLevel(logging.INFO)
    spark = build_session(f"tallyrank {args.query.__name__}")
    require_path_absent(spark, args.output)
    write_table(args.query(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
