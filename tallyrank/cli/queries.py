"""Command that runs a predefined query over a data directory."""

from argparse import Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from tallyrank.cli.arguments import OUTPUT_DIR_HELP, add_command, path
from tallyrank.plans.catalog import QUERIES
from tallyrank.sources.tables import require_path_absent, write_table


def register(subparsers) -> None:
    parser = add_command(subparsers, query)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("data_dir", type=path, help="a folder of Parquet tables")
    parser.add_argument(
        "output", type=path, nargs="?", help=f"{OUTPUT_DIR_HELP}; omit to print rows"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in QUERIES.items()
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a directory of Parquet tables."""
    if args.output is None:
        QUERIES[args.name](spark, args.data_dir).show(truncate=60)
    else:
        require_path_absent(spark, args.output)
        write_table(QUERIES[args.name](spark, args.data_dir), args.output)
