"""Commands that validate, ingest and update an article dump."""

import json
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyrank.cli.arguments import DUMP_INPUT_HELP, OUTPUT_DIR_HELP, add_command
from tallyrank.jobs import ingest
from tallyrank.jobs.editing import ArticleStore, store_link_history
from tallyrank.operators.articles import links
from tallyrank.operators.articles.records import project_articles
from tallyrank.sources.tables import SCHEMAS, write_table
from tallyrank.sources.text_files import read_dump

_FEED_INPUT_HELP = "a Parquet table of changes"


def register(subparsers) -> None:
    add_command(subparsers, validate_dump, dump=DUMP_INPUT_HELP, output=OUTPUT_DIR_HELP)
    read_parser = add_command(
        subparsers,
        read_articles,
        dump=DUMP_INPUT_HELP,
        output=OUTPUT_DIR_HELP,
        quarantine=OUTPUT_DIR_HELP,
    )
    read_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad record"
    )
    add_command(subparsers, extract_links, dump=DUMP_INPUT_HELP, output=OUTPUT_DIR_HELP)
    add_command(
        subparsers, build_page_graph, dump=DUMP_INPUT_HELP, output=OUTPUT_DIR_HELP
    )
    add_command(
        subparsers, repair_dump_links, dump=DUMP_INPUT_HELP, output=OUTPUT_DIR_HELP
    )
    add_command(
        subparsers,
        link_history,
        dump=DUMP_INPUT_HELP,
        feed=_FEED_INPUT_HELP,
        output=OUTPUT_DIR_HELP,
    )
    apply_parser = add_command(
        subparsers,
        apply_changes,
        dump=f"{DUMP_INPUT_HELP}, loaded if the store is new",
        feed=_FEED_INPUT_HELP,
        store="the folder of the stored articles",
    )
    apply_parser.add_argument(
        "--refresh-ranks", action="store_true", help="update the stored ranks too"
    )


def validate_dump(spark: SparkSession, args: Namespace) -> None:
    """List invalid dump records and report whether a strict run would pass."""
    result = ingest.validate_dump(read_dump(spark, args.dump), args.output)
    print(
        json.dumps(
            {**result.lines_per_reason, "passes_strict_run": result.passes_strict_run}
        )
    )


def read_articles(spark: SparkSession, args: Namespace) -> None:
    """Write the articles to a table and quarantine bad records."""
    ingest.ingest_articles(
        read_dump(spark, args.dump), args.output, args.quarantine, args.strict
    )


def extract_links(spark: SparkSession, args: Namespace) -> None:
    """Extract all links and write them to a table."""
    articles = project_articles(read_dump(spark, args.dump))
    write_table(links.extract_links(links.to_outlines(articles)), args.output)


def build_page_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the vertices and edges of the graph of existing pages."""
    ingest.store_page_graph(read_dump(spark, args.dump), args.output)


def repair_dump_links(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the dump, repairing links broken by common misspellings."""
    result = ingest.repair_dump(read_dump(spark, args.dump), args.output)
    print(
        json.dumps(
            {"n_repaired": result.n_repaired, "n_without_page": result.n_without_page}
        )
    )


def link_history(spark: SparkSession, args: Namespace) -> None:
    """Write the history of each article-to-target link and quarantine invalid changes."""
    store_link_history(
        read_dump(spark, args.dump), _read_feed(spark, args.feed), args.output
    )


def apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a feed of edits and deletes to the stored articles."""
    feed = _read_feed(spark, args.feed)
    store = ArticleStore(spark, args.store)
    store.load(read_dump(spark, args.dump))
    if args.refresh_ranks:
        store.refresh_ranks(feed)
    else:
        store.apply(feed)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["article_changes"]).parquet(path)
