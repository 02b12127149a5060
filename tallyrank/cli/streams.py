"""Commands that run streaming queries over a directory of incoming Parquet files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tallyrank.cli.arguments import DUMP_INPUT_HELP, add_command, positive
from tallyrank.operators.articles.records import project_articles
from tallyrank.sources.text_files import read_dump, read_vocabulary_lines
from tallyrank.streaming import counts, links
from tallyrank.streaming.runner import read_file_stream


def register(subparsers) -> None:
    path_args = {
        "input": "the folder in which files arrive",
        "store": "the folder of the results",
    }
    for parser in (
        add_command(subparsers, stream_word_count, **path_args),
        add_command(subparsers, stream_word_pair_count, **path_args),
        add_command(
            subparsers,
            stream_vocabulary_daily,
            **path_args,
            vocabulary="a file of words"
        ),
        add_command(subparsers, stream_link_log, **path_args),
        add_command(
            subparsers, stream_inlink_counts, **path_args, dump=DUMP_INPUT_HELP
        ),
    ):
        parser.add_argument(
            "--every", help="keep running, looking this often, e.g. '1 minute'"
        )
        parser.add_argument("--files-per-batch", type=positive)


def stream_word_count(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts over a stream of lines."""
    counts.stream_word_count(
        _read_input_stream(spark, args, "corpus_lines"), args.store, args.every
    )


def stream_word_pair_count(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word pair counts over a stream, deduplicating redelivered lines."""
    counts.stream_word_pair_count(
        _read_input_stream(spark, args, "corpus_lines"), args.store, args.every
    )


def stream_vocabulary_daily(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily counts of vocabulary words by event time."""
    lines = _read_input_stream(spark, args, "corpus_lines")
    vocabulary = read_vocabulary_lines(spark, args.vocabulary)
    counts.stream_vocabulary_daily(lines, vocabulary, args.store, args.every)


def stream_link_log(spark: SparkSession, args: Namespace) -> None:
    """Log each link from a stream of article edits exactly once."""
    links.stream_link_log(
        _read_input_stream(spark, args, "article_changes"), args.store, args.every
    )


def stream_inlink_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain inlink counts per target from a stream of article edits."""
    articles = project_articles(read_dump(spark, args.dump))
    changes = _read_input_stream(spark, args, "article_changes")
    links.stream_inlink_counts(articles, changes, args.store, args.every)


def _read_input_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_file_stream(spark, args.input, table, args.files_per_batch)
