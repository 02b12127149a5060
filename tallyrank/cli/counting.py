"""Commands for word counting and related text processing."""

import datetime
from argparse import Namespace

from pyspark.sql import SparkSession

from tallyrank.cli.arguments import (
    OUTPUT_DIR_HELP,
    TEXT_INPUT_HELP,
    add_command,
    path,
    positive,
)
from tallyrank.jobs import counting
from tallyrank.operators.text.lines import split_files
from tallyrank.operators.text.spelling import DEFAULT_MIN_COUNT
from tallyrank.operators.text.vocabulary import vocabulary_entries
from tallyrank.sources.tables import require_path_absent, write_table
from tallyrank.sources.text_files import (
    read_fragments,
    read_lines,
    read_vocabulary_lines,
)


def register(subparsers) -> None:
    add_command(subparsers, word_count, input=TEXT_INPUT_HELP, output=OUTPUT_DIR_HELP)
    add_command(
        subparsers, word_pair_count, input=TEXT_INPUT_HELP, output=OUTPUT_DIR_HELP
    )
    add_command(
        subparsers,
        vocabulary_count,
        input=TEXT_INPUT_HELP,
        output=OUTPUT_DIR_HELP,
        vocabulary="a UTF-8 text file with any number of words per line",
    )
    combine_parser = add_command(subparsers, combine_counts, output=OUTPUT_DIR_HELP)
    combine_parser.add_argument(
        "folders", nargs="+", type=path, help="the outputs of earlier counts"
    )
    merge_parser = add_command(
        subparsers, merge_word_counts, input=TEXT_INPUT_HELP, store="the stored counts"
    )
    merge_parser.add_argument(
        "week", type=datetime.date.fromisoformat, help="the delivery's date"
    )
    add_command(subparsers, split_lines, input=TEXT_INPUT_HELP, output=OUTPUT_DIR_HELP)
    add_command(
        subparsers, read_vocabulary, input=TEXT_INPUT_HELP, output=OUTPUT_DIR_HELP
    )
    spelling_parser = add_command(
        subparsers, spelling_corrections, input=TEXT_INPUT_HELP, output=OUTPUT_DIR_HELP
    )
    spelling_parser.add_argument(
        "--min-count",
        type=positive,
        default=DEFAULT_MIN_COUNT,
        help="makes a term known",
    )


def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count every word."""
    counting.count_words(read_lines(spark, args.input), args.output)


def word_pair_count(spark: SparkSession, args: Namespace) -> None:
    """Count every pair of adjacent words (bigram)."""
    counting.count_word_pairs(read_lines(spark, args.input), args.output)


def vocabulary_count(spark: SparkSession, args: Namespace) -> None:
    """Count occurrences of the words listed in a vocabulary file."""
    vocabulary = read_vocabulary_lines(spark, args.vocabulary)
    counting.count_vocabulary(read_lines(spark, args.input), vocabulary, args.output)


def combine_counts(spark: SparkSession, args: Namespace) -> None:
    """Sum the outputs of previous count jobs."""
    counting.combine_counts(spark, args.folders, args.output)


def merge_word_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge a weekly batch into the stored word counts, skipping it if already merged."""
    store = counting.WeeklyWordCounts(spark, args.store)
    store.merge_delivery(read_lines(spark, args.input), args.week)


def split_lines(spark: SparkSession, args: Namespace) -> None:
    """Write the lines of text files to a table, with line numbers and byte offsets."""
    require_path_absent(spark, args.output)
    write_table(split_files(read_fragments(spark, args.input)), args.output)


def read_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Write the entries of vocabulary files to a table."""
    write_table(
        vocabulary_entries(read_vocabulary_lines(spark, args.input)), args.output
    )


def spelling_corrections(spark: SparkSession, args: Namespace) -> None:
    """Write the most likely spelling correction for each rare term to a table."""
    counting.correct_spelling(
        read_lines(spark, args.input), args.output, args.min_count
    )
