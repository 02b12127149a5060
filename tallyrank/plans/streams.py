"""Queries that stream an input table to completion and return the stored results."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.plans import inputs
from tallyrank.sources.scratch import make_scratch_path
from tallyrank.sources.tables import read_table, table_path, choose_partition_count
from tallyrank.streaming import counts, links
from tallyrank.streaming.runner import read_file_stream


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts as corpus lines arrive."""
    lines = _read_input_stream(spark, data_dir, "corpus_lines")
    return counts.stream_word_count(
        lines, make_scratch_path(spark, "stream_word_count")
    )


def stream_word_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word pair counts, deduplicating redelivered lines."""
    lines = _read_input_stream(spark, data_dir, "corpus_lines")
    return counts.stream_word_pair_count(
        lines, make_scratch_path(spark, "stream_word_pair_count")
    )


def stream_vocabulary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily watchlist counts by event time, including late-arriving lines."""
    return counts.stream_vocabulary_daily(
        _read_input_stream(spark, data_dir, "corpus_lines"),
        inputs.load_vocabularies(spark, data_dir, "watchlist"),
        make_scratch_path(spark, "stream_vocabulary_daily"),
    )


def stream_link_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming edits and log the links of each new version once."""
    changes = _read_input_stream(spark, data_dir, "article_changes")
    return links.stream_link_log(changes, make_scratch_path(spark, "stream_link_log"))


def stream_inlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain inbound link counts per target from a stream of edits."""
    return links.stream_inlink_counts(
        inputs.articles(spark, data_dir),
        _read_input_stream(spark, data_dir, "article_changes"),
        make_scratch_path(spark, "stream_inlink_counts"),
    )


def _read_input_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    stream = read_file_stream(spark, table_path(data_dir, table), table)
    n_partitions = choose_partition_count(read_table(spark, data_dir, table))
    return stream.repartition(n_partitions) if n_partitions else stream
