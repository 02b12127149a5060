"""Shared query inputs, loaded from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.jobs.ingest import materialize_outlines
from tallyrank.operators.articles.links import to_outlines
from tallyrank.operators.articles.records import project_articles
from tallyrank.operators.graph.pages import PageGraph, build_page_graph
from tallyrank.sources.tables import read_table, read_text_table


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "corpus_lines")


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def load_vocabularies(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Load the lines of the named vocabularies, or of all vocabularies if none are named."""
    lines = read_table(spark, data_dir, "vocabulary_lines")
    return lines.where(F.col("vocabulary").isin(*names)) if names else lines


def dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "article_dump")


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "article_changes")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_articles(dump(spark, data_dir))


def outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_outlines(articles(spark, data_dir))


def load_page_graph(spark: SparkSession, data_dir: str) -> PageGraph:
    return build_page_graph(materialize_outlines(dump(spark, data_dir)))


def title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_lists")


def load_universities(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        title_lists(spark, data_dir).where("list_name = 'universities'").select("title")
    )
