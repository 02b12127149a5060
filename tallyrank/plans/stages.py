"""Queries that expose the intermediate results of the counting and ranking jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.articles import links, records
from tallyrank.operators.graph import link_rank, pages
from tallyrank.operators.graph.page_rank import pagerank_graph
from tallyrank.operators.text import tokens
from tallyrank.plans import inputs


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each whitespace-delimited token in the corpus with the position of its line."""
    return tokens.whitespace_tokens(_load_lines(spark, data_dir))


def word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of adjacent words (bigram) with the position of its line."""
    return tokens.word_pairs(_load_lines(spark, data_dir))


def boundary_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word or punctuation token with the position of its line."""
    return tokens.boundary_tokens(_load_lines(spark, data_dir))


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split dump lines into raw fields, keeping lines with more than one field."""
    fields = records.split_records(inputs.dump(spark, data_dir))
    return fields.where("size(fields) > 1").select("line_id", "fields")


def distinct_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated links used as input to link PageRank."""
    return links.distinct_links(inputs.outlines(spark, data_dir))


def page_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's source and target page keys, before missing pages are pruned."""
    return pages.page_edges(inputs.outlines(spark, data_dir))


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the subgraph induced by the listed universities."""
    graph = inputs.load_page_graph(spark, data_dir)
    flagged_pages = pages.mark_listed(
        graph.pages, inputs.load_universities(spark, data_dir)
    )
    return pages.induced_subgraph(
        pages.PageGraph(flagged_pages, graph.edges), "is_listed"
    ).edges


def rank_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link PageRank after one iteration, when every link target still has a score."""
    return link_rank.pagerank_links(distinct_links(spark, data_dir), iterations=1)


def keep_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the graph PageRank of every listed university, without a top-N limit."""
    ranks = pagerank_graph(inputs.load_page_graph(spark, data_dir))
    return pages.keep_listed(ranks, inputs.load_universities(spark, data_dir))


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.corpus(spark, data_dir).select("file_id", "byte_offset", "line")
