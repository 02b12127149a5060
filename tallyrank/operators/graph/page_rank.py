"""PageRank and its variants on the graph of existing pages.

Duplicate links add to the edge weight, and every page gets a rank. Dangling pages (no outgoing
links) do not propagate rank; the lost mass is restored once, at the end, by normalizing the ranks
to sum to the page count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.pages import PageGraph, mark_listed
from tallyrank.operators.graph.rank_flow import (
    DEFAULT_ITERATIONS,
    DEFAULT_RESET,
    compute_damped_ranks,
    scale_to_row_count,
)
from tallyrank.operators.skew import HotKeys, lookup
from tallyrank.sources.scratch import materialize


def attach_ranks(pages: DataFrame, ranks: DataFrame) -> DataFrame:
    """Left join ``(page, rank)`` onto the pages, defaulting a missing ``rank`` to 0."""
    ranked = pages.join(
        ranks.selectExpr("page AS page_key", "rank"), "page_key", "left"
    )
    return ranked.fillna({"rank": 0.0})


def finalize_ranks(graph: PageGraph, ranks: DataFrame) -> DataFrame:
    """Convert raw ``(page, rank)`` to normalized ``(page_key, title, rank)``."""
    return scale_to_row_count(
        attach_ranks(graph.pages.select("page_key", "title"), ranks), "rank"
    )


def pagerank_graph(
    graph: PageGraph, iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET
) -> DataFrame:
    """Return ``(page_key, title, rank)`` from fixed-iteration PageRank with initial ranks of 1."""
    all_pages = graph.pages.selectExpr("page_key AS page")
    return finalize_ranks(
        graph, compute_damped_ranks(graph.edges, all_pages, iterations, reset)
    )


def personalized_pagerank(
    graph: PageGraph,
    titles: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """Return ``(page_key, title, is_listed, rank)``, using the listed pages as the only seeds."""
    pages = materialize(mark_listed(graph.pages.select("page_key", "title"), titles))
    seeds = pages.where("is_listed").selectExpr("page_key AS page")
    ranks = compute_damped_ranks(graph.edges, seeds, iterations, reset)
    return scale_to_row_count(attach_ranks(pages, ranks), "rank")


def listed_subgraph_ranks(
    graph: PageGraph,
    title_lists: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """Return ``(list_name, title, in_edges, rank)`` for the subgraph induced by each list.

    All lists are ranked in a single run, as one graph whose vertices are (list, page) pairs.
    """
    members = materialize(graph.pages.join(title_lists.distinct(), "title"))
    edges_from_members = HotKeys(graph.edges, "src").join(
        graph.edges, members.selectExpr("page_key AS src", "list_name")
    )
    edges_between_members = HotKeys(graph.edges, "dst").join(
        edges_from_members,
        members.selectExpr("page_key AS dst", "list_name AS dst_list"),
    )
    edges = materialize(
        edges_between_members.where("list_name = dst_list").selectExpr(
            "struct(list_name, src AS page_key) AS src",
            "struct(list_name, dst AS page_key) AS dst",
            "n_links",
        )
    )
    vertices = members.withColumn("page", F.struct("list_name", "page_key"))
    in_edges = edges.groupBy(F.col("dst").alias("page")).agg(
        F.sum("n_links").alias("in_edges")
    )
    ranked = materialize(
        vertices.join(compute_damped_ranks(edges, vertices, iterations, reset), "page")
        .join(in_edges, "page", "left")
        .selectExpr("list_name", "title", "zeroifnull(in_edges) AS in_edges", "rank")
    )
    means = ranked.groupBy("list_name").agg(F.avg("rank").alias("mean"))
    return lookup(ranked, means, "list_name", "left").selectExpr(
        "list_name", "title", "in_edges", "zeroifnull(try_divide(rank, mean)) AS rank"
    )
