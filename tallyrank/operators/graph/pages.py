"""The graph of existing pages, with titles matched ignoring case and spaces."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.titles import page_id, page_key
from tallyrank.operators.skew import HotKeys, fan_out
from tallyrank.sources.scratch import materialize

REPEATS_PER_TASK = 100_000


@dataclass(frozen=True)
class PageGraph:
    """A directed multigraph backed by two materialized tables.

    ``pages`` is ``(page_key, title, n_articles)``. ``edges`` is ``(src, dst, n_links)`` with one
    row per linked pair of page keys; ``n_links`` counts the parallel edges for that pair.
    """

    pages: DataFrame
    edges: DataFrame

    @property
    def simple_edges(self) -> DataFrame:
        """Distinct ``(src, dst)`` edges, excluding self-loops."""
        return self.edges.where("src != dst").select("src", "dst")


def page_vertices(articles: DataFrame) -> DataFrame:
    """Return ``(line_id, title, page_key, page_id)`` for every article."""
    keyed = articles.select("line_id", "title", page_key("title").alias("page_key"))
    return keyed.withColumn("page_id", page_id("page_key"))


def page_edges(outlines: DataFrame) -> DataFrame:
    """Return ``(src, dst, spelling)``: each link's page keys and its raw target text."""
    links = outlines.select(page_key("title").alias("src"), "targets")
    exploded = links.select("src", F.explode("targets").alias("spelling"))
    return exploded.select("src", page_key("spelling").alias("dst"), "spelling")


def merge_pages(articles: DataFrame) -> DataFrame:
    """Deduplicate articles with nonempty titles by page key, keeping the minimum title."""
    return (
        articles.where("title != ''")
        .groupBy(page_key("title").alias("page_key"))
        .agg(F.min("title").alias("title"), F.count("*").alias("n_articles"))
    )


def build_page_graph(outlines: DataFrame) -> PageGraph:
    """Merge spelling variants and drop links to missing pages. ``outlines`` is read repeatedly."""
    pages = materialize(merge_pages(outlines))
    links = page_edges(outlines.where("title != ''"))
    counts = links.groupBy("src", "dst").agg(F.count("*").alias("n_links"))
    edges = HotKeys(links, "dst").join(
        counts, pages.selectExpr("page_key AS dst"), "left_semi"
    )
    return PageGraph(pages, materialize(edges.select(*counts.columns)))


def build_hashed_graph(outlines: DataFrame) -> PageGraph:
    """Like `build_page_graph`, but keyed by 32-bit ids. Titles whose hashes collide are merged."""
    pages = (
        merge_pages(outlines)
        .groupBy(page_id("page_key").alias("page_key"))
        .agg(F.min("title").alias("title"), F.sum("n_articles").alias("n_articles"))
    )
    links = (
        outlines.select(page_id(page_key("title")).alias("src"), "targets")
        .select("src", F.explode("targets").alias("target"))
        .groupBy("src", page_id(page_key("target")).alias("dst"))
        .agg(F.count("*").alias("n_links"))
    )
    return _build_subgraph(materialize(pages), materialize(links))


def induced_subgraph(graph: PageGraph, predicate: Column | str) -> PageGraph:
    """Return the subgraph of pages matching ``predicate`` and the edges between them."""
    return _build_subgraph(graph.pages.where(predicate), graph.edges)


def join_vertex_attributes(
    edges: DataFrame, attrs: DataFrame, key: str = "page_key"
) -> DataFrame:
    """Add each column ``x`` of ``attrs`` as ``src_x`` and ``dst_x``, dropping unmatched edges."""
    joined = edges
    for endpoint in ("src", "dst"):
        names = {
            name: endpoint if name == key else f"{endpoint}_{name}"
            for name in attrs.columns
        }
        joined = HotKeys(edges, endpoint).join(joined, attrs.withColumnsRenamed(names))
    return joined


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` edges in both directions."""
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return edges.selectExpr(both_directions).distinct()


def page_degrees(graph: PageGraph) -> DataFrame:
    """Return the pages with their in-degrees and out-degrees.

    ``out_edges`` and ``in_edges`` count every link; ``n_targets`` and ``n_sources`` count distinct
    neighbours, excluding the page itself.
    """
    endpoints = graph.edges.selectExpr(
        "*", "stack(2, src, true, dst, false) AS (page_key, outgoing)"
    )
    degrees = endpoints.groupBy("page_key").agg(
        F.expr("sum(n_links) FILTER (WHERE outgoing) AS out_edges"),
        F.expr("sum(n_links) FILTER (WHERE NOT outgoing) AS in_edges"),
        F.expr("count_if(src != dst AND outgoing) AS n_targets"),
        F.expr("count_if(src != dst AND NOT outgoing) AS n_sources"),
    )
    return graph.pages.join(degrees, "page_key", "left").fillna(0, degrees.columns[1:])


def triplets(graph: PageGraph) -> DataFrame:
    """Return ``(src, src_title, dst, dst_title, weight)``, with ``n_links`` rows per edge."""
    with_titles = join_vertex_attributes(
        graph.edges, graph.pages.select("page_key", "title")
    )
    chunks = with_titles.withColumn(
        "done", F.explode(F.expr(f"sequence(0, n_links - 1, {REPEATS_PER_TASK})"))
    )
    # Explode each edge's first chunk in place; only the extra chunks of hot edges are shuffled.
    overflow = fan_out(
        chunks.where(f"n_links > {REPEATS_PER_TASK} AND done > 0"), "src", "done"
    )
    repeats = F.explode(
        F.expr(f"sequence(1, least(n_links - done, {REPEATS_PER_TASK}))")
    )
    rows = chunks.where("done = 0").unionByName(overflow).withColumn("repeat", repeats)
    return rows.select(
        "src", "src_title", "dst", "dst_title", F.lit(1.0).alias("weight")
    )


def keep_listed(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Filter to pages whose display title exactly matches one of ``titles``."""
    return pages.join(titles.select("title").distinct(), "title", "left_semi").select(
        pages.columns
    )


def mark_listed(pages: DataFrame, titles: DataFrame) -> DataFrame:
    """Add an ``is_listed`` flag, true for the pages that `keep_listed` would return."""
    listed = titles.select("title", F.lit(True).alias("is_listed")).distinct()
    flagged = pages.join(listed, "title", "left").fillna({"is_listed": False})
    return flagged.select(*pages.columns, "is_listed")


def _build_subgraph(pages: DataFrame, edges: DataFrame) -> PageGraph:
    internal_edges = join_vertex_attributes(edges, pages.select("page_key"))
    return PageGraph(pages, materialize(internal_edges.select(*edges.columns)))
