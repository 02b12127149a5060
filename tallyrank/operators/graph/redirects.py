"""Resolution of redirect chains of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.markup import has_redirect, link_targets
from tallyrank.functions.titles import page_key
from tallyrank.operators.graph.pages import (
    PageGraph,
    join_vertex_attributes,
    merge_pages,
)
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import Workspace, materialize


def resolve_redirects(articles: DataFrame) -> DataFrame:
    """Return ``(page_key, title, status, final_key, hops)`` for every redirect page.

    ``status`` is ``resolved`` if the chain ends at an existing page, ``broken`` if it ends at a
    missing one and ``loop`` if it cycles. If a page has several redirects, the first in the dump
    is used.
    """
    first_link = F.when(has_redirect("xml"), page_key(F.get(link_targets("xml"), 0)))
    titled_articles = materialize(
        articles.where("title != ''").select(
            "line_id", "title", first_link.alias("pointer")
        )
    )
    pages = merge_pages(titled_articles)
    pointers = (
        titled_articles.where("pointer IS NOT NULL")
        .groupBy(page_key("title").alias("page_key"))
        .agg(F.min_by("pointer", "line_id").alias("final_key"))
    )
    existing_pages = pages.selectExpr("page_key AS final_key", "true AS is_page")
    final_targets = lookup(
        _follow_pointers(pointers), existing_pages, "final_key", "left"
    )
    return final_targets.join(pages, "page_key").selectExpr(
        "page_key",
        "title",
        "CASE WHEN NOT ended THEN 'loop' WHEN is_page THEN 'resolved' ELSE 'broken' END AS status",
        "if(ended, final_key, NULL) AS final_key",
        "int(if(ended, hops, NULL)) AS hops",
    )


def collapse_redirects(graph: PageGraph, redirects: DataFrame) -> PageGraph:
    """Remove redirect pages from the graph and point their incoming links at the final target.

    Without this, the target loses 15% of the propagated rank at each redirect hop. Links to broken
    or cyclic redirects are dropped, like links to missing pages.
    """
    pages = graph.pages.join(redirects.drop("title"), "page_key", "left")
    pages = materialize(pages.where("status IS NULL OR status = 'resolved'"))
    final_targets = pages.selectExpr(
        "page_key", "coalesce(final_key, page_key) AS landing"
    )
    edges = (
        join_vertex_attributes(graph.edges, final_targets)
        .where("src = src_landing")
        .groupBy("src", F.col("dst_landing").alias("dst"))
        .agg(F.sum("n_links").alias("n_links"))
    )
    return PageGraph(
        pages.where("status IS NULL").select(graph.pages.columns), materialize(edges)
    )


def _follow_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each ``final_key`` to the end of its chain by pointer jumping (path doubling).

    Every iteration resolves at least the pending link nearest the end of each acyclic chain. So
    once an iteration resolves nothing, all remaining chains lead into cycles.
    """
    with Workspace() as workspace:
        chains = workspace.store(
            pointers.selectExpr("*", "1L AS hops", "false AS ended")
        )
        n_pending, prev_n_pending = chains.count(), None
        while n_pending and n_pending != prev_n_pending:
            successors = chains.selectExpr(
                "page_key AS final_key", "struct(final_key, hops, ended) AS ahead"
            )
            next_chains = lookup(chains, successors, "final_key", "left").selectExpr(
                "page_key",
                "coalesce(ahead.final_key, final_key) AS final_key",
                "hops + zeroifnull(ahead.hops) AS hops",
                "coalesce(ahead.ended, true) AS ended",
            )
            chains = workspace.store(next_chains, replacing=chains)
            n_pending, prev_n_pending = chains.where("NOT ended").count(), n_pending
        return workspace.keep(chains)
