"""Audit reports on the pages merged and pruned during graph construction, and on graph structure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.markup import extract_labelled_links
from tallyrank.functions.titles import page_id, page_key
from tallyrank.operators.graph.pages import (
    PageGraph,
    merge_pages,
    page_degrees,
    page_edges,
)
from tallyrank.operators.ordering import most_frequent
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import materialize


def graph_stats(outlines: DataFrame) -> DataFrame:
    """Return one row of graph size metrics before and after pruning, without building the graph."""
    return _count_key_usage(outlines).selectExpr(
        "zeroifnull(sum(n_articles)) AS n_articles",
        "zeroifnull(sum(n_articles)) AS n_raw_vertices",
        "zeroifnull(sum(n_links)) AS n_raw_edges",
        "count_if(is_page) AS n_vertices",
        "zeroifnull(sum(n_page_links) FILTER (WHERE is_page)) AS n_edges",
        "zeroifnull(sum(n_page_links) FILTER (WHERE is_page)) AS n_triplets",
        "count_if(NOT is_page) AS n_pruned_vertices",
    )


def page_id_collisions(outlines: DataFrame) -> DataFrame:
    """Return ``(page_key, page_id, is_page, n_keys)`` for distinct keys that share a 32-bit id."""
    keys = materialize(
        _count_key_usage(outlines).select(
            "page_key", page_id("page_key").alias("page_id"), "is_page"
        )
    )
    collisions = (
        keys.groupBy("page_id").agg(F.count("*").alias("n_keys")).where("n_keys > 1")
    )
    return lookup(keys, collisions, "page_id").select(*keys.columns, "n_keys")


def audit_title_lists(title_lists: DataFrame, articles: DataFrame) -> DataFrame:
    """Classify each list entry as an ``exact`` page title, a ``variant`` or ``missing``.

    Only exact matches appear in the listed ranking; ``page_title`` is the canonical spelling.
    """
    entries = materialize(
        title_lists.where("title IS NOT NULL")
        .groupBy("list_name", "title")
        .agg(F.count("*").alias("n_entries"))
        .withColumn("page_key", page_key("title"))
    )
    pages = merge_pages(articles).selectExpr("page_key", "title AS page_title")
    status = (
        F.when(F.isnull("page_title"), "missing")
        .when(F.expr("page_title = title"), "exact")
        .otherwise("variant")
    )
    matched = lookup(entries, pages, "page_key", "left")
    return matched.select(
        "list_name", "title", "n_entries", status.alias("status"), "page_title"
    )


def wanted_pages(outlines: DataFrame) -> DataFrame:
    """Return ``(page_key, n_links, n_sources, top_spelling)`` for each link target with no page."""
    links = page_edges(outlines).where("src != '' AND dst != ''")
    source_counts = links.groupBy("dst").agg(F.count_distinct("src").alias("n_sources"))
    spellings = (
        links.groupBy("dst", "spelling")
        .count()
        .groupBy("dst")
        .agg(
            F.sum("count").alias("n_links"),
            most_frequent("spelling", "count").alias("top_spelling"),
        )
    )
    target_stats = spellings.join(source_counts, "dst").selectExpr(
        "dst AS page_key", "n_links", "n_sources", "top_spelling"
    )
    return target_stats.join(merge_pages(outlines), "page_key", "left_anti")


def link_spelling_variants(outlines: DataFrame) -> DataFrame:
    """Return link spellings that differ from the target's title, with their share of its in-edges."""
    spellings = materialize(
        page_edges(outlines.where("title != ''"))
        .groupBy("spelling", F.col("dst").alias("page_key"))
        .agg(F.count("*").alias("n_links"))
    )
    in_edges = spellings.groupBy("page_key").agg(F.sum("n_links").alias("in_edges"))
    targets = merge_pages(outlines).join(in_edges, "page_key")
    variants = lookup(spellings, targets, "page_key").where("spelling != title")
    return variants.selectExpr(
        "spelling", "page_key", "title", "n_links", "n_links / in_edges AS link_share"
    )


def link_anchor_texts(articles: DataFrame) -> DataFrame:
    """Return ``(page_key, anchor_text, title, n_links, n_sources)`` per page and anchor text."""
    links = extract_labelled_links("xml").alias("links")
    outlines = materialize(articles.where("title != ''").select("title", links))
    anchors = (
        outlines.select(page_key("title").alias("src"), F.inline("links"))
        .groupBy(
            page_key("target").alias("page_key"), F.col("label").alias("anchor_text")
        )
        .agg(F.count("*").alias("n_links"), F.count_distinct("src").alias("n_sources"))
    )
    with_titles = lookup(materialize(anchors), merge_pages(outlines), "page_key")
    return with_titles.select(
        "page_key", "anchor_text", "title", "n_links", "n_sources"
    )


def orphan_and_dead_end_pages(graph: PageGraph) -> DataFrame:
    """Return pages with no incoming or no outgoing links, ignoring self-links."""
    status = (
        F.when(F.expr("n_sources = 0 AND n_targets = 0"), "isolated")
        .when(F.expr("n_sources = 0"), "orphan")
        .otherwise("dead_end")
    )
    flagged = page_degrees(graph).where("n_sources = 0 OR n_targets = 0")
    return flagged.select(
        "page_key", "title", "n_sources", "n_targets", status.alias("status")
    )


def degree_distribution(graph: PageGraph) -> DataFrame:
    """Return ``(direction, degree, n_pages, n_at_least)`` for in-degrees and out-degrees."""
    histogram = (
        page_degrees(graph)
        .selectExpr("stack(2, 'in', in_edges, 'out', out_edges) AS (direction, degree)")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_pages"))
    )
    # E edges allow at most sqrt(2E) + 1 distinct degrees, which bounds the window partition size.
    degree_window = Window.partitionBy("direction").orderBy(F.desc("degree"))
    return histogram.withColumn("n_at_least", F.sum("n_pages").over(degree_window))


def _count_key_usage(outlines: DataFrame) -> DataFrame:
    """Count the occurrences of each page key as a title and as a link target."""
    texts = outlines.selectExpr(
        "*", "posexplode(array_prepend(targets, title)) AS (index, text)"
    )
    usage = texts.groupBy(page_key("text").alias("page_key")).agg(
        F.expr("count_if(index = 0) AS n_articles"),
        F.expr("count_if(index > 0) AS n_links"),
        F.expr("count_if(index > 0 AND title != '') AS n_page_links"),
    )
    return usage.withColumn("is_page", F.expr("n_articles > 0 AND page_key != ''"))
