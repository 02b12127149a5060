"""Raw links from article titles to target strings, both compared without normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.markup import link_targets
from tallyrank.operators.ordering import with_running_totals
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import materialize


def to_outlines(articles: DataFrame) -> DataFrame:
    """Replace each article's text columns with an array of its link ``targets``.

    The resulting outline is much smaller than the article and is all the link operators need.
    """
    return articles.withColumn("targets", link_targets("xml")).drop("xml", "body")


def explode_links(outlines: DataFrame) -> DataFrame:
    """Return one row per link with a 1-based ``link_no``, ``src``, ``dst`` and other columns."""
    # An inner explode would make Spark search the XML again to filter out articles with no links.
    links = outlines.select("*", F.posexplode_outer("targets").alias("link_no", "dst"))
    numbered = links.where("dst IS NOT NULL").withColumn(
        "link_no", F.col("link_no") + 1
    )
    return numbered.withColumnRenamed("title", "src").drop("targets")


def extract_links(outlines: DataFrame) -> DataFrame:
    """Return ``(line_id, link_no, src, dst)``, including duplicates and self-links."""
    return explode_links(outlines).select("line_id", "link_no", "src", "dst")


def distinct_links(outlines: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` links. Articles with the same title are merged."""
    return explode_links(outlines).select("src", "dst").distinct()


def build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Aggregate `distinct_links` into ``(src, dsts, out_degree)`` with sorted targets.

    This export format stores a title's whole list in a single array, and the rankings never build
    it. Use `build_adjacency_parts` if a list may be too large for one array.
    """
    return links.groupBy("src").agg(
        F.sort_array(F.collect_list("dst")).alias("dsts"),
        F.count("*").alias("out_degree"),
    )


def build_adjacency_parts(links: DataFrame, part_size: int = 1000) -> DataFrame:
    """Return adjacency lists in consecutive chunks, as ``(src, part_no, dsts, out_degree)``.

    Unlike `build_adjacency_lists`, this never collects more than ``part_size`` targets per group.
    """
    numbered = materialize(
        with_running_totals(links, ["src", "dst"], position=F.lit(1))
    )
    src_stats = numbered.groupBy("src").agg(
        F.min("position").alias("head"), F.count("*").alias("out_degree")
    )
    return (
        lookup(numbered, src_stats, "src", "left")
        .groupBy(
            "src",
            F.expr(f"(position - head) DIV {part_size} + 1 AS part_no"),
            "out_degree",
        )
        .agg(F.sort_array(F.collect_list("dst")).alias("dsts"))
        .select("src", "part_no", "dsts", "out_degree")
    )


def link_stats(outlines: DataFrame) -> DataFrame:
    """Compute one row of ``(n_articles, n_links, n_distinct_links, n_sources)`` in one scan."""
    exploded = outlines.select(
        "title", F.posexplode_outer("targets").alias("index", "dst")
    )
    # Each article has exactly one row whose index is null (no links) or 0 (its first link).
    per_link = exploded.groupBy("title", "dst").agg(
        F.count_if(F.zeroifnull("index") == 0).alias("n_articles"),
        F.count("dst").alias("n_links"),
    )
    per_title = per_link.groupBy("title").agg(
        F.sum("n_articles").alias("n_articles"),
        F.sum("n_links").alias("n_links"),
        F.count("dst").alias("n_distinct_links"),
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in per_title.columns[1:]]
    return per_title.agg(*totals, F.count_if(F.col("n_links") > 0).alias("n_sources"))
