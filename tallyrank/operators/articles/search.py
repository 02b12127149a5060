"""Case-insensitive full-text search over article bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.markup import link_targets
from tallyrank.functions.text import terms
from tallyrank.functions.titles import page_key
from tallyrank.operators.ordering import order_by_score, first_per_group, top_per_group
from tallyrank.operators.skew import lookup
from tallyrank.operators.text.matching import (
    count_possible_phrases,
    prefilter_by_vocabulary,
)
from tallyrank.sources.scratch import materialize


def ranked_article_search(
    articles: DataFrame, page_ranks: DataFrame, query_lines: DataFrame, size: int = 10
) -> DataFrame:
    """Return the highest-ranked pages that contain all terms of each query line.

    ``page_ranks`` is ``(page_key, title, rank)``. All queries share one scan of the articles.
    """
    queries = (
        query_lines.select(F.sort_array(F.array_distinct(terms("line"))).alias("terms"))
        .distinct()
        .selectExpr("array_join(terms, ' ') AS search_terms", "explode(terms) AS word")
    )
    page_terms = articles.select(
        page_key("title").alias("page_key"),
        F.array_distinct(terms("body")).alias("terms"),
    ).select("page_key", F.explode_outer("terms").alias("word"))
    postings = materialize(prefilter_by_vocabulary(page_terms, queries).distinct())
    matches = materialize(
        _match_all_terms(queries, postings)
        .join(page_ranks, "page_key")
        .select("search_terms", "title", "rank")
    )
    match_counts = matches.groupBy("search_terms").agg(F.count("*").alias("n_matches"))
    top_matches = top_per_group(
        matches, ["search_terms"], order_by_score("rank", "title"), size
    )
    return top_matches.join(match_counts, "search_terms").select(
        "search_terms", "place", "title", "rank", "n_matches"
    )


def unlinked_title_mentions(articles: DataFrame, titles: DataFrame) -> DataFrame:
    """Find titles that an article mentions but does not link to.

    Returns ``(line_id, listed_title, n_mentions)``. Unlinked mentions contribute no rank. Mentions
    of an article's own title are excluded.
    """
    phrases = (
        titles.select(F.col("title").alias("listed_title"))
        .distinct()
        .withColumn("phrase", F.array_join(terms("listed_title"), " "))
        .where("phrase != ''")
    )
    tokenized = articles.select("line_id", terms("body").alias("tokens"))
    counts = materialize(count_possible_phrases(tokenized, phrases, "line_id"))
    mentions = lookup(counts, phrases, "phrase").withColumn(
        "page_key", page_key("listed_title")
    )
    linked = articles.select(
        "line_id",
        F.explode(F.array_append(link_targets("xml"), F.col("title"))).alias("target"),
    ).select("line_id", page_key("target").alias("page_key"))
    unlinked = mentions.join(linked.distinct(), ["line_id", "page_key"], "left_anti")
    return unlinked.select("line_id", "listed_title", F.col("cnt").alias("n_mentions"))


def _match_all_terms(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Find the ``(search_terms, page_key)`` pairs where the page contains every query term.

    ``queries`` is ``(search_terms, word)`` and ``postings`` is ``(page_key, word)``. Only pages
    containing a query's rarest term are checked for the rest, so a common term stays cheap no
    matter how many queries use it.
    """
    doc_freqs = queries.join(postings.groupBy("word").count(), "word", "left")
    rarest = first_per_group(
        doc_freqs, ["search_terms"], [F.asc_nulls_first("count"), "word"]
    )
    query_terms = F.split("search_terms", " ")
    return (
        lookup(postings, rarest.drop("count"), "word")
        .withColumn("word", F.explode(query_terms))
        .join(postings, ["page_key", "word"], "left_semi")
        .groupBy("search_terms", "page_key")
        .count()
        .where(F.col("count") == F.size(query_terms))
    )
