"""Top-N queries and summaries of ranked pages, which have at least ``(title, rank)`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.pages import keep_listed
from tallyrank.operators.ordering import (
    order_by_score,
    with_running_totals,
    take_top_n,
    top_per_group,
)
from tallyrank.sources.scratch import materialize

DEFAULT_SIZE = 100

# The relative error of the approximate percentiles is 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def top_pages(ranked: DataFrame, size: int = DEFAULT_SIZE) -> DataFrame:
    """Return the highest-ranked pages with their ``place``, breaking ties by title."""
    return take_top_n(ranked, order_by_score("rank", "title"), size)


def top_listed_pages(
    ranked: DataFrame, titles: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the `top_pages` among ``titles``. Filtering does not change the rank values."""
    return top_pages(keep_listed(ranked, titles), size)


def with_overall_place(ranked: DataFrame) -> DataFrame:
    """Add a 1-based ``overall_place`` to every page, using the sort order of `top_pages`."""
    return with_running_totals(
        ranked, order_by_score("rank", "title"), overall_place=F.lit(1)
    )


def take_top_pages_distributed(ranked: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` pages, where ``size`` may be too large for a single task."""
    return (
        with_overall_place(ranked)
        .where(F.col("overall_place") <= size)
        .drop("overall_place")
    )


def top_pages_per_list(
    ranked: DataFrame, title_lists: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return ``(list_name, place, title, rank, overall_place)`` for each list's top pages."""
    members = with_overall_place(ranked).join(title_lists.distinct(), "title")
    top_members = top_per_group(members, ["list_name"], ["overall_place"], size)
    return top_members.select("list_name", "place", "title", "rank", "overall_place")


def compare_rankings(
    link_ranks: DataFrame, graph_ranks: DataFrame, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the link and graph place and rank of titles in either ranking's top ``size``."""
    link_ranking = materialize(link_ranks.selectExpr("page AS title", "rank"))
    link_places = top_pages(link_ranking, size).selectExpr(
        "title", "place AS link_place"
    )
    graph_places = top_pages(graph_ranks, size).selectExpr(
        "title", "place AS graph_place"
    )
    comparison = materialize(link_places.join(graph_places, "title", "full"))
    # Broadcast the titles (at most 2 * ``size``) to avoid shuffling the full rankings.
    top_titles = F.broadcast(comparison.select("title"))
    for name, ranks in (("link_rank", link_ranking), ("graph_rank", graph_ranks)):
        matched_ranks = ranks.join(top_titles, "title").select(
            "title", F.col("rank").alias(name)
        )
        comparison = comparison.join(matched_ranks, "title", "left")
    return comparison


def approx_rank_percentiles(ranked: DataFrame) -> DataFrame:
    """Return ``(pct, rank, n_pages)`` for percentiles 1 to 99 from a mergeable quantile sketch."""
    probabilities = ", ".join(str(pct / 100) for pct in range(1, 100))
    summary = ranked.selectExpr(
        f"percentile_approx(rank, array({probabilities}), {_PERCENTILE_ACCURACY}) AS ranks",
        "count(*) AS n_pages",
    )
    percentiles = summary.select(
        F.posexplode("ranks").alias("index", "rank"), "n_pages"
    )
    return percentiles.selectExpr("index + 1 AS pct", "rank", "n_pages")
