"""HITS hub and authority scores, a complementary ranking to PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.iteration import prepare_for_shuffle_reuse
from tallyrank.operators.graph.pages import PageGraph
from tallyrank.operators.graph.rank_flow import (
    DEFAULT_ITERATIONS,
    validate_parameters,
    scale_to_row_count,
)
from tallyrank.operators.skew import HotKeys
from tallyrank.sources.scratch import materialize


def hubs_and_authorities(
    graph: PageGraph, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``(page_key, title, hub, authority)`` by Kleinberg's HITS, scaled to the page count."""
    validate_parameters(iterations)
    edges = prepare_for_shuffle_reuse(graph.edges)
    hot_keys = {endpoint: HotKeys(graph.edges, endpoint) for endpoint in ("src", "dst")}

    def propagate_scores(scores: DataFrame, from_col: str, to_col: str) -> DataFrame:
        scored_edges = hot_keys[from_col].join(
            edges, scores.selectExpr(f"page_key AS {from_col}", "score")
        )
        sums = scored_edges.groupBy(to_col).agg(F.expr("sum(score * n_links) AS score"))
        return sums.withColumnRenamed(to_col, "page_key")

    authorities = propagate_scores(
        graph.pages.withColumn("score", F.lit(1.0)), "src", "dst"
    )
    for iteration in range(1, iterations):
        # Scores grow geometrically, so rescale them whenever they are materialized.
        if iteration % 3 == 0:
            authorities = scale_to_row_count(authorities, "score")
        authorities = propagate_scores(
            propagate_scores(authorities, "dst", "src"), "src", "dst"
        )
    authorities = materialize(authorities)
    hubs = propagate_scores(authorities, "dst", "src")
    scores = (
        graph.pages.select("page_key", "title")
        .join(hubs.withColumnRenamed("score", "hub"), "page_key", "left")
        .join(authorities.withColumnRenamed("score", "authority"), "page_key", "left")
    )
    return scale_to_row_count(
        scores.fillna(0.0, ["hub", "authority"]), "hub", "authority"
    )
