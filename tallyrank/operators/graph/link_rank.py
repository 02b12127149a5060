"""Link PageRank: rank link targets, keyed by their exact text.

Runs on distinct ``(src, dst)`` links, so missing pages are ranked too. A page that receives no
contributions in an iteration loses its rank and propagates nothing. Ranks are never rescaled.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.iteration import iterate
from tallyrank.operators.graph.rank_flow import (
    DEFAULT_ITERATIONS,
    DEFAULT_RESET,
    RankPropagator,
    validate_parameters,
)
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import materialize


def rank_update(
    flow: RankPropagator, ranks: DataFrame, reset: float = DEFAULT_RESET
) -> DataFrame:
    """Run one iteration, computing the damped sum of contributions for pages that receive any."""
    return flow.step(ranks, f"{float(reset)}d + (1 - {float(reset)}d) * received")


def pagerank_links(
    links: DataFrame, iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET
) -> DataFrame:
    """Return ``(page, rank)`` for every target that is still ranked after the last iteration."""
    validate_parameters(iterations, reset)
    propagator = _build_rank_propagator(links)
    ranks = iterate(
        propagator.start(), partial(rank_update, propagator, reset=reset), iterations
    )
    return ranks.select("page", "rank")


def rank_trace(
    links: DataFrame, iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET
) -> DataFrame:
    """Return ``(iteration, n_ranked, total_rank)``: the page count and rank sum per iteration."""
    validate_parameters(iterations, reset)
    propagator = _build_rank_propagator(links)
    ranks, trace = propagator.start(), []
    for iteration in range(1, iterations + 1):
        ranks = materialize(rank_update(propagator, ranks, reset))
        totals = ranks.selectExpr(
            "count(*) AS n_ranked", "zeroifnull(sum(rank)) AS total_rank"
        )
        trace.append(totals.select(F.lit(iteration).alias("iteration"), "*"))
    return reduce(DataFrame.unionByName, trace)


def rank_contributions(
    links: DataFrame, iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET
) -> DataFrame:
    """Return the last iteration's contributions as ``(page, src, contribution, rank_share)``."""
    validate_parameters(iterations, reset)
    propagator = _build_rank_propagator(links)
    previous_ranks = iterate(
        propagator.start(),
        partial(rank_update, propagator, reset=reset),
        iterations - 1,
    )
    contributions = materialize(propagator.contributions(previous_ranks))
    totals = contributions.groupBy("page").agg(F.sum("contribution").alias("received"))
    return lookup(contributions, totals, "page", "left").selectExpr(
        "page", "src", "contribution", "contribution / received AS rank_share"
    )


def _build_rank_propagator(links: DataFrame) -> RankPropagator:
    edges = materialize(links).withColumn("n_links", F.lit(1))
    return RankPropagator(edges, seeds=edges.selectExpr("src AS page"))
