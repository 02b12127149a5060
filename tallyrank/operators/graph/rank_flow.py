"""Rank propagation along edges, shared by all PageRank variants."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.iteration import iterate, prepare_for_shuffle_reuse
from tallyrank.operators.skew import HotKeys
from tallyrank.sources.scratch import Workspace, materialize

# Default iteration count and reset probability (1 - damping factor).
DEFAULT_ITERATIONS = 5
DEFAULT_RESET = 0.15


def validate_parameters(
    iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET
) -> None:
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    if not 0 <= reset <= 1:
        raise ValueError(f"reset must lie between 0 and 1, not {reset}")


class RankPropagator:
    """Propagates ranks from ``(page)`` seeds along materialized ``(src, dst, n_links)`` edges.

    Ranks have the schema ``(page, rank, out_links)``. Including the out-degree avoids joining it
    onto the larger edge table. Pages with a high out-degree are salted across several tasks, and
    contributions to pages with a high in-degree are partially aggregated before the shuffle.
    """

    def __init__(self, edges: DataFrame, seeds: DataFrame):
        self._pages = materialize(
            edges.selectExpr("src AS page", "n_links AS out_links", "0d AS seed")
            .union(seeds.selectExpr("page", "0L", "1d"))
            .groupBy("page")
            .agg(F.expr("sum(out_links) AS out_links"), F.expr("max(seed) AS seed"))
        )
        self._sources = HotKeys(
            self._pages.withColumnRenamed("page", "src"), "src", "out_links"
        )
        self._edges = self._sources.salted(prepare_for_shuffle_reuse(edges))

    def bucket_edges(self, workspace: Workspace) -> None:
        """Bucket the edges by source, so a loop running many queries shuffles them only once."""
        self._edges = workspace.store(self._edges, bucket_by=self._sources.join_key)

    def start(self, rank: float = 1.0) -> DataFrame:
        """Return the initial ranks: ``rank`` for seeds and 0 for other pages."""
        return self._pages.selectExpr(
            "page", f"seed * {float(rank)}d AS rank", "out_links"
        )

    def contributions(self, ranks: DataFrame) -> DataFrame:
        """Return ``(page, src, contribution)`` for each edge whose source has a positive rank."""
        active_sources = ranks.where("rank > 0 AND out_links > 0")
        shares = active_sources.selectExpr("page AS src", "rank / out_links AS share")
        joined = self._edges.join(self._sources.copied(shares), self._sources.join_key)
        return joined.selectExpr(
            "dst AS page", "src", "share * n_links AS contribution"
        )

    def step(self, ranks: DataFrame, formula: str) -> DataFrame:
        """Run one iteration, dropping pages for which the SQL ``formula`` evaluates to null.

        The formula may reference ``seed``, which is 1 or 0, and ``received``, the sum of the page's
        incoming contributions or null if there are none.
        """
        # Union in the page attributes so they share the shuffle that sums the contributions.
        totals = (
            self.contributions(ranks)
            .selectExpr("page", "0L AS out_links", "0d AS seed", "contribution")
            .union(self._pages.selectExpr("*", "NULL"))
            .groupBy("page")
            .agg(
                F.expr("sum(contribution) AS received"),
                F.expr("max(out_links) AS out_links"),
                F.expr("max(seed) AS seed"),
            )
        )
        return totals.selectExpr("page", f"{formula} AS rank", "out_links").dropna(
            subset="rank"
        )

    def damped_step(self, reset: float) -> Callable[[DataFrame], DataFrame]:
        """Return a damped step function that gives seeds ``reset`` even without incoming links."""
        formula = (
            f"{float(reset)}d * seed + (1 - {float(reset)}d) * zeroifnull(received)"
        )
        return partial(self.step, formula=formula)


def compute_damped_ranks(
    edges: DataFrame, seeds: DataFrame, iterations: int, reset: float
) -> DataFrame:
    """Return unnormalized ``(page, rank)`` for the seeds (initial rank 1) and reachable pages."""
    validate_parameters(iterations, reset)
    propagator = RankPropagator(edges, seeds)
    return iterate(
        propagator.start(), propagator.damped_step(reset), iterations
    ).select("page", "rank")


def scale_to_row_count(scores: DataFrame, *columns: str) -> DataFrame:
    """Normalize each column to sum to the row count. All-zero columns are left unchanged."""
    scores = materialize(scores)
    means = scores.agg(*(F.avg(name) for name in columns)).first()
    return scores.withColumns(
        {
            name: F.col(name) / (mean or 1.0)
            for name, mean in zip(columns, means, strict=True)
        }
    )
