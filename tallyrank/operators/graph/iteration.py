"""Batch iterative joins against the same edges into a small number of Spark plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyrank.sources.scratch import Workspace

# Spark reuses the edge shuffle within a plan, but planning slows down as the plan grows.
ITERATIONS_PER_PLAN = 8


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    """Apply ``step`` repeatedly, periodically materializing the state to truncate its lineage."""
    stored = None
    with Workspace() as workspace:
        for iteration in range(iterations):
            if iteration and iteration % ITERATIONS_PER_PLAN == 0:
                state = stored = workspace.store(state, replacing=stored)
            state = step(state)
        workspace.keep(stored)
    return state


def prepare_for_shuffle_reuse(edges: DataFrame) -> DataFrame:
    """Add explicit not-null filters so that all iterations in a plan share one edge shuffle.

    Spark reuses only identical shuffles, and would infer these filters for some iterations only.
    """
    return edges.where("src IS NOT NULL AND dst IS NOT NULL")
