"""Find the ends of arbitrarily long chains by pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.sources.scratch import Workspace

# Each round multiplies the distance covered by _JUMPS_PER_ROUND + 1.
_JUMPS_PER_ROUND = 3
_PROGRESS_EXPR = "struct(next IS NULL, last)"


def find_chain_ends(pointers: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(id, end, is_ring)`` for each ``(id, next)``. Non-null ``next`` must be unique.

    ``end`` is the last id of a chain or the smallest id of a cycle. Until all ends are resolved,
    each round either resolves a pointer or propagates a smaller id along a cycle.
    """
    chains = workspace.store(
        pointers.selectExpr("id", "next", "id AS last", "true AS changed")
    )
    while chains.selectExpr("bool_or(changed) AND count(next) > 0").first()[0]:
        advanced = chains.selectExpr(
            "id", "next", "last", f"{_PROGRESS_EXPR} AS earlier"
        )
        for _ in range(_JUMPS_PER_ROUND):
            advanced = _jump(advanced, chains)
        updated = advanced.selectExpr(
            "id", "next", "last", f"{_PROGRESS_EXPR} != earlier AS changed"
        )
        chains = workspace.store(updated, replacing=chains)
    return chains.selectExpr("id", "last AS end", "next IS NOT NULL AS is_ring")


def _jump(pointers: DataFrame, chains: DataFrame) -> DataFrame:
    """Advance each pointer by one jump. Resolved rows join on their own id to avoid key skew."""
    successors = chains.selectExpr("id AS target", "struct(next, last) AS ahead")
    last_expr = "if(ahead.next IS NULL, ahead.last, least(last, ahead.last))"
    return pointers.join(successors, F.expr("coalesce(next, id) = target")).selectExpr(
        "id",
        "if(next IS NULL, NULL, ahead.next) AS next",
        f"if(next IS NULL, last, {last_expr}) AS last",
        "earlier",
    )
