"""Graph PageRank that iterates to convergence with a guaranteed relative error bound."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.errors import NotConvergedError
from tallyrank.functions import edge_arrays
from tallyrank.operators.blocks import Blocks
from tallyrank.operators.graph.edge_blocks import build_edge_blocks
from tallyrank.operators.graph.iteration import ITERATIONS_PER_PLAN
from tallyrank.operators.graph.numbering import encode_endpoints, assign_page_numbers
from tallyrank.operators.graph.page_rank import finalize_ranks
from tallyrank.operators.graph.pages import PageGraph
from tallyrank.operators.graph.rank_flow import DEFAULT_RESET
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.sources.scratch import Workspace

# Number of iterations between convergence checks.
_ITERATIONS_PER_BLOCK = ITERATIONS_PER_PLAN


def pagerank_converged(
    graph: PageGraph,
    tolerance: float = 0.001,
    reset: float = DEFAULT_RESET,
    max_iterations: int = 500,
) -> DataFrame:
    """Return ``(page_key, title, rank)`` with each rank's relative error within ``tolerance``.

    Starting from 0, ranks increase monotonically, and the limit is the sum of the deltas from each
    block of iterations. A block's deltas are the previous block's, propagated along the edges and
    damped. Iteration stops once `_compute_relative_error_bound` shows all pages have converged.
    """
    if not (0 < reset <= 1 and tolerance > 0):
        raise ValueError(
            "settling needs a positive tolerance and a reset above 0 and at most 1"
        )
    decay = (1 - reset) ** (_ITERATIONS_PER_BLOCK - 0.5)
    with Workspace() as workspace, size_tasks_for_rows(graph.edges):
        page_numbers = assign_page_numbers(graph, workspace)
        edges = workspace.store(encode_endpoints(graph.edges, page_numbers))
        propagate = partial(
            _propagate_ranks,
            *build_edge_blocks(edges, workspace),
            page_numbers.count(),
            1 - reset,
        )
        pages = page_numbers.selectExpr("bigint(number) AS page")
        received = propagate(
            pages.selectExpr("page", "0d AS rank").limit(0),
            _ITERATIONS_PER_BLOCK - 1,
            reset,
        )
        initial_ranks = pages.join(received, "page", "left").withColumn(
            "rank", F.zeroifnull("rank") + reset
        )
        state = workspace.store(
            initial_ranks.selectExpr("*", "rank AS first", "rank AS total")
        )
        for _ in range(1, max_iterations // _ITERATIONS_PER_BLOCK):
            deltas = propagate(state.select("page", "rank"), _ITERATIONS_PER_BLOCK)
            previous_state = state.selectExpr(
                "page", "first", "total", "rank AS previous"
            )
            joined = previous_state.join(deltas, "page", "left").fillna({"rank": 0.0})
            state = workspace.store(
                joined.withColumn("total", F.expr("total + rank")), state
            )
            # Rescaling can increase a relative error of s to s / (1 - s).
            if _compute_relative_error_bound(state, decay) <= 1 - 1 / (1 + tolerance):
                totals = state.selectExpr("page AS number", "total").join(
                    page_numbers, "number"
                )
                return finalize_ranks(
                    graph, totals.selectExpr("page_key AS page", "total AS rank")
                )
    raise NotConvergedError(f"ranks have not settled after {max_iterations} iterations")


def _propagate_ranks(
    edges: Blocks,
    n_blocks: int,
    n_pages: int,
    damping: float,
    ranks: DataFrame,
    times: int,
    added: float = 0.0,
) -> DataFrame:
    """Propagate ranks for ``times`` iterations and return the received sums as ``(page, rank)``.

    Every rank is incremented by ``added`` before each iteration. Between iterations, ranks are
    shuffled as packed arrays of sums.
    """
    block_size = n_pages // n_blocks + 1
    step = partial(
        edge_arrays.pass_ranks, n_places=block_size, damping=damping, added=added
    )
    messages = ranks.mapInArrow(
        partial(edge_arrays.pack_ranks, n_blocks=n_blocks), edge_arrays.MESSAGES_SCHEMA
    )
    for _ in range(times):
        messages = edges.meet(
            messages,
            lambda block, incoming: step(block, incoming),
            edge_arrays.MESSAGES_SCHEMA,
        )
    return messages.groupBy("block").applyInArrow(
        lambda incoming: edge_arrays.unpack_ranks(incoming, block_size, n_blocks),
        "page bigint, rank double",
    )


def _compute_relative_error_bound(state: DataFrame, decay: float) -> float:
    """Return an upper bound on any page's remaining rank error, relative to its limit.

    Suppose every page's latest delta is at most ``decay`` times its previous delta plus ``excess``
    times its first. Propagation preserves that inequality, and summing it over all later blocks
    bounds the remainder by (decay * latest_delta + excess * limit) / (1 - decay). Unlike a
    threshold on the delta alone, this holds for any decay below 1 and for hubs of any size.
    """
    max_relative_delta, excess = state.selectExpr(
        "zeroifnull(max(rank / total))",
        f"greatest(0d, max((rank - {decay}d * previous) / first))",
    ).first()
    return (decay * max_relative_delta + excess) / (1 - decay)
