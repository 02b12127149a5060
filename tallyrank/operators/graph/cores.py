"""K-core decomposition of the page graph."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import edge_arrays
from tallyrank.operators.graph.chains import find_chain_ends
from tallyrank.operators.graph.edge_blocks import build_edge_blocks
from tallyrank.operators.graph.iteration import ITERATIONS_PER_PLAN, iterate
from tallyrank.operators.graph.numbering import encode_endpoints, assign_page_numbers
from tallyrank.operators.graph.pages import PageGraph, to_undirected
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import Workspace, materialize


def core_numbers(graph: PageGraph) -> DataFrame:
    """Return ``(page_key, title, n_neighbours, core_number)``, treating edges as undirected.

    The core number is the largest k for which the page belongs to a subgraph of minimum degree k.
    Trees are pruned first, whole chains at a time, and their pages get core number 1. Other
    estimates start at the page's degree and decrease to the exact value (Lü et al., 2016).
    """
    with Workspace() as workspace, size_tasks_for_rows(graph.edges):
        page_numbers = assign_page_numbers(graph, workspace)
        edges = workspace.store(
            to_undirected(encode_endpoints(graph.simple_edges, page_numbers))
        )
        degrees = workspace.store(edges.groupBy(F.col("src").alias("number")).count())
        cores = _converge_core_estimates(_prune_trees(edges, workspace), workspace)
        metrics = page_numbers.join(degrees, "number", "left").join(
            cores, "number", "left"
        )
        pages_with_metrics = graph.pages.join(metrics, "page_key")
        return materialize(
            pages_with_metrics.selectExpr(
                "page_key",
                "title",
                "zeroifnull(count) AS n_neighbours",
                "int(coalesce(estimate, least(n_neighbours, 1))) AS core_number",
            )
        )


def _prune_trees(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Remove chains that end in a leaf until none remain. Each round halves the leaf count."""
    while True:
        with Workspace() as scratch:
            agg_exprs = "count(*) AS degree", "min(src) AS one", "max(src) AS other"
            pages = scratch.store(
                edges.groupBy("dst").agg(*map(F.expr, agg_exprs)).where("degree <= 2")
            )
            if pages.where("degree = 1").isEmpty():
                return edges
            steps = scratch.store(
                lookup(edges, pages, "dst").selectExpr(
                    "struct(src, dst) AS id",
                    "struct(dst AS src, if(one = src, other, one) AS dst) AS onward",
                    "degree",
                )
            )
            pointers = steps.join(
                steps.selectExpr("id AS onward", "id AS next"), "onward", "left"
            )
            chain_ends = find_chain_ends(
                pointers.selectExpr("id", "if(degree = 2, next, NULL) AS next"), scratch
            )
            leaf_edges = steps.where("degree = 1").selectExpr("id AS end")
            dangling = lookup(chain_ends, leaf_edges, "end", "left_semi").select("id.*")
            remaining_edges = edges.join(
                to_undirected(dangling), ["src", "dst"], "left_anti"
            )
            edges = workspace.store(remaining_edges, replacing=edges)


def _converge_core_estimates(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the h-index iteration to convergence and return ``(number, estimate)``.

    Each estimate is the largest h such that h neighbours have an estimate of at least h. Edges are
    not reshuffled and only decreased estimates are propagated, so the many late rounds with few
    updates are cheap.
    """
    blocks, n_blocks = build_edge_blocks(edges, workspace)
    step = partial(
        blocks.meet,
        function=edge_arrays.lower_estimates,
        schema=edge_arrays.MESSAGES_SCHEMA,
    )
    messages = edges.sparkSession.createDataFrame(
        [], edge_arrays.MESSAGES_SCHEMA
    ).limit(0)
    while True:
        messages = workspace.store(
            iterate(messages, step, ITERATIONS_PER_PLAN), replacing=messages
        )
        if messages.where("NOT kept").isEmpty():
            unpack_estimates = partial(edge_arrays.list_estimates, n_blocks=n_blocks)
            return messages.mapInArrow(
                unpack_estimates, "number bigint, estimate bigint"
            )
