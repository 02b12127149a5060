"""Tests for iterative graph algorithms that use bucketed edge blocks to avoid shuffling edges."""

import pytest

from tallyrank.functions import edge_arrays
from tallyrank.operators.graph import convergence, cores, edge_blocks
from tallyrank.sources.scratch import Workspace
from tests import brute_force
from tests.builders import make_graph
from tests.comparison import assert_rows


@pytest.fixture(autouse=True)
def several_blocks(monkeypatch):
    monkeypatch.setattr(edge_blocks, "MIN_EDGES_PER_BLOCK", 10)


def test_iteration_does_not_shuffle_edges_or_converged_estimates(spark, capsys):
    cycle_df = spark.range(40).selectExpr(
        "id src", "explode(array(id + 1, id + 39)) AS dst"
    )
    edges_df = cycle_df.selectExpr("src", "dst % 40 AS dst")
    with Workspace() as workspace:
        blocks, n_blocks = edge_blocks.build_edge_blocks(edges_df, workspace)
        step_args = edge_arrays.lower_estimates, edge_arrays.MESSAGES_SCHEMA
        degrees_df = workspace.store(
            blocks.meet(
                spark.createDataFrame([], edge_arrays.MESSAGES_SCHEMA), *step_args
            )
        )
        next_messages_df = blocks.meet(degrees_df, *step_args)
        next_messages_df.explain()
        plan = capsys.readouterr().out
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
        assert_rows(
            next_messages_df.select("block", "kept"),
            [(block, True) for block in range(n_blocks)],
        )


def test_core_number_updates_propagate_across_all_blocks(spark):
    triangle_strip = {f"s{i}": [f"s{i + 1}", f"s{i + 2}"] for i in range(30)}
    clique = {f"k{i}": [f"k{j}" for j in range(i)] for i in range(5)}
    links = triangle_strip | clique | {"k0": ["s15"], "alone": []}
    adjacency = brute_force.build_undirected_adjacency(links)
    core_by_prefix = {"s": 2, "k": 4, "a": 0}
    expected = [
        (page, page, len(adjacency[page]), core_by_prefix[page[0]]) for page in links
    ]
    assert_rows(cores.core_numbers(make_graph(spark, links)), expected)


def test_pagerank_converges_using_array_messages_between_blocks(spark, calls_of):
    links = brute_force.random_links(seed=6, n_pages=200, n_links=900) | {"alone": []}
    iteration_outputs = calls_of(edge_blocks.Blocks, "meet")
    rank_rows = convergence.pagerank_converged(
        make_graph(spark, links), reset=0.5
    ).collect()
    ranks = {row.page_key: row.rank for row in rank_rows}
    assert ranks == pytest.approx(
        brute_force.solve_exact_pagerank(links, reset=0.5), rel=0.001
    )
    assert iteration_outputs and all(
        messages_df.columns == ["block", "kept", "arrays"]
        for messages_df in iteration_outputs
    )
