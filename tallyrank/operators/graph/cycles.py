"""Strongly connected components of a graph with integer vertex ids.

Three steps repeat until no edges remain. Trimming removes sources and sinks. Contraction replaces
each directed chain with a single edge. Once those two remove few edges, a forward-backward search
finds some components and splits the remaining graph into independent subgraphs.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.chains import find_chain_ends
from tallyrank.operators.graph.iteration import prepare_for_shuffle_reuse
from tallyrank.operators.graph.pages import join_vertex_attributes
from tallyrank.operators.skew import HotKeys, lookup
from tallyrank.sources.scratch import Workspace, materialize

# Repeat trimming and contraction while they retain at most this fraction of the edges.
_REPEAT_THRESHOLD = 0.7
_STEPS_PER_JUMP = 2


def find_scc_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(id, leader)`` for ``(src, dst)`` edges. Omitted vertices are their own leaders."""
    with Workspace() as workspace:
        edges = workspace.store(edges)
        leader_dfs = [edges.selectExpr("src AS id", "src AS leader").limit(0)]
        contracted_chains = []
        while n_edges := edges.count():
            edges = workspace.store(_trimmed(edges), replacing=edges)
            chains = _find_chains(edges, workspace)
            if not chains.isEmpty():
                contracted_chains.append(chains)
                edges = workspace.store(
                    _contract_chains(edges, chains), replacing=edges
                )
            if edges.count() > _REPEAT_THRESHOLD * n_edges:
                labels = _propagate_min_labels(edges, workspace)
                leader_dfs.append(
                    labels.where("ancestor = descendant").select("id", "ancestor")
                )
                edges = workspace.store(
                    _filter_edges_by_labels(edges, labels), replacing=edges
                )

        leaders = reduce(DataFrame.union, leader_dfs)
        for chains in reversed(contracted_chains):
            leaders = leaders.union(
                workspace.store(_assign_chain_leaders(chains, leaders))
            )
        return materialize(leaders)


def _compute_vertex_degrees(edges: DataFrame) -> DataFrame:
    """Return in- and out-degrees, with one predecessor (``before``) and successor (``after``)."""
    endpoints = edges.selectExpr(
        "stack(2, src, NULL, dst, dst, src, NULL) AS (id, before, after)"
    )
    agg_exprs = (
        "count(before) n_in",
        "count(after) n_out",
        "min(before) before",
        "min(after) after",
    )
    return endpoints.groupBy("id").agg(*map(F.expr, agg_exprs))


def _trimmed(edges: DataFrame) -> DataFrame:
    internal_vertices = (
        _compute_vertex_degrees(edges).where("n_in > 0 AND n_out > 0").select("id")
    )
    return join_vertex_attributes(edges, internal_vertices, key="id").select(
        "src", "dst"
    )


def _find_chains(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(id, src, dst)``, mapping each chain vertex to the edge that replaces its chain.

    Chain vertices have in- and out-degree 1. A cycle of them becomes a self-loop at its smallest id.
    """
    with Workspace() as scratch:
        chain_vertices = scratch.store(
            _compute_vertex_degrees(edges)
            .where("n_in = 1 AND n_out = 1")
            .drop("n_in", "n_out")
        )
        successors = chain_vertices.selectExpr(
            "before AS id", "id AS after", "id AS next"
        )
        chain_ends = find_chain_ends(
            chain_vertices.join(successors, ["id", "after"], "left"), scratch
        )
        # XORing a chain's ids with their predecessors cancels all but its end and its source.
        contracted_edges = (
            chain_ends.join(chain_vertices, "id")
            .groupBy("end")
            .agg(
                F.expr("bit_xor(before ^ id) ^ end AS src"),
                F.expr("min(if(is_ring, end, after)) FILTER (WHERE id = end) AS dst"),
            )
        )
        return workspace.store(
            lookup(chain_ends, contracted_edges, "end").select("id", "src", "dst")
        )


def _contract_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    non_chain_edges = edges
    for endpoint in ("src", "dst"):
        chain_vertices = chains.select(F.col("id").alias(endpoint))
        non_chain_edges = HotKeys(edges, endpoint).join(
            non_chain_edges, chain_vertices, "left_anti"
        )
    return (
        chains.select("src", "dst")
        .unionByName(non_chain_edges)
        .where("src != dst")
        .distinct()
    )


def _assign_chain_leaders(chains: DataFrame, leaders: DataFrame) -> DataFrame:
    """Assign a chain's vertices to a component if both of its endpoints belong to it."""
    resolved = chains
    for endpoint in ("src", "dst"):
        resolved = HotKeys(chains, endpoint).join(
            resolved, leaders.toDF(endpoint, "leader"), "left"
        )
        resolved = resolved.withColumn(endpoint, F.coalesce("leader", endpoint)).drop(
            "leader"
        )
    return resolved.where("src = dst").select("id", "src")


def _filter_edges_by_labels(edges: DataFrame, marks: DataFrame) -> DataFrame:
    """Keep edges between unresolved vertices that share both labels.

    Vertices in a component share both labels, and are resolved when ancestor equals descendant.
    """
    labelled_edges = join_vertex_attributes(
        edges, marks.where("ancestor != descendant"), key="id"
    )
    labels_match = "src_ancestor = dst_ancestor AND src_descendant = dst_descendant"
    return labelled_edges.where(labels_match).select("src", "dst")


def _propagate_min_labels(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each vertex's smallest ancestor and descendant as ``(id, ancestor, descendant)``.

    The forward and backward searches run together on graph copies with even and odd ids.
    """
    combined_edges = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    with Workspace() as scratch:
        labels = _smallest_ancestors(
            prepare_for_shuffle_reuse(scratch.store(combined_edges)), scratch
        )
        label_pairs = labels.groupBy(F.expr("node DIV 2 AS id")).agg(
            F.expr("min(label DIV 2) FILTER (WHERE node % 2 = 0) AS ancestor"),
            F.expr("min(label DIV 2) FILTER (WHERE node % 2 = 1) AS descendant"),
        )
        return workspace.store(label_pairs)


def _smallest_ancestors(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each node's smallest ancestor as ``(node, label)``. Only changed labels propagate."""
    src_hot_keys = HotKeys(edges, "src")
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    labels = nodes.selectExpr("node", "node AS label", "true AS changed")
    stored = None
    while True:
        for _ in range(_STEPS_PER_JUMP):
            candidates = src_hot_keys.join(
                edges, labels.where("changed").selectExpr("node AS src", "label")
            )
            labels = (
                labels.selectExpr("node", "label", "label AS held")
                .union(candidates.selectExpr("dst", "label", "NULL"))
                .groupBy("node")
                .agg(
                    F.expr("min(label) AS label"),
                    F.expr("min(label) < min(held) AS changed"),
                )
            )
        stored = workspace.store(labels, replacing=stored)
        if stored.where("changed").isEmpty():
            return stored
        # Pointer jumping: reachability is transitive, so each node can take its ancestor's label.
        jumped = lookup(
            stored, stored.selectExpr("node AS label", "label AS further"), "label"
        )
        changed_expr = "changed OR further < label AS changed"
        labels = jumped.selectExpr("node", "further AS label", changed_expr)
