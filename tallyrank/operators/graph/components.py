"""Weakly and strongly connected components for graphs of any diameter."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.cycles import find_scc_leaders
from tallyrank.operators.graph.iteration import prepare_for_shuffle_reuse
from tallyrank.operators.graph.pages import (
    PageGraph,
    join_vertex_attributes,
    page_degrees,
    to_undirected,
)
from tallyrank.operators.skew import HotKeys, lookup
from tallyrank.sources.scratch import Workspace, materialize

_MERGE_RADIUS = 3


def connected_components(graph: PageGraph) -> DataFrame:
    """Return weakly connected components as ``(page_key, component, n_pages)``.

    Each phase merges every page into a randomly chosen nearby leader. This shrinks even a path
    graph to about a quarter of its size, so there are O(log n) phases and the first dominates.
    """
    with Workspace() as workspace:
        edges = workspace.store(to_undirected(graph.simple_edges))
        merges = []
        while not edges.isEmpty():
            merges.append(
                workspace.store(_find_nearby_leaders(edges, seed=len(merges)))
            )
            contracted = join_vertex_attributes(edges, merges[-1]).selectExpr(
                "src_leader src", "dst_leader dst"
            )
            edges = workspace.store(
                contracted.where("src != dst").distinct(), replacing=edges
            )

        singletons = graph.pages.selectExpr("page_key", "page_key AS leader")
        leaders = materialize(
            reduce(_resolve_merged_leaders, [*reversed(merges), singletons])
        )
    return _label_components(leaders).select("page_key", "component", "n_pages")


def strongly_connected_components(graph: PageGraph) -> DataFrame:
    """Return strongly connected components as ``(page_key, component, n_pages, is_trap)``.

    A trap is a rank sink: a component with at least one internal edge and no outgoing edges.
    """
    ids = materialize(_assign_vertex_ids(graph))
    edges = join_vertex_attributes(graph.simple_edges, ids).selectExpr(
        "src_id AS src", "dst_id AS dst"
    )
    leaders = materialize(
        ids.join(find_scc_leaders(edges), "id", "left").selectExpr(
            "page_key", "coalesce(leader, id) AS leader"
        )
    )
    trap_flags = (
        join_vertex_attributes(graph.edges, leaders)
        .groupBy(F.col("src_leader").alias("leader"))
        .agg(F.expr("bool_and(src_leader = dst_leader) AS is_trap"))
    )
    components = _label_components(leaders, trap_flags).fillna({"is_trap": False})
    return components.select("page_key", "component", "n_pages", "is_trap")


def _label_components(
    leaders: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Label each component in ``(page_key, leader)`` with its smallest page key and page count."""
    components = leaders.groupBy("leader").agg(
        F.min("page_key").alias("component"), F.count("*").alias("n_pages")
    )
    if attributes is not None:
        components = components.join(attributes, "leader", "left")
    return lookup(leaders, components, "leader", "left")


def _find_nearby_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(page_key, leader)``, picking the lowest-hash page within ``_MERGE_RADIUS`` hops."""
    src_hot_keys = HotKeys(edges, "src")
    with_loops = prepare_for_shuffle_reuse(
        edges.union(edges.selectExpr("src", "src AS dst").distinct())
    )
    min_hash_leader = F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    leaders = (
        with_loops.selectExpr("dst", "src AS leader")
        .groupBy("dst")
        .agg(min_hash_leader)
    )
    for _ in range(_MERGE_RADIUS - 1):
        candidates = src_hot_keys.join(
            with_loops, leaders.selectExpr("dst AS src", "leader")
        )
        leaders = candidates.groupBy("dst").agg(min_hash_leader)
    return leaders.selectExpr("dst AS page_key", "leader")


def _resolve_merged_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each leader from an earlier phase with the one it was later merged into, if any."""
    leader_mapping = later.selectExpr("page_key AS leader", "leader AS final")
    joined = lookup(earlier, leader_mapping, "leader", "left")
    return joined.selectExpr("page_key", "coalesce(final, leader) AS leader")


def _assign_vertex_ids(graph: PageGraph) -> DataFrame:
    """Return ``(page_key, id)``, ordered by descending degree bucket and then by hash.

    Putting high-degree pages first finds the giant component in the first pass. The pseudorandom
    order within a bucket lets labels propagate along a chain in jumps.
    """
    degree_bucket = F.expr("floor(log2(least(n_sources, n_targets) + 1))")
    ordered = page_degrees(graph).orderBy(degree_bucket.desc(), F.xxhash64("page_key"))
    return ordered.select("page_key", F.monotonically_increasing_id().alias("id"))
