"""Multi-source shortest path distances from a list of pages, for graphs of any depth."""

from collections.abc import Iterator
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.pages import PageGraph, keep_listed
from tallyrank.operators.skew import HotKeys, lookup
from tallyrank.sources.scratch import Workspace

# Link graphs are shallow, so a search that exceeds this many steps is traversing long chains.
_SHALLOW_STEPS = 10

# Keep pruning dead ends while each pass removes more than this fraction of the edges.
_PEELING_THRESHOLD = 0.02


def link_distance_from_list(graph: PageGraph, titles: DataFrame) -> DataFrame:
    """Return ``(page_key, title, distance, nearest_title)``, with nulls for unreachable pages.

    Runs a breadth-first search from all listed pages at once. After ``_SHALLOW_STEPS`` steps, it
    continues over the unvisited pages, adding shortcuts from `_generate_shortcuts` that double in
    length each step. If a shortcut overestimates a distance, it is corrected when the shorter path
    is found, so the result is always exact.
    """
    seeds = keep_listed(graph.pages, titles).selectExpr(
        "page_key",
        "struct(0L AS distance, title AS nearest_title) AS best",
        "true AS is_fresh",
    )
    links = graph.simple_edges.selectExpr("*", "1L AS length")
    src_hot_keys = HotKeys(graph.edges, "src")
    with Workspace() as workspace:

        def search(
            visited: DataFrame, routes_by_step: Iterator[DataFrame]
        ) -> DataFrame:
            while not visited.where("is_fresh").isEmpty():
                if (routes := next(routes_by_step, None)) is None:
                    break
                visited = workspace.store(
                    _step(visited, routes, src_hot_keys), replacing=visited
                )
            return workspace.keep(visited)

        shallow_visited = search(workspace.store(seeds), repeat(links, _SHALLOW_STEPS))
        remaining_links = lookup(
            links, shallow_visited.selectExpr("page_key AS dst"), "dst", "left_anti"
        )
        deep_visited = search(
            shallow_visited.where("is_fresh"),
            _generate_expanding_routes(remaining_links, workspace),
        )
    visited = shallow_visited.where("NOT is_fresh").union(deep_visited)
    return graph.pages.join(visited, "page_key", "left").selectExpr(
        "page_key", "title", "int(best.distance) AS distance", "best.nearest_title"
    )


def _step(visited: DataFrame, routes: DataFrame, src_hot_keys: HotKeys) -> DataFrame:
    frontier = visited.where("is_fresh").selectExpr("page_key AS src", "best.*")
    candidates = src_hot_keys.join(routes, frontier).selectExpr(
        "dst", "struct(distance + length AS distance, nearest_title)", "NULL"
    )
    return (
        visited.selectExpr("page_key", "best", "best AS known")
        .union(candidates)
        .groupBy("page_key")
        .agg(
            F.expr("min(best) AS best"),
            F.expr("NOT min(best) <=> min(known) AS is_fresh"),
        )
    )


def _generate_expanding_routes(
    links: DataFrame, workspace: Workspace
) -> Iterator[DataFrame]:
    routes = links = workspace.store(links)
    for shortcuts in _generate_shortcuts(links, workspace):
        yield (
            routes := workspace.store(routes.unionByName(shortcuts), replacing=routes)
        )
    yield from repeat(routes)


def _generate_shortcuts(edges: DataFrame, workspace: Workspace) -> Iterator[DataFrame]:
    """Yield ``(src, dst, length)`` for walks of 2, 4, 8, ... links, at most one per edge.

    Each edge gets one successor edge that neither backtracks nor leads to a dead end, so walks
    follow both unidirectional and bidirectional chains. Walks are extended by pointer doubling.
    """
    n_edges = edges.count()
    walks = workspace.store(_find_successor_edges(edges))
    while (n_walks := walks.count()) < (1 - _PEELING_THRESHOLD) * n_edges:
        n_edges = n_walks
        walks = workspace.store(_find_successor_edges(walks.select("start.*")), walks)
    for exponent in range(1, n_walks.bit_length()):
        successors = walks.selectExpr("start AS ahead", "ahead AS further")
        doubled = lookup(walks, successors, "ahead").selectExpr(
            "start", "further AS ahead"
        )
        walks = workspace.store(doubled, replacing=walks)
        yield walks.selectExpr(
            "start.src", "ahead.src AS dst", f"{2**exponent}L AS length"
        )


def _find_successor_edges(edges: DataFrame) -> DataFrame:
    """Return ``(start, ahead)`` for each edge that has a non-backtracking successor."""
    out_neighbours = edges.groupBy("src").agg(
        F.min("dst").alias("one"), F.max("dst").alias("other")
    )
    walks = lookup(
        edges, out_neighbours.withColumnRenamed("src", "dst"), "dst"
    ).selectExpr(
        "struct(src, dst) AS start",
        "struct(dst AS src, if(one = src, other, one) AS dst) AS ahead",
    )
    return walks.where("ahead.dst != start.src")
