"""Neighbourhood metrics for each page. Duplicate links and self-links are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.graph.iteration import iterate, prepare_for_shuffle_reuse
from tallyrank.operators.graph.pages import (
    PageGraph,
    join_vertex_attributes,
    to_undirected,
)
from tallyrank.operators.graph.rank_flow import DEFAULT_ITERATIONS
from tallyrank.operators.ordering import most_frequent
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.operators.skew import HotKeys, lookup
from tallyrank.sources.scratch import materialize

# HyperLogLog with 2**11 registers has a standard error of 2.3%.
_REGISTER_BITS = 11

# Approximate memory cost of an edge with a sketch, relative to a plain edge.
_SKETCH_COST = 10


def page_triangles(graph: PageGraph) -> DataFrame:
    """Return ``(page_key, n_neighbours, n_triangles, clustering)``, treating edges as undirected.

    Each adjacency list holds only higher-degree neighbours, so with E edges it has at most sqrt(2E)
    entries, and very few for a hub. Each triangle is found once by intersecting the lists of its
    two lower-degree vertices, which avoids enumerating all pairs of a page's neighbours.
    """
    edges = materialize(to_undirected(graph.simple_edges))
    degrees = edges.groupBy(F.col("src").alias("page_key")).agg(
        F.count("*").alias("degree")
    )
    oriented_edges = materialize(
        join_vertex_attributes(edges, degrees)
        .where("src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)")
        .select("src", "dst")
    )
    adjacency_lists = oriented_edges.groupBy(F.col("src").alias("page_key")).agg(
        F.sort_array(F.collect_list("dst")).alias("above")
    )
    triangle_vertices = (
        join_vertex_attributes(oriented_edges, adjacency_lists)
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_above, dst_above)) AS apex"
        )
        .selectExpr("explode(array(src, dst, apex)) AS page_key")
    )
    triangles = triangle_vertices.groupBy("page_key").agg(
        F.count("*").alias("n_triangles")
    )
    metrics = graph.pages.join(degrees, "page_key", "left").join(
        triangles, "page_key", "left"
    )
    return metrics.fillna(0).selectExpr(
        "page_key",
        "degree AS n_neighbours",
        "n_triangles",
        "if(degree < 2, 0d, 2 * n_triangles / degree / (degree - 1)) AS clustering",
    )


def link_communities(
    graph: PageGraph, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Return ``(page_key, community, n_pages)`` using synchronous label propagation.

    In each iteration, every page takes the most frequent label among itself and its neighbours.
    """
    edges = prepare_for_shuffle_reuse(
        materialize(to_undirected(graph.simple_edges).union(_build_self_loops(graph)))
    )
    src_hot_keys = HotKeys(edges, "src")
    top_label = most_frequent("community", "count").alias("community")

    def propagate_labels(labels: DataFrame) -> DataFrame:
        neighbour_labels = src_hot_keys.join(
            edges, labels.selectExpr("page_key AS src", "community")
        )
        label_counts = neighbour_labels.groupBy("dst", "community").count()
        return label_counts.groupBy(F.expr("dst AS page_key")).agg(top_label)

    initial_labels = graph.pages.selectExpr("page_key", "page_key AS community")
    labels = materialize(iterate(initial_labels, propagate_labels, iterations))
    sizes = labels.groupBy("community").agg(F.count("*").alias("n_pages"))
    return lookup(labels, sizes, "community", "left").select(
        "page_key", "community", "n_pages"
    )


def approx_page_reach(graph: PageGraph, hops: int = 3) -> DataFrame:
    """Return ``(page_key, title, reach)``, estimating the page count within 0 to ``hops`` links.

    As in HyperANF, each page stores its reachable set as a fixed-size HyperLogLog sketch and
    merges in the sketches of its targets once per hop. Paths through hubs add no extra cost.
    """
    if hops < 1:
        raise ValueError(f"hops must be at least 1, not {hops}")
    links = prepare_for_shuffle_reuse(
        graph.simple_edges.union(_build_self_loops(graph))
    )
    dst_hot_keys = HotKeys(graph.edges, "dst")

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        target_sketches = dst_hot_keys.join(
            links, sketches.selectExpr("src AS dst", "sketch")
        )
        return target_sketches.groupBy("src").agg(
            F.hll_union_agg("sketch").alias("sketch")
        )

    one_hop = links.groupBy("src").agg(
        F.hll_sketch_agg("dst", _REGISTER_BITS).alias("sketch")
    )
    reach = iterate(one_hop, merge_sketches, hops - 1).selectExpr(
        "src AS page_key", "hll_sketch_estimate(sketch) AS reach"
    )
    with size_tasks_for_rows(links, cost=_SKETCH_COST):
        reach = materialize(reach)
    return graph.pages.select("page_key", "title").join(reach, "page_key")


def _build_self_loops(graph: PageGraph) -> DataFrame:
    return graph.pages.selectExpr("page_key AS src", "page_key AS dst")
