"""Queries that build the page graph and analyze its structure."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.jobs.ingest import store_page_graph, materialize_outlines
from tallyrank.operators.graph import (
    audits,
    cocitation,
    components,
    cores,
    distances,
    neighbourhoods,
    pages,
    redirects,
)
from tallyrank.plans import inputs
from tallyrank.sources.scratch import make_scratch_path


def page_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a page key and a 32-bit page ID to each article."""
    return pages.page_vertices(inputs.articles(spark, data_dir))


def build_page_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph of existing pages and return each page's degrees."""
    graph = store_page_graph(
        inputs.dump(spark, data_dir), make_scratch_path(spark, "page_graph")
    )
    return pages.page_degrees(graph).drop("n_targets", "n_sources")


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its source and target titles."""
    return pages.triplets(inputs.load_page_graph(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the graph before and after merging and pruning."""
    return audits.graph_stats(inputs.outlines(spark, data_dir))


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrelated titles and link targets whose 32-bit page IDs collide."""
    return audits.page_id_collisions(inputs.outlines(spark, data_dir))


def audit_title_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each title list entry as a match, a spelling mismatch or a missing page."""
    title_lists = inputs.title_lists(spark, data_dir)
    return audits.audit_title_lists(title_lists, inputs.articles(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing pages that articles link to, with how often each is linked."""
    return audits.wanted_pages(materialize_outlines(inputs.dump(spark, data_dir)))


def link_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return link spellings that match a page only after normalizing case and spaces."""
    return audits.link_spelling_variants(
        materialize_outlines(inputs.dump(spark, data_dir))
    )


def link_anchor_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anchor texts used in links to each page."""
    return audits.link_anchor_texts(inputs.articles(spark, data_dir))


def orphan_and_dead_end_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages with no links from other pages, or no links to other pages."""
    return audits.orphan_and_dead_end_pages(inputs.load_page_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution of the page graph."""
    return audits.degree_distribution(inputs.load_page_graph(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten pages most often co-cited with each page."""
    return cocitation.related_pages(inputs.load_page_graph(spark, data_dir))


def page_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local clustering around each page by counting triangles."""
    return neighbourhoods.page_triangles(inputs.load_page_graph(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked pages."""
    return neighbourhoods.link_communities(inputs.load_page_graph(spark, data_dir))


def approx_page_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of pages within three hops of each page."""
    return neighbourhoods.approx_page_reach(inputs.load_page_graph(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the page graph."""
    return components.connected_components(inputs.load_page_graph(spark, data_dir))


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and identify those that are rank sinks."""
    return components.strongly_connected_components(
        inputs.load_page_graph(spark, data_dir)
    )


def link_distance_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's shortest-path distance from the nearest listed university."""
    graph = inputs.load_page_graph(spark, data_dir)
    return distances.link_distance_from_list(
        graph, inputs.load_universities(spark, data_dir)
    )


def page_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core number of each page."""
    return cores.core_numbers(inputs.load_page_graph(spark, data_dir))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirects to their final targets and detect cycles and broken chains."""
    return redirects.resolve_redirects(inputs.articles(spark, data_dir))
