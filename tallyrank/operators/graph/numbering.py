"""Encode page keys as compact integers for algorithms that shuffle each edge many times."""

from pyspark.sql import DataFrame

from tallyrank.operators.graph.pages import PageGraph, join_vertex_attributes
from tallyrank.operators.ordering import with_row_numbers
from tallyrank.sources.scratch import Workspace


def assign_page_numbers(graph: PageGraph, workspace: Workspace) -> DataFrame:
    """Return ``(page_key, number)``, numbered consecutively from 0 in key order."""
    return with_row_numbers(graph.pages.select("page_key"), "page_key", workspace)


def encode_endpoints(edges: DataFrame, page_numbers: DataFrame) -> DataFrame:
    """Replace the page keys in ``src`` and ``dst`` with numbers from `assign_page_numbers`."""
    return _map_endpoints(edges, page_numbers, "page_key", "number")


def decode_endpoints(edges: DataFrame, page_numbers: DataFrame) -> DataFrame:
    """Restore the page keys in ``src`` and ``dst``, reversing `encode_endpoints`."""
    return _map_endpoints(edges, page_numbers, "number", "page_key")


def _map_endpoints(
    edges: DataFrame, page_numbers: DataFrame, from_col: str, to_col: str
) -> DataFrame:
    joined = join_vertex_attributes(
        edges, page_numbers.select(from_col, to_col), from_col
    ).drop("src", "dst")
    renames = {f"{endpoint}_{to_col}": endpoint for endpoint in ("src", "dst")}
    return joined.withColumnsRenamed(renames).select(*edges.columns)
