"""Find related pages by co-citation."""

from pyspark.sql import DataFrame

from tallyrank.operators.graph.numbering import (
    decode_endpoints,
    encode_endpoints,
    assign_page_numbers,
)
from tallyrank.operators.graph.pages import PageGraph
from tallyrank.operators.graph.shared_neighbours import find_most_similar_pages
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.sources.scratch import Workspace


def related_pages(graph: PageGraph, size: int = 10, min_shared: int = 2) -> DataFrame:
    """Return each page's most co-cited pages as ``(page_key, place, related_key, n_shared)``."""
    with Workspace() as workspace, size_tasks_for_rows(graph.edges):
        page_numbers = workspace.keep(assign_page_numbers(graph, workspace))
        citations = workspace.store(
            encode_endpoints(graph.simple_edges, page_numbers).toDF("via", "page")
        )
        similar = find_most_similar_pages(citations, size, min_score=min_shared)
    return decode_endpoints(
        similar.toDF("src", "place", "dst", "score"), page_numbers
    ).selectExpr(
        "src AS page_key", "place", "dst AS related_key", "bigint(score) AS n_shared"
    )
