"""Test that shared-neighbour search keeps intermediate tables proportional to the link count."""

from collections import Counter

import pytest

from tallyrank.models.link_prediction import suggest_links
from tallyrank.operators.graph import shared_neighbours
from tallyrank.operators.graph.cocitation import related_pages
from tests import brute_force
from tests.builders import make_graph
from tests.comparison import assert_rows


@pytest.fixture
def ranked_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame passed to `top_per_group`."""
    top_per_group = shared_neighbours.top_per_group
    row_counts = []

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return top_per_group(df, *args)

    monkeypatch.setattr(shared_neighbours, "top_per_group", record_row_count)
    return row_counts


def test_suggestions_are_pruned_to_top_k_before_shuffle(spark, ranked_rows):
    pages = [f"p{i:02}" for i in range(60)]
    suggestions = suggest_links(
        make_graph(spark, dict.fromkeys(pages, []) | {"index": pages}), size=2
    )
    top_k = {
        page: [candidate for candidate in pages if candidate != page][:2]
        for page in pages
    }
    assert_rows(
        suggestions, [(page, n + 1, top_k[page][n]) for page in pages for n in (0, 1)]
    )
    assert max(ranked_rows) <= 2 * len(pages)


def test_suggestions_are_exact_when_page_pairs_exceed_block_size(spark, monkeypatch):
    limits = {
        "PAIRS_PER_BLOCK": 40,
        "NARROW_DEGREE": 8,
        "HUBS_PER_PAGE": 3,
        "TILE_SIDE": 10,
    }
    for limit, value in limits.items():
        monkeypatch.setattr(shared_neighbours, limit, value)
    links = brute_force.random_links(seed=11, n_pages=90, n_links=200)
    links["index"] = list(links)[20:]
    neighbours = brute_force.build_undirected_adjacency(links)
    targets = brute_force.build_adjacency(links)
    in_degree = Counter(target for linked in targets.values() for target in linked)
    expected = []
    for page in links:
        scores = Counter()
        for via in neighbours[page]:
            for candidate in neighbours[via] - targets[page] - {page}:
                scores[candidate] += (
                    len(neighbours[via]) ** -0.5 * (1 + in_degree[candidate]) ** 0.9
                )
        top_k = sorted(
            (-round(score, 9), candidate) for candidate, score in scores.items()
        )[:3]
        expected += [
            (page, position, candidate)
            for position, (_, candidate) in enumerate(top_k, start=1)
        ]
    assert_rows(
        suggest_links(make_graph(spark, links), size=3, popularity_weight=0.9), expected
    )


def test_pairs_cocited_only_once_are_dropped_before_shuffle(spark, ranked_rows):
    pages = [f"p{i:03}" for i in range(160)]
    links = {"narrow": pages[:60], "hub": pages[60:], "pair": pages[:2]}
    related_df = related_pages(make_graph(spark, dict.fromkeys(pages, []) | links))
    assert_rows(related_df, [("p000", 1, "p001", 2), ("p001", 1, "p000", 2)])
    assert ranked_rows[-1] == 2
