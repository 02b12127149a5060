"""Check graph algorithms against brute force on hubs, long chains, cycles and disconnected graphs."""

import itertools
import random
from collections import Counter

import pytest

from tallyrank.operators.articles.records import project_articles
from tallyrank.operators.graph import (
    chains,
    cocitation,
    components,
    cores,
    cycles,
    neighbourhoods,
    redirects,
    shared_neighbours,
)
from tallyrank.operators.graph import distances as distance_search
from tests import brute_force
from tests.brute_force import make_chain, compute_distances, random_links
from tests.builders import (
    make_dump_df,
    make_graph,
    make_article_record,
    make_redirect_record,
    make_titles_df,
)
from tests.comparison import assert_rows

COMPLEX_GRAPH = {
    **random_links(seed=2, n_pages=80, n_links=150),
    **make_chain("in", 150, last=("p0", "ring0")),
    **make_chain("ring", 120, last=("ring0",)),
    **make_chain("island", 4, last=("island1", "missing")),
    **{f"step{i}": [f"step{i ^ 1}", f"step{i + 2}"] for i in range(12)},
    "mirror": ["mirror", "mirror", "missing"],
    "alone": [],
}


def expected_strong_components(links):
    adjacency = brute_force.build_adjacency(links)
    reachable = {page: set(compute_distances(adjacency, page)) for page in links}
    for page in links:
        component = {other for other in reachable[page] if page in reachable[other]}
        has_edge = len(component) > 1 or page in links[page]
        yield page, min(component), len(component), has_edge and reachable[
            page
        ] == component


def expected_distances(links, sources):
    adjacency = brute_force.build_adjacency(links)
    distances = {source: compute_distances(adjacency, source) for source in sources}
    for page in links:
        candidates = [
            (distances[source][page], source)
            for source in sources
            if page in distances[source]
        ]
        yield page, page, *min(candidates, default=(None, None))


def expected_related_pages(links, size):
    cocitation_counts = Counter(
        pair
        for targets in brute_force.build_adjacency(links).values()
        for pair in itertools.permutations(targets, 2)
    )
    sorted_pairs = sorted(
        (page, -count, other)
        for (page, other), count in cocitation_counts.items()
        if count > 1
    )
    for page, related in itertools.groupby(sorted_pairs, lambda entry: entry[0]):
        for rank, (_, negated_count, other) in enumerate(
            itertools.islice(related, size), start=1
        ):
            yield page, rank, other, -negated_count


@pytest.fixture(params=["small", pytest.param("large", marks=pytest.mark.exhaustive)])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_connected_components(spark, either_plan):
    adjacency = brute_force.build_undirected_adjacency(COMPLEX_GRAPH)
    component_by_page = {
        page: compute_distances(adjacency, page) for page in COMPLEX_GRAPH
    }
    expected = [
        (page, min(component), len(component))
        for page, component in component_by_page.items()
    ]
    assert_rows(
        components.connected_components(make_graph(spark, COMPLEX_GRAPH)), expected
    )


def test_strongly_connected_components(spark, either_plan):
    result_df = components.strongly_connected_components(
        make_graph(spark, COMPLEX_GRAPH)
    )
    assert_rows(result_df, expected_strong_components(COMPLEX_GRAPH))


def make_comb_graph(length):
    """Build a chain where each page also links to a leaf that sorts before the next page."""
    spine = {
        page: [*targets, f"a{page}"]
        for page, targets in make_chain("c", length, ("p0",)).items()
    }
    return spine | {f"a{page}": [] for page in spine}


def test_strongly_connected_components_on_sparse_random_graph(spark):
    links = random_links(seed=7, n_pages=400, n_links=620)
    result_df = components.strongly_connected_components(make_graph(spark, links))
    assert_rows(result_df, expected_strong_components(links))


def test_long_chains_and_cycles_are_contracted_instead_of_searched(spark, calls_of):
    trim_calls = calls_of(cycles, "_trimmed")
    jump_calls = calls_of(chains, "_jump")
    search_calls = calls_of(cycles, "_smallest_ancestors")
    attached_cycle = make_chain("p", 3000, last=("p0",))
    isolated_cycle = make_chain("r", 2000, last=("r0",))
    graph = make_graph(spark, make_comb_graph(5000) | attached_cycle | isolated_cycle)
    expected = [(page, page, 1, False) for page in make_comb_graph(5000)]
    for cycle in (attached_cycle, isolated_cycle):
        expected += [(page, min(cycle), len(cycle), True) for page in cycle]
    assert_rows(components.strongly_connected_components(graph), expected)
    assert len(trim_calls) <= 3 and len(jump_calls) <= 30 and not search_calls


def test_core_numbers(spark, either_plan):
    clique = {f"k{i}": [f"k{j}" for j in range(i)] for i in range(7)}
    tree = {f"t{i}": [f"t{(i - 1) // 2}"] for i in range(20)}
    links = (
        COMPLEX_GRAPH
        | clique
        | tree
        | make_chain("tail", 900, last=("k0",))
        | make_chain("lone", 2)
    )
    adjacency = brute_force.build_undirected_adjacency(links)
    expected = []
    remaining, core_number = set(links), 0
    while remaining:
        page = min(remaining, key=lambda page: len(adjacency[page] & remaining))
        core_number = max(core_number, len(adjacency[page] & remaining))
        expected.append((page, page, len(adjacency[page]), core_number))
        remaining.remove(page)
    assert_rows(cores.core_numbers(make_graph(spark, links)), expected)


def test_distances_are_unbounded_and_ties_break_by_smallest_title(spark, either_plan):
    bidirectional_chain = {f"w{i}": [f"w{i - 1}", f"w{i + 1}"] for i in range(61)}
    links = {**COMPLEX_GRAPH, **bidirectional_chain}
    sources = ["in0", "p5", "p50", "w0", "w60", "alone"]
    titles_df = make_titles_df(spark, [*sources, "p5", "P7", None])
    result_df = distance_search.link_distance_from_list(
        make_graph(spark, links), titles_df
    )
    assert_rows(result_df, expected_distances(links, sources))


def test_distance_search_on_long_comb_graph_takes_few_steps(spark, calls_of):
    step_calls = calls_of(distance_search, "_step")
    links = random_links(seed=1, n_pages=500, n_links=3000) | make_comb_graph(5000)
    graph = make_graph(spark, links)
    titles_df = make_titles_df(spark, ["c0"])
    result_df = distance_search.link_distance_from_list(graph, titles_df)
    assert_rows(result_df, expected_distances(links, ["c0"]))
    assert len(step_calls) <= 36


def test_resolve_redirects_handles_long_chains_and_cycles(spark):
    redirect_targets = {
        **make_chain("r", 70, last=("Home",)),
        **make_chain("ring", 5, last=("ring0",)),
        **make_chain("into", 9, last=("ring2",)),
        **make_chain("lost", 3, last=("No Where",)),
    }
    lines = [
        make_redirect_record(1, page, target)
        for page, (target,) in redirect_targets.items()
    ]
    articles_df = project_articles(
        make_dump_df(spark, [make_article_record(0, "Home"), *lines])
    )
    result_df = redirects.resolve_redirects(articles_df)
    expected = [
        *((f"r{i}", "resolved", "home", 70 - i) for i in range(70)),
        *((f"lost{i}", "broken", "nowhere", 3 - i) for i in range(3)),
        *(
            (page, "loop", None, None)
            for page in redirect_targets
            if page.startswith(("ring", "into"))
        ),
    ]
    assert_rows(result_df.drop("title"), expected)


@pytest.mark.parametrize("seed", [1, pytest.param(2, marks=pytest.mark.exhaustive)])
def test_related_pages_are_exact_when_hub_limit_is_exceeded(
    spark, monkeypatch, as_if_large, seed
):
    for name, value in {
        "NARROW_DEGREE": 4,
        "HUBS_PER_PAGE": 5,
        "TILE_SIDE": 12,
    }.items():
        monkeypatch.setattr(shared_neighbours, name, value)
    links = random_links(seed, n_pages=90, n_links=350)
    rng = random.Random(seed)
    hubs = {
        f"hub{i}": rng.sample(list(links), size)
        for i, size in enumerate([90, 90, 70, 50, 40, 30, 20, 17])
    }
    result_df = cocitation.related_pages(make_graph(spark, links | hubs), size=3)
    assert_rows(result_df, expected_related_pages(links | hubs, size=3))


def test_join_inputs_for_overlapping_hubs_are_linear_in_link_count(spark, monkeypatch):
    rng = random.Random(4)
    pages = [f"p{i}" for i in range(1000)]
    row_counts = []
    hubs = {f"hub{i}": rng.sample(pages, 500) for i in range(20)}
    original_lookup = shared_neighbours.lookup

    def lookup_spy(df, lookup_df, *join_args):
        row_counts.extend([df.count(), lookup_df.count()])
        return original_lookup(df, lookup_df, *join_args)

    monkeypatch.setattr(shared_neighbours, "lookup", lookup_spy)
    result_df = cocitation.related_pages(
        make_graph(spark, dict.fromkeys(pages, []) | hubs)
    )
    assert_rows(
        result_df, expected_related_pages(dict.fromkeys(pages, []) | hubs, size=10)
    )
    assert max(row_counts) <= 11 * 20 * 500


def test_identical_hubs_do_not_cross_join_their_targets(spark):
    # Generating all target pairs would produce 800 million rows.
    pages = [f"p{i:05}" for i in range(20_000)]
    links = {
        **dict.fromkeys(pages, []),
        "hub": pages,
        "twin": pages,
        "small": pages[-2:],
    }
    rows = cocitation.related_pages(make_graph(spark, links), size=2).collect()
    assert len(rows) == 2 * len(pages)
    related = {
        (row.page_key, row.place): (row.related_key, row.n_shared) for row in rows
    }
    assert related["p00000", 1] == ("p00001", 2)
    assert related["p19999", 1] == ("p19998", 3)
    assert related["p19999", 2] == ("p00000", 2)


def test_approx_page_reach_is_within_tolerance(spark):
    links = {**random_links(seed=3, n_pages=1500, n_links=15_000), "alone": ["alone"]}
    adjacency = brute_force.build_adjacency(links)
    reachable = {page: {page} for page in links}
    for _ in range(3):
        reachable = {
            page: {page}.union(*(reachable[neighbour] for neighbour in adjacency[page]))
            for page in links
        }
    rows = neighbourhoods.approx_page_reach(make_graph(spark, links)).collect()
    estimates = {row.page_key: row.reach for row in rows}
    assert estimates == pytest.approx(
        {page: len(pages) for page, pages in reachable.items()}, rel=0.1
    )
    assert estimates["alone"] == 1
