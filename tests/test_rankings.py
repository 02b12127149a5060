import pytest

from tallyrank.errors import NotConvergedError
from tallyrank.jobs.ingest import materialize_outlines
from tallyrank.operators.articles.links import distinct_links
from tallyrank.operators.graph import convergence, link_rank, page_rank, standings
from tallyrank.operators.graph.pages import induced_subgraph
from tests import brute_force
from tests.builders import (
    SIX_ARTICLES,
    make_dump_df,
    make_graph,
    make_article_records,
    make_titles_df,
)
from tests.comparison import assert_rows

CHAIN = {"a": ["b"], "b": ["c"], "c": []}


def make_links_df(spark, links):
    return distinct_links(
        materialize_outlines(make_dump_df(spark, make_article_records(links)))
    )


def collect_ranks_by(key_column, ranks):
    return {row[key_column]: row.rank for row in ranks.collect()}


def test_link_pagerank_includes_missing_pages_and_drops_pages_without_inlinks(spark):
    expected = {
        "Alpha": 0.431334,
        "Beta": 0.272192,
        "Gamma Ray": 0.410706,
        "Delta": 0.288514,
        "gammaray": 0.292820,
        "Nowhere": 0.272192,
    }
    ranks = link_rank.pagerank_links(make_links_df(spark, SIX_ARTICLES))
    assert collect_ranks_by("page", ranks) == pytest.approx(expected, abs=1e-6)


def test_graph_pagerank_merges_title_variants_and_keeps_every_page(spark):
    expected = {
        "Alpha": 1.624466,
        "Beta": 1.176361,
        "Gamma Ray": 1.854937,
        "Delta": 0.814296,
        "Echo": 0.264970,
        "Foxtrot": 0.264970,
    }
    graph = make_graph(spark, SIX_ARTICLES)
    assert collect_ranks_by("title", page_rank.pagerank_graph(graph)) == pytest.approx(
        expected, abs=1e-6
    )
    personalized_ranks = page_rank.personalized_pagerank(
        graph, make_titles_df(spark, SIX_ARTICLES)
    )
    assert collect_ranks_by("title", personalized_ranks) == pytest.approx(
        expected, abs=1e-6
    )


def test_chain_loses_rank_mass_in_link_pagerank_but_not_graph_pagerank(spark):
    trace = (
        link_rank.rank_trace(make_links_df(spark, CHAIN)).orderBy("iteration").collect()
    )
    assert [row.n_ranked for row in trace] == [2, 1, 0, 0, 0]
    ranks = collect_ranks_by(
        "title", page_rank.pagerank_graph(make_graph(spark, CHAIN))
    )
    assert ranks == pytest.approx(
        {"a": 0.553250, "b": 1.023513, "c": 1.423237}, abs=1e-6
    )


def test_iterations_and_reset_probability_are_configurable(spark):
    link_ranks = link_rank.pagerank_links(
        make_links_df(spark, {"a": ["b", "c"]}), iterations=1, reset=0.5
    )
    assert_rows(link_ranks, [("b", 0.75), ("c", 0.75)])
    graph = make_graph(spark, CHAIN)
    graph_ranks = page_rank.pagerank_graph(graph, iterations=1, reset=0.5)
    assert collect_ranks_by("title", graph_ranks) == pytest.approx(
        {"a": 0.6, "b": 1.2, "c": 1.2}
    )
    with pytest.raises(ValueError, match="iterations"):
        page_rank.pagerank_graph(graph, iterations=0)


def test_personalized_pagerank_is_zero_without_matching_seed_pages(spark):
    ranks = page_rank.personalized_pagerank(
        make_graph(spark, CHAIN), make_titles_df(spark, ["A", None])
    )
    assert set(collect_ranks_by("title", ranks).values()) == {0.0}


def test_converged_ranks_match_linear_system_solution(spark):
    # A cycle with many inlinks and a long chain are the slowest parts of a graph to converge.
    links = {
        **brute_force.random_links(seed=1, n_pages=60, n_links=200),
        **{f"fan{i}": ["ring0", "tail0"] for i in range(300)},
        **brute_force.make_chain("ring", 3, last=("ring0",)),
        **brute_force.make_chain("tail", 40),
    }
    ranks = collect_ranks_by(
        "title", convergence.pagerank_converged(make_graph(spark, links))
    )
    assert ranks == pytest.approx(brute_force.solve_exact_pagerank(links), rel=0.001)


def test_pagerank_raises_when_not_converged(spark):
    graph = make_graph(spark, {"a": ["b"], "b": ["a"], "c": ["a"]})
    with pytest.raises(NotConvergedError):
        convergence.pagerank_converged(graph, max_iterations=10)


def test_induced_subgraph_keeps_only_edges_between_selected_pages(spark):
    subgraph = induced_subgraph(make_graph(spark, SIX_ARTICLES), "title < 'E'")
    assert_rows(subgraph.pages.select("title"), [("Alpha",), ("Beta",), ("Delta",)])
    assert_rows(subgraph.edges, [("alpha", "beta", 2), ("beta", "alpha", 1)])


@pytest.mark.parametrize("n_pages", [1, 7, 100, 60_000])
def test_percentiles_are_within_a_tenth_of_a_percent(spark, n_pages):
    ranks_df = spark.range(0, n_pages, 1, 4).selectExpr(
        "greatest(0.2d, hash(id) / 1e9) AS rank"
    )
    ranks = ranks_df.toArrow()["rank"].to_numpy()
    percentiles = standings.approx_rank_percentiles(ranks_df).collect()
    assert [row.pct for row in percentiles] == list(range(1, 100))
    for pct, rank, count in percentiles:
        assert count == n_pages and rank in ranks
        assert 100 * (ranks <= rank).mean() >= pct - 0.1
        assert 100 * (ranks < rank).mean() <= pct + 0.1
