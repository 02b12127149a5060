"""Queries that rank pages and report the top results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.jobs.ingest import materialize_outlines
from tallyrank.jobs.ranking import RankingJob, RankingSettings
from tallyrank.jobs.resumable import ResumableRanking
from tallyrank.operators.articles.links import distinct_links
from tallyrank.operators.graph import (
    convergence,
    hits,
    link_rank,
    page_rank,
    redirects,
    standings,
)
from tallyrank.operators.graph.pages import build_page_graph
from tallyrank.plans import inputs
from tallyrank.sources.scratch import make_scratch_path
from tallyrank.sources.tables import write_table


def top_link_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 link targets by link PageRank."""
    return _generate_reports(spark, data_dir, ["links"]).selectExpr(
        "place", "title AS page", "rank"
    )


def top_graph_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 existing pages by graph PageRank."""
    return _generate_reports(spark, data_dir, ["graph"]).select(
        "place", "title", "rank"
    )


def top_listed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the full graph and report the top 100 universities."""
    return _generate_reports(spark, data_dir, ["listed"]).select(
        "place", "title", "rank"
    )


def ranking_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three ranking reports in one restartable job."""
    reports = _generate_reports(spark, data_dir, ["links", "graph", "listed"])
    return reports.select("report", "place", "title", "rank")


def top_pages_hash32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph and university reports using 32-bit page IDs, preserving hash collisions."""
    reports = _generate_reports(
        spark, data_dir, ["graph", "listed"], RankingSettings(hash32=True)
    )
    return reports.selectExpr("report", "place", "page_key AS page_id", "title", "rank")


def pagerank_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the link PageRank of every link target, including missing pages."""
    ranks = link_rank.pagerank_links(distinct_links(inputs.outlines(spark, data_dir)))
    return write_table(ranks, make_scratch_path(spark, "link_ranks"))


def rank_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count and total rank for each link PageRank iteration."""
    return link_rank.rank_trace(distinct_links(inputs.outlines(spark, data_dir)))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each link PageRank score into contributions by source page."""
    return link_rank.rank_contributions(
        distinct_links(inputs.outlines(spark, data_dir))
    )


def pagerank_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the graph PageRank of every existing page."""
    return write_table(
        _rank_pages(spark, data_dir), make_scratch_path(spark, "graph_ranks")
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until every score converges to within 0.1% of its limit."""
    return convergence.pagerank_converged(inputs.load_page_graph(spark, data_dir))


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations across two jobs, resuming the second from saved state only."""
    dump = inputs.dump(spark, data_dir)
    state_path = make_scratch_path(spark, "resumable_ranking")
    ResumableRanking(dump, state_path, iterations=10).advance_to(5)
    return ResumableRanking(dump, state_path, iterations=10).finish()


def pagerank_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank after collapsing redirects into their final targets."""
    resolved = redirects.resolve_redirects(inputs.articles(spark, data_dir))
    collapsed = redirects.collapse_redirects(
        inputs.load_page_graph(spark, data_dir), resolved
    )
    return page_rank.pagerank_graph(collapsed)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank with the listed universities as the seed set."""
    graph = inputs.load_page_graph(spark, data_dir)
    return page_rank.personalized_pagerank(
        graph, inputs.load_universities(spark, data_dir)
    )


def listed_subgraph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the subgraph induced by each title list."""
    graph = inputs.load_page_graph(spark, data_dir)
    return page_rank.listed_subgraph_ranks(graph, inputs.title_lists(spark, data_dir))


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each page."""
    return hits.hubs_and_authorities(inputs.load_page_graph(spark, data_dir))


def top_pages_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 pages per title list, with their positions in the overall ranking."""
    title_lists = inputs.title_lists(spark, data_dir)
    return standings.top_pages_per_list(_rank_pages(spark, data_dir), title_lists)


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 100 pages by link PageRank and by graph PageRank."""
    outlines = materialize_outlines(inputs.dump(spark, data_dir))
    return standings.compare_rankings(
        link_rank.pagerank_links(distinct_links(outlines)),
        page_rank.pagerank_graph(build_page_graph(outlines)),
    )


def approx_rank_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the graph PageRank scores."""
    return standings.approx_rank_percentiles(_rank_pages(spark, data_dir))


def _rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_rank.pagerank_graph(inputs.load_page_graph(spark, data_dir))


def _generate_reports(
    spark: SparkSession,
    data_dir: str,
    kinds: list[str],
    settings: RankingSettings | None = None,
) -> DataFrame:
    """Run the ranking job and union its reports, tagging each row with the report kind."""
    output_dir = make_scratch_path(spark, "reports")
    job = RankingJob(inputs.dump(spark, data_dir), f"{output_dir}/state", settings)
    reports = job.write_reports(
        output_dir, kinds, inputs.load_universities(spark, data_dir)
    )
    report_dfs = [
        report.rows.withColumn("report", F.lit(kind))
        for kind, report in reports.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
