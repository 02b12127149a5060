"""Queries that ingest, edit and search the article dump."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.jobs import ingest
from tallyrank.jobs.editing import ArticleStore, store_link_history
from tallyrank.operators.articles import changes, links, search
from tallyrank.operators.graph.page_rank import pagerank_graph
from tallyrank.plans import inputs
from tallyrank.sources.scratch import make_scratch_path
from tallyrank.sources.tables import write_table


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump into an article table and quarantine invalid records."""
    output_dir = make_scratch_path(spark, "ingest")
    dump = inputs.dump(spark, data_dir)
    return ingest.ingest_articles(
        dump, f"{output_dir}/articles", f"{output_dir}/quarantine"
    )


def validate_article_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dump line that is not a valid article, with its rejection reason."""
    output_path = make_scratch_path(spark, "rejected_lines")
    return ingest.validate_dump(
        inputs.dump(spark, data_dir), output_path
    ).rejected.drop("line")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all article links and write them to a table."""
    article_links = links.extract_links(inputs.outlines(spark, data_dir))
    return write_table(article_links, make_scratch_path(spark, "links"))


def repair_dump_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump with misspelled links corrected, and return those links."""
    return ingest.repair_dump(
        inputs.dump(spark, data_dir), make_scratch_path(spark, "dump")
    ).links


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals of each article-to-target link."""
    dump = inputs.dump(spark, data_dir)
    change_feed = inputs.load_change_feed(spark, data_dir)
    return store_link_history(
        dump, change_feed, make_scratch_path(spark, "link_history")
    )


def link_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct link targets of each title."""
    return links.build_adjacency_lists(
        links.distinct_links(inputs.outlines(spark, data_dir))
    )


def link_adjacency_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct link targets of each title, in chunks of at most 1,000."""
    return links.build_adjacency_parts(
        links.distinct_links(inputs.outlines(spark, data_dir))
    )


def link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size statistics for the PageRank input."""
    return links.link_stats(inputs.outlines(spark, data_dir))


def apply_article_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump into a store and apply the change feed's inserts, updates and deletes."""
    store = _load_article_store(spark, data_dir)
    store.apply(inputs.load_change_feed(spark, data_dir))
    return store.articles()


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links added or removed by the change feed."""
    return changes.link_changes(
        inputs.articles(spark, data_dir), inputs.load_change_feed(spark, data_dir)
    )


def refresh_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored ranks from the change feed and return the old and new values."""
    return _load_article_store(spark, data_dir).refresh_ranks(
        inputs.load_change_feed(spark, data_dir)
    )


def ranked_article_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each glossary and phrase line as a search query, ranking results by PageRank."""
    return search.ranked_article_search(
        inputs.articles(spark, data_dir),
        pagerank_graph(inputs.load_page_graph(spark, data_dir)),
        inputs.load_vocabularies(spark, data_dir, "glossary", "phrases"),
    )


def unlinked_title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find articles that mention a listed title without linking to it."""
    titles = inputs.title_lists(spark, data_dir)
    return search.unlinked_title_mentions(inputs.articles(spark, data_dir), titles)


def _load_article_store(spark: SparkSession, data_dir: str) -> ArticleStore:
    store = ArticleStore(spark, make_scratch_path(spark, "article_store"))
    store.load(inputs.dump(spark, data_dir))
    return store
