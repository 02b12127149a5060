"""Jobs that update stored articles and their ranks from a change feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyrank.operators.articles import changes
from tallyrank.operators.articles.history import link_history
from tallyrank.operators.articles.links import to_outlines
from tallyrank.operators.articles.records import project_articles
from tallyrank.operators.graph.page_rank import pagerank_graph
from tallyrank.operators.graph.pages import build_page_graph
from tallyrank.sources.scratch import materialize
from tallyrank.sources.stored_table import StoredTable
from tallyrank.sources.tables import require_path_absent, write_table


def store_link_history(dump: DataFrame, feed: DataFrame, output: str) -> DataFrame:
    """Write the ``history`` and ``quarantine`` (invalid changes) tables to a new directory."""
    require_path_absent(dump.sparkSession, output)
    history = link_history(project_articles(dump), feed)
    write_table(changes.get_rejected_changes(feed).distinct(), f"{output}/quarantine")
    return write_table(history, f"{output}/history")


class ArticleStore:
    """A merge-on-read store holding the current version of each article under ``path``.

    The dump is written once as a base snapshot. Edits go to a separate table that overrides it on
    read, so write cost scales with the size of the feed and unchanged articles are never rewritten.
    Every step is idempotent and safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._dump = StoredTable(spark, f"{path}/dump")
        self._edits = StoredTable(spark, f"{path}/edits", merge=changes.latest_versions)
        self._quarantine = StoredTable(
            spark, f"{path}/quarantine", lambda df: df.distinct()
        )
        self._ranks = StoredTable(spark, f"{path}/ranks")

    def load(self, dump: DataFrame) -> None:
        """Store the latest version of each article in the dump, unless a dump is already loaded."""
        if not self._dump.exists:
            self._dump.replace(changes.get_base_articles(project_articles(dump)))

    def apply(self, feed: DataFrame) -> None:
        """Apply the feed's upserts and deletes. Invalid changes go to `quarantine`."""
        self._quarantine.append(changes.get_rejected_changes(feed).distinct())
        self._edits.append(changes.latest_versions(changes.get_valid_changes(feed)))

    def articles(self) -> DataFrame:
        """Return ``(article_id, title, xml, body, change_id)``; change_id is null if unedited."""
        if not self._edits.exists:
            return self._dump.read().selectExpr("*", "bigint(NULL) AS change_id")
        return changes.apply_edits(self._dump.read(), self._edits.read())

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def ranks(self) -> DataFrame:
        """Return ``(page_key, title, rank)`` as of the last completed `refresh_ranks`."""
        return self._ranks.read()

    def refresh_ranks(self, feed: DataFrame) -> DataFrame:
        """Apply a feed, overwrite the ranks and return ``(page_key, title, old_rank, new_rank)``.

        The graph is fully rebuilt because creating or deleting a page changes which links in
        unchanged articles are edges. The old ranks stay readable until the new ones are committed.
        """
        if not self._ranks.exists:
            self._store_ranks()
        old_ranks = self.ranks().selectExpr(
            "page_key", "title AS old_title", "rank AS old_rank"
        )
        self.apply(feed)
        self._store_ranks()
        return old_ranks.join(self.ranks(), "page_key", "full").selectExpr(
            "page_key",
            "coalesce(title, old_title) AS title",
            "old_rank",
            "rank AS new_rank",
        )

    def _store_ranks(self) -> None:
        outlines = materialize(to_outlines(self.articles()).select("title", "targets"))
        self._ranks.replace(pagerank_graph(build_page_graph(outlines)))
