"""A long-running PageRank job that can resume from a checkpoint after an interruption."""

import logging

from pyspark.sql import DataFrame

from tallyrank.errors import StateMismatchError
from tallyrank.jobs.ingest import ScannedDump
from tallyrank.operators.graph.numbering import encode_endpoints
from tallyrank.operators.graph.page_rank import finalize_ranks
from tallyrank.operators.graph.pages import PageGraph, build_page_graph
from tallyrank.operators.graph.rank_flow import (
    DEFAULT_RESET,
    RankPropagator,
    validate_parameters,
)
from tallyrank.operators.ordering import with_row_numbers
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.sources.scratch import Workspace
from tallyrank.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)


class ResumableRanking:
    """PageRank that checkpoints the graph and each completed iteration in the ``state`` directory.

    A new instance on the same directory resumes from the last completed iteration; partial writes
    are uncommitted and ignored. A checkpoint from a different dump or parameters is rejected.
    Edges and ranks reference pages by numeric id to reduce the data processed per iteration.
    """

    def __init__(
        self, dump: DataFrame, state: str, iterations: int, reset: float = DEFAULT_RESET
    ):
        validate_parameters(iterations, reset)
        self._iterations, self._reset = iterations, reset
        pages = StoredTable(dump.sparkSession, f"{state}/pages")
        edges = StoredTable(dump.sparkSession, f"{state}/edges")
        scanned_dump = ScannedDump(dump)
        parameters = {"iterations": iterations, "reset": reset}
        if not edges.exists:
            graph = build_page_graph(scanned_dump.outlines)
            with Workspace() as workspace, size_tasks_for_rows(graph.edges):
                pages.replace(with_row_numbers(graph.pages, "page_key", workspace))
                # The edges table is written last and acts as the commit marker for the graph.
                fingerprint = {"dump": scanned_dump.digest, **parameters}
                edges.replace(
                    encode_endpoints(graph.edges, pages.read()), stamp=fingerprint
                )
        elif edges.progress["stamp"] != {"dump": scanned_dump.digest, **parameters}:
            raise StateMismatchError(
                f"{state} holds a ranking of other input or parameters"
            )
        self._graph = PageGraph(pages.read(), edges.read())
        # Fall back to the page key for checkpoints created without numeric ids.
        self._page = "number" if "number" in self._graph.pages.columns else "page_key"
        self._ranks = StoredTable(dump.sparkSession, f"{state}/ranks")

    @property
    def finished_iterations(self) -> int:
        return self._ranks.progress.get("finished", 0)

    def advance_to(self, target_iteration: int) -> None:
        """Run and checkpoint the pending iterations, up to and including ``target_iteration``."""
        pending = range(
            self.finished_iterations + 1, min(target_iteration, self._iterations) + 1
        )
        if not pending:
            return
        with Workspace() as workspace, size_tasks_for_rows(self._graph.edges):
            propagator = RankPropagator(
                self._graph.edges, self._graph.pages.select(self._page).toDF("page")
            )
            if len(pending) > 1:
                propagator.bucket_edges(workspace)
            update_ranks = propagator.damped_step(self._reset)
            for iteration in pending:
                ranks = self._ranks.read() if self._ranks.exists else propagator.start()
                self._ranks.replace(update_ranks(ranks), finished=iteration)
                _log.info("stored iteration %d of %d", iteration, self._iterations)

    def finish(self) -> DataFrame:
        """Run all remaining iterations and return the scaled ``(page_key, title, rank)``."""
        self.advance_to(self._iterations)
        pages = self._graph.pages.selectExpr(f"{self._page} AS page", "page_key")
        ranks_with_keys = self._ranks.read().join(pages, "page")
        return finalize_ranks(
            self._graph, ranks_with_keys.selectExpr("page_key AS page", "rank")
        )
