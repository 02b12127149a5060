"""A restartable job that produces the three ranking reports for an article dump."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.jobs.ingest import ScannedDump, content_digest
from tallyrank.operators.articles.links import distinct_links
from tallyrank.operators.articles.records import raise_on_bad_records
from tallyrank.operators.graph import standings
from tallyrank.operators.graph.link_rank import pagerank_links
from tallyrank.operators.graph.page_rank import pagerank_graph
from tallyrank.operators.graph.pages import build_hashed_graph, build_page_graph
from tallyrank.operators.graph.rank_flow import (
    DEFAULT_ITERATIONS,
    DEFAULT_RESET,
    validate_parameters,
)
from tallyrank.sources.reports import REPORT_LABELS, write_ranking
from tallyrank.sources.stored_table import StoredTable

_log = logging.getLogger(__name__)

Metrics = dict[str, int]


@dataclass(frozen=True)
class RankingSettings:
    """PageRank parameters and the number of top pages to report.

    ``strict`` fails the job on a bad record instead of only quarantining it. ``hash32`` provides
    compatibility with systems that use 32-bit page ids: titles with colliding hashes are merged,
    and the number of candidate pages for a report is capped at the edge count.
    """

    iterations: int = DEFAULT_ITERATIONS
    reset: float = DEFAULT_RESET
    size: int = standings.DEFAULT_SIZE
    strict: bool = False
    hash32: bool = False

    def __post_init__(self) -> None:
        validate_parameters(self.iterations, self.reset)
        if self.size < 1:
            raise ValueError(f"size must be at least 1, not {self.size}")


@dataclass(frozen=True)
class RankingResult:
    """Persisted result rows, with size metrics for the input they were computed from."""

    rows: DataFrame
    figures: Metrics


class RankingJob:
    """Ranks one dump, checkpointing completed results in the ``state`` directory.

    Each table is stored with a fingerprint: the dump digest and the settings used to compute it.
    Tables with a matching fingerprint are reused, whether from this run, an earlier one or an
    interrupted one; all others are recomputed. Bad records go to ``state/quarantine``.
    """

    def __init__(
        self, dump: DataFrame, state: str, settings: RankingSettings | None = None
    ):
        self._spark = dump.sparkSession
        self._state = state
        self._settings = settings or RankingSettings()
        self._dump = ScannedDump(dump)
        quarantine = self._reuse_or_compute(
            "quarantine", lambda: RankingResult(self._dump.bad_records, {})
        )
        if self._settings.strict:
            raise_on_bad_records(quarantine.rows)

    def write_reports(
        self,
        output_dir: str,
        kinds: Iterable[str] = ("graph",),
        titles: DataFrame | None = None,
    ) -> dict[str, RankingResult]:
        """Write each requested report to ``output_dir/<kind>.txt``."""
        kinds = list(dict.fromkeys(kinds))
        for kind in kinds:
            validate_report_request(kind, titles)
        return {
            kind: self.write_report(kind, f"{output_dir}/{kind}.txt", titles)
            for kind in kinds
        }

    def write_report(
        self, kind: str, path: str, titles: DataFrame | None = None
    ) -> RankingResult:
        """Write the ``links``, ``graph`` or ``listed`` report, overwriting any existing one."""
        validate_report_request(kind, titles)
        size = self._settings.size
        if kind == "links":
            report = self._reuse_or_compute("top_links", self._top_links, size=size)
        elif kind == "graph":
            report = self._reuse_or_compute("top_graph", self._top_graph, size=size)
        else:
            titles_digest = titles.agg(content_digest("title")).first()[0]
            report = self._reuse_or_compute(
                "top_listed",
                lambda: self._top_listed(titles),
                size=size,
                titles=titles_digest,
            )
        write_ranking(report.rows, kind, path)
        _log.info("wrote the %s report to %s: %s", kind, path, report.figures)
        return report

    def graph_ranks(self) -> RankingResult:
        """Return ``(page_key, title, rank)`` for all pages, cached in ``state/graph_ranks``."""
        return self._reuse_or_compute("graph_ranks", self._rank_graph)

    def _top_links(self) -> RankingResult:
        settings = self._settings
        outlines = self._dump.outlines
        ranks = pagerank_links(
            distinct_links(outlines), settings.iterations, settings.reset
        )
        metrics = {
            "n_articles": self._dump.summary["n_articles"],
            "n_bad_records": self._dump.summary["n_bad_records"],
            "n_sources": outlines.where("size(targets) > 0")
            .select("title")
            .distinct()
            .count(),
        }
        top_pages = standings.top_pages(
            ranks.withColumnRenamed("page", "title"), settings.size
        )
        return RankingResult(top_pages, metrics)

    def _top_graph(self) -> RankingResult:
        candidates = self._candidates()
        return RankingResult(
            standings.top_pages(candidates.rows, self._settings.size),
            candidates.figures,
        )

    def _top_listed(self, titles: DataFrame) -> RankingResult:
        candidates = self._candidates()
        top_pages = standings.top_listed_pages(
            candidates.rows, titles, self._settings.size
        )
        return RankingResult(top_pages, candidates.figures)

    def _candidates(self) -> RankingResult:
        ranked = self.graph_ranks()
        n_edges = ranked.figures["n_edges"]
        if self._settings.hash32 and n_edges < ranked.figures["n_vertices"]:
            return RankingResult(
                standings.take_top_pages_distributed(ranked.rows, n_edges),
                ranked.figures,
            )
        return ranked

    def _rank_graph(self) -> RankingResult:
        settings = self._settings
        summary = self._dump.summary
        graph = (build_hashed_graph if settings.hash32 else build_page_graph)(
            self._dump.outlines
        )
        metrics = {
            "n_articles": summary["n_articles"],
            "n_bad_records": summary["n_bad_records"],
            "n_raw_vertices": summary["n_articles"],
            "n_raw_edges": summary["n_links"],
            "n_vertices": graph.pages.count(),
            "n_edges": graph.edges.agg(F.zeroifnull(F.sum("n_links"))).first()[0],
        }
        return RankingResult(
            pagerank_graph(graph, settings.iterations, settings.reset), metrics
        )

    def _reuse_or_compute(
        self, name: str, compute: Callable[[], RankingResult], **inputs
    ) -> RankingResult:
        def build_fingerprint() -> dict:
            return {
                "dump": self._dump.digest,
                "iterations": self._settings.iterations,
                "reset": self._settings.reset,
                "hash32": self._settings.hash32,
                **inputs,
            }

        table = StoredTable(self._spark, f"{self._state}/{name}")
        if table.exists and table.progress["stamp"] == build_fingerprint():
            _log.info("reusing the stored %s", name)
        else:
            result = compute()
            table.replace(
                result.rows, stamp=build_fingerprint(), figures=result.figures
            )
        return RankingResult(table.read(), table.progress["figures"])


def validate_report_request(kind: str, titles: DataFrame | None) -> None:
    """Raise ValueError if ``kind`` is unknown or the ``listed`` report has no ``titles``."""
    if kind not in REPORT_LABELS:
        raise ValueError(
            f"unknown report {kind!r}; choose from {', '.join(REPORT_LABELS)}"
        )
    if kind == "listed" and titles is None:
        raise ValueError("the listed report needs a title list")
