"""Jobs that validate an article dump and ingest it into tables."""

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.markup import link_targets
from tallyrank.operators.articles import records, repairs
from tallyrank.operators.articles.links import to_outlines
from tallyrank.operators.graph.pages import PageGraph, build_page_graph
from tallyrank.sources.scratch import materialize, temporary_table
from tallyrank.sources.tables import require_path_absent, write_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The rejected (non-article) lines of a dump, with counts by rejection reason."""

    rejected: DataFrame
    lines_per_reason: dict[str, int]
    passes_strict_run: bool


@dataclass(frozen=True)
class RepairResult:
    """Repaired links as ``(line_id, link_no, dst, new_dst)``, with repaired/unresolved counts."""

    links: DataFrame
    n_repaired: int
    n_without_page: int


def validate_dump(dump: DataFrame, output: str) -> ValidationResult:
    """Write each non-article line and its rejection reason to a new table."""
    rejected = write_table(records.rejected_lines(dump), output)
    reason_counts = (
        rejected.groupBy("reason", "fatal").agg(F.count("*").alias("n_lines")).collect()
    )
    lines_per_reason = {row.reason: row.n_lines for row in sorted(reason_counts)}
    passes_strict_run = not any(row.fatal for row in reason_counts)
    _log.info(
        "rejected lines: %s; passes a strict run: %s",
        lines_per_reason,
        passes_strict_run,
    )
    return ValidationResult(rejected, lines_per_reason, passes_strict_run)


def ingest_articles(
    dump: DataFrame, output: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write articles to a new table and bad records to a new quarantine table.

    In strict mode, a bad record fails the job before anything is written, so it can be rerun once
    the dump is repaired.
    """
    require_path_absent(dump.sparkSession, output)
    bad_records = records.rejected_lines(dump).where("fatal").drop("fatal")
    if strict:
        records.raise_on_bad_records(bad_records)
    write_table(bad_records.limit(0) if strict else bad_records, quarantine_path)
    return write_table(records.project_articles(dump), output)


def repair_dump(dump: DataFrame, output: str) -> RepairResult:
    """Repair broken links where possible and write the full dump as text to a new directory."""
    require_path_absent(dump.sparkSession, output)
    with temporary_table(to_outlines(records.project_articles(dump))) as outlines:
        broken_links = materialize(repairs.find_broken_links(outlines))
    repaired_links = broken_links.where("new_dst IS NOT NULL")
    repairs.apply_link_repairs(dump, repaired_links).write.text(output)
    n_broken, n_repaired = broken_links.agg(F.count("*"), F.count("new_dst")).first()
    _log.info(
        "repaired %d links; %d still have no page", n_repaired, n_broken - n_repaired
    )
    return RepairResult(repaired_links, n_repaired, n_broken - n_repaired)


def materialize_outlines(dump: DataFrame) -> DataFrame:
    """Materialize ``(title, targets)`` for each article so that the dump is parsed only once."""
    return materialize(
        to_outlines(records.project_articles(dump)).select("title", "targets")
    )


def store_page_graph(dump: DataFrame, output: str) -> PageGraph:
    """Write the graph of existing pages to a new directory as ``pages`` and ``edges`` tables."""
    require_path_absent(dump.sparkSession, output)
    graph = build_page_graph(materialize_outlines(dump))
    return PageGraph(
        write_table(graph.pages, f"{output}/pages"),
        write_table(graph.edges, f"{output}/edges"),
    )


def content_digest(*columns: Column | str) -> Column:
    """Aggregate the columns into a checksum string that is independent of row order."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    return F.concat_ws(":", F.count("*"), hash_sum)


class ScannedDump:
    """The dump records and statistics that ranking jobs need, parsed lazily and at most once."""

    def __init__(self, dump: DataFrame):
        self._dump = dump
        self._is_parsed = False

    @property
    def outlines(self) -> DataFrame:
        return self._records.where("title IS NOT NULL").select("title", "targets")

    @property
    def bad_records(self) -> DataFrame:
        return self._records.where("bad IS NOT NULL").select("bad.*")

    @cached_property
    def digest(self) -> str:
        """A digest of the raw lines. Avoids rescanning the dump if it is already parsed."""
        if self._is_parsed:
            return self.summary["digest"]
        return self._dump.agg(content_digest(F.xxhash64("line"))).first()[0]

    @cached_property
    def summary(self) -> dict:
        """Counts of articles, links and bad records, plus the `digest`."""
        totals = self._records.agg(
            F.expr("count(title) AS n_articles"),
            F.expr("zeroifnull(sum(array_size(targets))) AS n_links"),
            F.expr("count(bad) AS n_bad_records"),
            content_digest("line_hash").alias("digest"),
        )
        return totals.first().asDict()

    @cached_property
    def _records(self) -> DataFrame:
        self._is_parsed = True
        is_article = F.isnull("reason")
        error_details = F.struct("line_id", "n_fields", "reason", "line")
        return materialize(
            records.parse_records(self._dump).select(
                F.xxhash64("line").alias("line_hash"),
                F.when(is_article, F.col("title")).alias("title"),
                F.when(is_article, link_targets("xml")).alias("targets"),
                F.when(records.is_bad_record(), error_details).alias("bad"),
            )
        )
