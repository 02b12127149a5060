"""Link validity history (SCD Type 2), built from the dump and the change feed."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.articles.changes import get_base_articles, get_valid_changes
from tallyrank.operators.articles.links import to_outlines
from tallyrank.operators.ordering import first_per_group, with_running_totals
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import materialize


def link_history(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(article_id, dst, period_no, valid_from, valid_to)`` for each link validity period.

    ``valid_from`` is null for links present in the dump, and ``valid_to`` for current links. Only
    edited articles are sorted, and the sort is distributed, so an article can have any number of
    versions.
    """
    base = materialize(
        get_base_articles(to_outlines(articles)).select("article_id", "targets")
    )
    edits = _sequence_edits(changes)
    first_edits = edits.groupBy("article_id").agg(F.min("changed_at").alias("until"))
    base = base.join(first_edits, "article_id", "left")

    next_edits = edits.selectExpr(
        "article_id", "number - 1 AS number", "changed_at AS until"
    )
    versions = edits.join(next_edits, ["article_id", "number"], "left").drop("number")
    edited = versions.unionByName(
        base.where("until IS NOT NULL"), allowMissingColumns=True
    )
    unchanged = _explode_links(base.where("until IS NULL")).selectExpr(
        "article_id", "dst", "1 period_no"
    )
    return _merge_validity_periods(_explode_links(edited)).unionByName(
        unchanged, allowMissingColumns=True
    )


def links_as_of(history: DataFrame, timestamp: datetime.datetime) -> DataFrame:
    """Return ``(article_id, dst)`` as of ``timestamp``, including edits at exactly that time."""
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of)
    return history.where(has_started & not_expired).select("article_id", "dst")


def _sequence_edits(changes: DataFrame) -> DataFrame:
    """Keep the last change per article and timestamp, numbered consecutively within an article."""
    keys = ["article_id", "changed_at"]
    deduped = first_per_group(
        to_outlines(get_valid_changes(changes)), keys, [F.desc("change_id")]
    )
    edits = materialize(
        deduped.selectExpr(*keys, "if(deleted, array(), targets) AS targets")
    )
    return materialize(with_running_totals(edits, keys, number=F.lit(1)))


def _explode_links(versions: DataFrame) -> DataFrame:
    return versions.withColumn("dst", F.explode(F.array_distinct("targets")))


def _merge_validity_periods(links: DataFrame) -> DataFrame:
    """Merge each link's adjacent ``[changed_at, until)`` intervals.

    Each interval emits +1 at its start and -1 at its end, so shared boundaries cancel out.
    """
    link_keys = ["article_id", "dst"]
    events = materialize(
        links.selectExpr(
            *link_keys, "stack(2, changed_at, 1, until, -1) AS (instant, change)"
        )
        .where("instant IS NOT NULL OR change = 1")
        .groupBy(*link_keys, "instant")
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
    periods = materialize(
        with_running_totals(
            events, [*link_keys, "instant"], n_begun=F.greatest("change", F.lit(0))
        )
        .groupBy(*link_keys, "n_begun")
        .agg(
            F.expr("min(instant) FILTER (WHERE change = 1) AS valid_from"),
            F.expr("min(instant) FILTER (WHERE change = -1) AS valid_to"),
        )
    )
    offsets = periods.groupBy(*link_keys).agg(F.min("n_begun").alias("first"))
    return lookup(periods, offsets, link_keys).selectExpr(
        *link_keys, "int(n_begun - first + 1) AS period_no", "valid_from", "valid_to"
    )
