"""Applying a change feed of upserts and deletes, tolerating out-of-order and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.articles.links import explode_links, to_outlines
from tallyrank.operators.articles.records import (
    ARTICLE_COLUMNS,
    needs_validation,
    parse_records,
)
from tallyrank.operators.ordering import first_per_group
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import materialize


def get_base_articles(articles: DataFrame) -> DataFrame:
    """Deduplicate by ``article_id``, keeping the last record in the dump."""
    return first_per_group(articles, ["article_id"], [F.desc("line_id")]).drop(
        "line_id"
    )


def get_valid_changes(changes: DataFrame) -> DataFrame:
    """Return valid changes as article rows with ``change_id``, ``changed_at`` and ``deleted``."""
    is_deleted = (F.col("change_kind") == "delete").alias("deleted")
    valid_changes = _parse_changes(changes).where("reason IS NULL")
    return valid_changes.select(*ARTICLE_COLUMNS, "change_id", "changed_at", is_deleted)


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return invalid changes with their original columns and a rejection ``reason``."""
    candidates = changes.where(
        _envelope_rejection_reason().isNotNull() | needs_validation()
    )
    return (
        _parse_changes(candidates)
        .where("reason IS NOT NULL")
        .select(*changes.columns, "reason")
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each article. Any change supersedes the base version.

    Deletes are kept as tombstones, so a late-arriving older edit cannot restore an article.
    """
    newest_first = [F.desc_nulls_last("changed_at"), F.desc_nulls_last("change_id")]
    return first_per_group(versions, ["article_id"], newest_first)


def apply_edits(articles: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `latest_versions` to the output of `get_base_articles`.

    ``change_id`` is null for unchanged articles.
    """
    unchanged = articles.join(edits, "article_id", "left_anti")
    upserted = edits.where("NOT deleted").drop("deleted", "changed_at")
    return unchanged.unionByName(upserted, allowMissingColumns=True)


def edited_outlines(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return article outlines with the change feed applied. No article text is shuffled."""
    edits = materialize(latest_versions(to_outlines(get_valid_changes(changes))))
    return apply_edits(get_base_articles(to_outlines(articles)), edits)


def link_changes(articles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``(src, dst, status)`` for the distinct links that the feed ``added`` or ``removed``.

    Only the old and new titles of edited articles are affected, so only their links are compared.
    """
    edits = materialize(latest_versions(to_outlines(get_valid_changes(changes))))
    outline_cols = "article_id", "title", "targets"
    old = (
        get_base_articles(to_outlines(articles))
        .join(edits.select("article_id", "change_id"), "article_id", "left")
        .selectExpr(*outline_cols, "true AS before", "change_id IS NULL AS after")
    )
    new = edits.where("NOT deleted").selectExpr(
        *outline_cols, "false AS before", "true AS after"
    )
    versions = materialize(old.unionByName(new))
    edited_titles = versions.where("before != after").select("title").distinct()
    return (
        explode_links(lookup(versions, edited_titles, "title", "left_semi"))
        .groupBy("src", "dst")
        .agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
        .where("before != after")
        .selectExpr("src", "dst", "if(after, 'added', 'removed') AS status")
    )


def _parse_changes(changes: DataFrame) -> DataFrame:
    return parse_records(changes).withColumn(
        "reason", F.coalesce(_envelope_rejection_reason(), "reason")
    )


def _envelope_rejection_reason() -> Column:
    """Return the rejection reason for invalid change metadata, or null if it is valid."""
    is_valid_kind = F.coalesce(
        F.col("change_kind").isin("upsert", "delete"), F.lit(False)
    )
    return F.when(~is_valid_kind, "unknown_kind").when(
        F.isnull("changed_at"), "undated"
    )
