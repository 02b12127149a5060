"""Repairing links broken by a section anchor, underscores or an escaped ampersand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.markup import replace_link_targets
from tallyrank.functions.titles import page_key
from tallyrank.operators.articles.links import extract_links
from tallyrank.operators.graph.pages import merge_pages
from tallyrank.operators.skew import HotKeys

_XML_FIELD_INDEX = 3


def find_broken_links(outlines: DataFrame) -> DataFrame:
    """Return ``(line_id, link_no, dst, new_dst)`` for links whose target page does not exist.

    ``outlines`` should be materialized. ``new_dst`` is the display title of the page matching the
    normalized target, or null if there is none.
    """
    links = extract_links(outlines).withColumns(
        {"page_key": page_key("dst"), "cleaned_key": page_key(_normalize_target("dst"))}
    )
    pages = merge_pages(outlines).select("page_key", "title")
    broken = HotKeys(links, "page_key").join(links.drop("src"), pages, "left_anti")
    joined = HotKeys(links, "cleaned_key").join(
        broken, pages.toDF("cleaned_key", "new_dst"), "left"
    )
    return joined.select("line_id", "link_no", "dst", "new_dst")


def apply_link_repairs(dump: DataFrame, repairs: DataFrame) -> DataFrame:
    """Return every non-null ``line`` in order, rewriting only the link targets in ``repairs``.

    Repairs are co-located with their lines by the shuffle that sorts the dump, so the dump is
    shuffled only once.
    """
    entries = F.collect_set(F.struct("dst", "new_dst")).alias("entries")
    lines = dump.where("line IS NOT NULL").select("line_id", "line")
    lines_with_repairs = (
        lines.unionByName(
            repairs.groupBy("line_id").agg(entries), allowMissingColumns=True
        )
        .repartitionByRange("line_id")
        .withColumn("entries", F.max("entries").over(Window.partitionBy("line_id")))
        .where("line IS NOT NULL")
        .sortWithinPartitions("line_id")
    )

    def repair_field(field: Column, index: Column) -> Column:
        repaired = replace_link_targets(field, F.map_from_entries("entries"))
        return F.when(index == _XML_FIELD_INDEX, repaired).otherwise(field)

    repaired = F.array_join(F.transform(F.split("line", "\t"), repair_field), "\t")
    return lines_with_repairs.select(F.nvl2("entries", repaired, "line").alias("line"))


def _normalize_target(target: str) -> Column:
    unescaped = F.replace(F.substring_index(target, "#", 1), F.lit("&amp;"), F.lit("&"))
    return F.translate(unescaped, "_", " ")
