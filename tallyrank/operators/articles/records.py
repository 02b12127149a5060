"""Parsing and validating raw dump lines as article records.

A record has unquoted, tab-separated fields: id, title, save timestamp, XML and plain text.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyrank.errors import BadRecordError

ARTICLE_COLUMNS = ("article_id", "title", "xml", "body")

# Control characters and spaces (U+0000 to U+0020) are trimmed from each field.
_TRIM_CHARS = "".join(map(chr, range(0x21)))
_EXCERPT_LENGTH = 120

# Prefix of almost every valid record: unsigned id, title, timestamp and first XML character.
_VALID_PREFIX_PATTERN = r"\A[0-9]{1,18}\t[^\t]*\t[^\t]*\t[^\t]"
_PREFIX_LENGTH = 400


def split_records(lines: DataFrame) -> DataFrame:
    """Split ``line`` into ``fields``, dropping trailing empty fields. Null gives an empty array."""
    content = F.rtrim("line", F.lit("\t"))
    fields = F.when(content != "", F.split(content, "\t")).otherwise(F.array())
    # The generator blocks predicate pushdown, which would repeat the split in every filter.
    return lines.withColumn("fields", F.explode(F.array(fields)))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each line, adding `ARTICLE_COLUMNS`, ``n_fields`` and a rejection ``reason``.

    ``reason`` is null for valid articles. The article columns are only meaningful for those rows.
    """
    id_text = _get_trimmed_field(0)
    n_fields = F.size("fields")
    article_id = F.when(id_text.rlike(r"\A[+-]?[0-9]+\z"), id_text.try_cast("long"))
    reason = (
        F.when(n_fields < 2, "no_record")
        .when(n_fields < 4, "too_few_fields")
        .when(article_id.isNull(), "bad_id")
    )
    parsed_cols = {
        "article_id": article_id,
        "title": _get_trimmed_field(1),
        "xml": _get_trimmed_field(3),
        "body": _get_trimmed_field(4),
        "n_fields": n_fields,
        "reason": reason,
    }
    return split_records(lines).withColumns(parsed_cols).drop("fields")


def is_bad_record() -> Column:
    """Return whether a parsed line is a malformed record. ``no_record`` lines do not count."""
    return F.expr("reason IS NOT NULL AND reason != 'no_record'")


def needs_validation() -> Column:
    """Return whether a raw ``line`` fails the prefix check and must be parsed to validate it.

    Lines that pass the check are always valid articles.
    """
    has_valid_prefix = F.substring("line", 1, _PREFIX_LENGTH).rlike(
        _VALID_PREFIX_PATTERN
    )
    return F.isnull("line") | ~has_valid_prefix


def project_articles(dump: DataFrame) -> DataFrame:
    """Return ``(line_id, article_id, title, xml, body)`` for valid records, keeping duplicates."""
    return (
        parse_records(dump).where("reason IS NULL").select("line_id", *ARTICLE_COLUMNS)
    )


def rejected_lines(dump: DataFrame) -> DataFrame:
    """Return ``(line_id, n_fields, reason, fatal, line)`` for lines that are not valid articles.

    ``fatal`` flags malformed records, which fail a run in strict mode.
    """
    rejected = parse_records(dump.where(needs_validation())).where("reason IS NOT NULL")
    return rejected.select(
        "line_id", "n_fields", "reason", is_bad_record().alias("fatal"), "line"
    )


def raise_on_bad_records(bad_records: DataFrame) -> None:
    """Raise `BadRecordError` for the earliest ``(line_id, reason, line)`` row, if any."""
    excerpts = bad_records.select(
        "line_id", "reason", F.substring("line", 1, _EXCERPT_LENGTH)
    )
    first_row = excerpts.orderBy("line_id").first()
    if first_row is not None:
        line_id, reason, excerpt = first_row
        raise BadRecordError(
            f"bad record ({reason}) {_format_line_location(line_id)}: {excerpt!r}"
        )


def _format_line_location(line_id: int | Row) -> str:
    """Format a location as a line number for tables, or a file and split offset for text files."""
    if isinstance(line_id, Row):
        return f"in {line_id.file}, from byte {line_id.split_start} on"
    return f"at line {line_id}"


def _get_trimmed_field(index: int) -> Column:
    return F.btrim(F.coalesce(F.get("fields", index), F.lit("")), F.lit(_TRIM_CHARS))
