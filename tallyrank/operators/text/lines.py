"""Split text into lines with line numbers and byte offsets. Lines end in CRLF, LF or CR."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.ordering import with_running_totals
from tallyrank.operators.skew import lookup
from tallyrank.sources.scratch import materialize

# Matches a line with its terminator, or an unterminated final line.
_LINE_PATTERN = r"[^\r\n]*+(?:\r\n|\r|\n)|[^\r\n]+"


def split_uploads(uploads: DataFrame) -> DataFrame:
    """Split whole-text uploads into ``(upload_id, line_no, byte_offset, line)`` rows.

    Marker and temporary files, whose names start with ``_`` or ``.``, are skipped. Each upload is
    a single input value, which bounds the size of its window partition.
    """
    visible_uploads = uploads.where(
        ~F.substring_index("file_path", "/", -1).rlike(r"\A[_.]")
    )
    line_bytes = F.octet_length("piece")
    end_offset = F.sum(line_bytes).over(
        Window.partitionBy("upload_id").orderBy("index")
    )
    return visible_uploads.select("upload_id", _explode_raw_lines("file_text")).select(
        "upload_id",
        (F.col("index") + 1).cast("long").alias("line_no"),
        (end_offset - line_bytes).alias("byte_offset"),
        _strip_line_terminator(),
    )


def split_files(fragments: DataFrame) -> DataFrame:
    """Split `read_fragments` output into ``(file_path, line_no, byte_offset, line)`` rows.

    Handles files of any size by computing global running totals of lines and bytes, then
    subtracting the totals at the start of each file.
    """
    raw_lines = fragments.select("file_path", "position", _explode_raw_lines("text"))
    sort_keys = ["file_path", "position", "index"]
    line_bytes = F.octet_length("piece")
    running_totals = materialize(
        with_running_totals(raw_lines, sort_keys, n_lines=F.lit(1), n_bytes=line_bytes)
    )
    file_offsets = running_totals.groupBy("file_path").agg(
        F.min(F.col("n_lines") - 1).alias("lines_before"),
        F.min(F.col("n_bytes") - line_bytes).alias("bytes_before"),
    )
    return lookup(running_totals, file_offsets, "file_path", "left").select(
        "file_path",
        F.expr("n_lines - lines_before AS line_no"),
        (F.expr("n_bytes - bytes_before") - line_bytes).alias("byte_offset"),
        _strip_line_terminator(),
    )


def _explode_raw_lines(text_col: str) -> Column:
    return F.posexplode(F.regexp_extract_all(text_col, F.lit(_LINE_PATTERN), 0)).alias(
        "index", "piece"
    )


def _strip_line_terminator() -> Column:
    return F.rtrim("piece", F.lit("\r\n")).alias("line")
