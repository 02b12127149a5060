"""Readers for plain UTF-8 text. Every ``path`` may be a file, a directory or a glob.

Lines end in LF, CR or CRLF. Files whose names start with ``_`` or ``.`` are skipped.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyrank.errors import IncompleteInputError
from tallyrank.sources.scratch import materialize

_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zstd?)\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as ``(line)``, replacing invalid UTF-8 bytes with U+FFFD."""
    return (
        _build_strict_reader(spark)
        .text(path)
        .select(F.make_valid_utf8("value").alias("line"))
    )


def read_fragments(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read files of any size as ``(file_path, position, text)``, splitting only after each LF.

    All bytes are preserved, so byte offsets can be derived from fragment lengths. Spark strips a
    leading byte order mark (BOM); it is restored when an uncompressed file's size implies one.
    """
    lines = _build_strict_reader(spark).text(path, lineSep="\n")
    fragments = lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.struct(*_get_file_position_columns()).alias("position"),
        F.concat("value", F.lit("\n")).alias("text"),
    )
    # The BOM is three bytes, and an extra LF may have been appended to the last line.
    bom_stripped = (F.max("file_size") - F.sum(F.octet_length("text"))).isin(2, 3)
    bom = F.when(
        bom_stripped & ~F.col("file_path").rlike(_COMPRESSED_SUFFIX_PATTERN), "\ufeff"
    )
    # Aggregate on the numeric field: min() over a struct would make Spark sort all the lines.
    first_sequence = F.min(
        F.when(F.col("position.split_start") == 0, F.col("position.sequence"))
    )
    start = F.struct(
        F.lit(0).cast("long").alias("split_start"), first_sequence.alias("sequence")
    )
    boms = materialize(
        fragments.groupBy("file_path")
        .agg(start.alias("position"), bom.alias("mark"))
        .where(F.isnotnull("mark"))
    )
    with_boms = fragments.join(boms, ["file_path", "position"], "left")
    return with_boms.select(
        "file_path", "position", F.concat_ws("", "mark", "text").alias("text")
    )


def read_vocabulary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read vocabulary files as ``(vocabulary, line)``, naming each vocabulary after its file.

    A corrupt vocabulary would silently change the counts, so invalid UTF-8 fails the job.
    """
    return _read_side_files(spark, path).select(
        F.col("_metadata.file_name").alias("vocabulary"),
        F.validate_utf8("value").alias("line"),
    )


def read_title_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one untrimmed title per line as ``(title)``. Invalid UTF-8 fails the job."""
    return _read_side_files(spark, path).select(F.validate_utf8("value").alias("title"))


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read an article dump as ``(line_id, line)``, with no header and no quoting.

    Sequential line numbers would require a second pass over the dump. ``line_id`` is instead the
    struct ``(file, split_start, sequence)``, which is unique and sorts in export order.
    """
    position = F.struct(
        F.col("_metadata.file_path").alias("file"), *_get_file_position_columns()
    )
    lines = _build_strict_reader(spark).text(path)
    return lines.select(
        position.alias("line_id"), F.make_valid_utf8("value").alias("line")
    )


def _read_side_files(spark: SparkSession, path: str) -> DataFrame:
    """Read lookup files, failing if the path contains no readable file.

    Spark returns no rows for a hidden file or an empty directory, which would look like no matches.
    """
    lines = _build_strict_reader(spark).text(path)
    if not lines.inputFiles():
        raise IncompleteInputError(f"there is no readable file at {path}")
    return lines


def _get_file_position_columns() -> list[Column]:
    """Return the two sort keys that preserve a file's row order across input splits."""
    return [
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("sequence"),
    ]


def _build_strict_reader(spark: SparkSession) -> DataFrameReader:
    """Build a reader that fails on corrupt or missing files, regardless of session settings."""
    return spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
