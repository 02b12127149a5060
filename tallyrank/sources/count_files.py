"""Read and write directories of ``key<TAB>count`` text files, globally sorted by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.errors import IncompleteInputError
from tallyrank.sources.filesystem import Location
from tallyrank.sources.tables import require_path_absent
from tallyrank.sources.text_files import read_fragments


def sort_counts(counts: DataFrame, key: str) -> DataFrame:
    """Sort counts by key in UTF-8 byte order, using range partitioning."""
    return counts.orderBy(key)


def write_counts(counts: DataFrame, key: str, path: str) -> None:
    """Write ``(key, cnt)`` to a new directory, without a header or quoting.

    Spark writes the ``_SUCCESS`` marker only after the last file, so `read_counts` can detect
    and reject the partial output of an interrupted run.
    """
    require_path_absent(counts.sparkSession, path)
    lines = sort_counts(counts, key).select(F.concat_ws("\t", key, "cnt"))
    writer = lines.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )
    writer.mode("errorifexists").text(path)


def read_counts(spark: SparkSession, paths: Sequence[str], key: str) -> DataFrame:
    """Read completed count directories as ``(key, cnt)``. A malformed line fails the job.

    Keys are read verbatim. Lines are split at the last tab, as punctuation tokens may contain tabs.
    """
    for path in paths:
        if not (Location(spark, path) / "_SUCCESS").exists():
            raise IncompleteInputError(f"{path} is not a finished count output")
    fragments = read_fragments(spark, list(paths))
    lines = fragments.select(F.rtrim("text", F.lit("\r\n")).alias("value"))
    fields = lines.withColumn("digits", F.substring_index("value", "\t", -1))
    count = F.col("digits").try_cast("long")
    key_length = F.length("value") - F.length("digits") - 1
    is_valid = (key_length >= 0) & F.col("digits").rlike(r"\A[0-9]+\z") & (count > 0)
    error_message = F.concat(F.lit("malformed count line: "), F.col("value"))
    # Assert inside a filter so that column pruning cannot remove the validation.
    validated = fields.where(F.assert_true(is_valid, error_message).isNull())
    return validated.select(F.left("value", key_length).alias(key), count.alias("cnt"))
