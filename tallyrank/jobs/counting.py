"""Counting jobs. Each job writes its result and returns it as a DataFrame."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.operators.sizing import size_tasks_for_folders, size_tasks_for_text
from tallyrank.operators.text import counts, files, spelling, vocabulary
from tallyrank.sources.count_files import read_counts, write_counts
from tallyrank.sources.scratch import materialize
from tallyrank.sources.stored_table import StoredTable
from tallyrank.sources.tables import require_path_absent, write_table

_log = logging.getLogger(__name__)

_WEEKLY_SCHEMA = "word string, cnt bigint, first_week date, last_week date"


def count_words(lines: DataFrame, output: str) -> DataFrame:
    """Write word counts to a new directory of sorted text files."""
    return _publish(counts.word_count(lines), "word", output)


def count_word_pairs(lines: DataFrame, output: str) -> DataFrame:
    """Write counts of adjacent word pairs (bigrams) to a new directory of sorted text files."""
    return _publish(counts.word_pair_count(lines), "pair", output)


def count_vocabulary(
    lines: DataFrame, vocabulary_lines: DataFrame, output: str
) -> DataFrame:
    """Write counts of matched vocabulary entries to a new directory of sorted text files."""
    return _publish(
        vocabulary.vocabulary_count(lines, vocabulary_lines), "word", output
    )


def combine_counts(
    spark: SparkSession, input_dirs: Sequence[str], output: str, key: str = "key"
) -> DataFrame:
    """Sum existing count outputs by key into a new output. Return ``(key, cnt, n_outputs)``."""
    if len({input_dir.rstrip("/") for input_dir in input_dirs}) < len(input_dirs):
        raise ValueError("a folder is named twice, and would be counted twice")
    require_path_absent(spark, output)
    # Keys are unique within a directory, so a task holds nearly one partial sum per input row.
    with size_tasks_for_folders(spark, input_dirs):
        totals = materialize(
            read_counts(spark, input_dirs, key)
            .groupBy(key)
            .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_outputs"))
        )
        write_counts(totals, key, output)
    return totals


def build_inverted_index(lines: DataFrame, output: str) -> DataFrame:
    """Write an inverted index, sorted by term so that lookups skip most Parquet row groups."""
    require_path_absent(lines.sparkSession, output)
    with size_tasks_for_text(lines, "line"):
        return write_table(files.inverted_index(lines), output)


def correct_spelling(
    lines: DataFrame, output: str, min_count: int = spelling.DEFAULT_MIN_COUNT
) -> DataFrame:
    """Write the most likely correction for each term with fewer than ``min_count`` occurrences."""
    require_path_absent(lines.sparkSession, output)
    return write_table(spelling.spelling_corrections(lines, min_count), output)


class WeeklyWordCounts:
    """A table of ``(word, cnt, first_week, last_week)``, updated idempotently in weekly batches."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, merge=self._add_up)
        if not self._table.exists:
            self._table.create(StructType.fromDDL(_WEEKLY_SCHEMA))

    @property
    def merged_weeks(self) -> list[datetime.date]:
        return [
            datetime.date.fromisoformat(week)
            for week in self._table.progress.get("weeks", [])
        ]

    def read(self) -> DataFrame:
        return self._table.read()

    def merge_delivery(self, lines: DataFrame, week: datetime.date) -> bool:
        """Merge one complete weekly batch. Skip it and return False if it was already merged."""
        if week in self.merged_weeks:
            _log.info("skipping the delivery of %s, which is already merged", week)
            return False
        weeks = [
            week_start.isoformat() for week_start in sorted([*self.merged_weeks, week])
        ]
        week_columns = {"first_week": F.lit(week), "last_week": F.lit(week)}
        self._table.append(
            counts.word_count(lines).withColumns(week_columns), weeks=weeks
        )
        return True

    def merge_deliveries(self, lines: DataFrame) -> DataFrame:
        """Merge each ``arrived_at`` week (starting Monday) in order. Pass only completed weeks."""
        week_starts = lines.selectExpr(
            "trunc(date(arrived_at), 'week') AS week"
        ).distinct()
        for week in sorted(row.week for row in week_starts.collect()):
            # A timestamp range predicate is pushed down to the Parquet scan, skipping other weeks.
            start = F.lit(week).cast("timestamp_ntz")
            end = F.lit(week + datetime.timedelta(weeks=1)).cast("timestamp_ntz")
            arrived_at = F.col("arrived_at")
            self.merge_delivery(
                lines.where((arrived_at >= start) & (arrived_at < end)), week
            )
        self._table.compact()
        return self.read()

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(
            F.sum("cnt").alias("cnt"),
            F.min("first_week").alias("first_week"),
            F.max("last_week").alias("last_week"),
        )


def _publish(df: DataFrame, key: str, output: str) -> DataFrame:
    require_path_absent(df.sparkSession, output)
    materialized = materialize(df)
    write_counts(materialized, key, output)
    return materialized
