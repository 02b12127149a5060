"""Running counts over a stream of corpus lines.

Counts are additive, so each micro-batch appends partial counts that are summed on read. The cost
of a batch is therefore independent of the vocabulary size, and a late line updates its event date
without a watermark. Each job persists the state it needs to resume in its ``store`` directory. See
`run_streams` for the trigger interval ``every``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.text import counts
from tallyrank.operators.text.matching import prefilter_by_vocabulary
from tallyrank.operators.text.tokens import boundary_tokens
from tallyrank.operators.text.vocabulary import filter_by_vocabulary, vocabulary_words
from tallyrank.sources.stored_table import StoredTable
from tallyrank.streaming.runner import (
    deduplicate_stream,
    build_log_sink,
    build_table_sink,
    run_streams,
)


def read_stored_counts(spark: SparkSession, store: str) -> DataFrame:
    """Read the current counts of any job in this module. Safe to call while the job runs."""
    return _open_count_table(spark, store).read()


def stream_word_count(
    lines: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain running ``(word, cnt)`` totals. Redelivered rows are not deduplicated."""
    spark = lines.sparkSession
    writer = build_table_sink(
        lines.select("line"), counts.word_count, _open_count_table(spark, store)
    )
    run_streams(spark, store, {"words": writer}, every)
    return read_stored_counts(spark, store)


def stream_word_pair_count(
    lines: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain running ``(pair, cnt)`` totals, deduplicating lines redelivered after any delay."""
    spark = lines.sparkSession
    dedup_key = ["file_id", "byte_offset"]
    unique_lines = deduplicate_stream(
        lines.select(*dedup_key, "line").dropna(), dedup_key
    )
    writer = build_table_sink(
        unique_lines, counts.word_pair_count, _open_count_table(spark, store)
    )
    run_streams(spark, store, {"pairs": writer}, every)
    return read_stored_counts(spark, store)


def stream_vocabulary_daily(
    lines: DataFrame, vocabulary_lines: DataFrame, store: str, every: str | None = None
) -> DataFrame:
    """Maintain daily ``(written_on, word, cnt, late_cnt)`` totals for vocabulary entries.

    A line is late if it arrived more than 24 hours after it was written. Lines with a null
    ``written_at`` go to ``store/quarantine``.
    """
    spark = lines.sparkSession
    vocabulary = vocabulary_words(vocabulary_lines)

    def count_by_day(batch: DataFrame) -> DataFrame:
        daily = prefilter_by_vocabulary(boundary_tokens(batch), vocabulary).groupBy(
            "written_on", "word"
        )
        totals = daily.agg(
            F.count("*").alias("cnt"), F.count_if("late").alias("late_cnt")
        )
        return filter_by_vocabulary(totals, vocabulary)

    dated_lines = lines.where("written_at IS NOT NULL").selectExpr(
        "date(written_at) AS written_on",
        "arrived_at > written_at + INTERVAL 24 HOURS AS late",
        "line",
    )
    writers = {
        "daily": build_table_sink(
            dated_lines, count_by_day, _open_count_table(spark, store)
        ),
        "quarantine": build_log_sink(
            lines.where("written_at IS NULL"), f"{store}/quarantine"
        ),
    }
    run_streams(spark, store, writers, every)
    return read_stored_counts(spark, store)


def _open_count_table(spark: SparkSession, store: str) -> StoredTable:
    return StoredTable(spark, f"{store}/counts", merge=_add_up)


def _add_up(rows: DataFrame) -> DataFrame:
    count_columns = [name for name in rows.columns if name in ("cnt", "late_cnt")]
    key_columns = [name for name in rows.columns if name not in count_columns]
    return rows.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
