"""Per-file statistics over ``(file_id, byte_offset, line)`` rows, which may contain duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.text import has_term
from tallyrank.operators import sizing
from tallyrank.operators.ordering import order_by_score, top_per_group
from tallyrank.operators.sizing import size_tasks_for_text
from tallyrank.operators.skew import HotKeys, join_skewed_lookup
from tallyrank.operators.text.tokens import count_by_key, term_tokens, whitespace_tokens
from tallyrank.sources.scratch import materialize, temporary_table

_LINE_COLUMNS = ("file_id", "byte_offset", "line")

# Spark's default in-memory window buffer threshold. Smaller partitions need no external sorter.
_WINDOW_ROWS = 4096


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines. They are exact duplicates, so tasks deduplicate before the shuffle."""
    return lines.select(*_LINE_COLUMNS).distinct()


def with_genre(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Add each line's file ``genre``, using ``unknown`` for unlabelled or unlisted files."""
    # Include the partition ID so that duplicate rows do not all get the same salt.
    with_partition_id = lines.select(
        *_LINE_COLUMNS, F.spark_partition_id().alias("partition")
    )
    joined = HotKeys(lines, "file_id").join(
        with_partition_id, files.select("file_id", "genre"), "left"
    )
    return joined.drop("partition").fillna({"genre": "unknown"})


def corpus_file_stats(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return line, byte and word counts for each file in either ``lines`` or ``files``."""
    with size_tasks_for_text(lines, "line"), temporary_table(
        count_by_key(lines, *_LINE_COLUMNS)
    ) as line_counts:
        line_stats = line_counts.groupBy("file_id").agg(
            F.count("*").alias("n_lines"),
            F.sum(F.col("cnt") - 1).alias("n_resent"),
            F.count_if(F.isnull("line")).alias("n_unreadable"),
            F.sum(F.octet_length("line")).alias("n_bytes"),
        )
        word_stats = (
            count_by_key(whitespace_tokens(line_counts), "file_id", "word")
            .groupBy("file_id")
            .agg(F.sum("cnt").alias("n_words"), F.count("*").alias("n_distinct_words"))
        )
        stats = materialize(line_stats.join(word_stats, "file_id", "left"))
    return files.select("file_id", "file_path").join(stats, "file_id", "full").fillna(0)


def build_postings(lines: DataFrame) -> DataFrame:
    """Return ``(term, file_id, cnt, first_offset)`` for each term in each file."""
    return (
        term_tokens(deduplicate_lines(lines))
        .groupBy("term", "file_id")
        .agg(F.count("*").alias("cnt"), F.min("byte_offset").alias("first_offset"))
    )


def inverted_index(lines: DataFrame) -> DataFrame:
    """Return postings sorted by term and file, with each term's document frequency (``n_files``).

    The sort co-locates a rare term's postings, so a window counts them. Common terms get their
    count from a join, so a term that appears in every file can span many partitions.
    For large inputs, call this and write the result within one `size_tasks_for_text` block.
    """
    # A rare term is never split across partitions, so it must also be a small part of a task's input.
    min_files = min(_WINDOW_ROWS, sizing.TEXT_BYTES_PER_TASK // 100)
    postings = _with_file_counts(materialize(build_postings(lines)), min_files)
    split_key = F.when(F.isnotnull("n_files"), F.col("file_id"))
    partition_window = (
        Window.partitionBy("term", "part")
        .orderBy("file_id")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        postings.repartitionByRange("term", split_key)
        .withColumn("part", split_key)
        .withColumn(
            "n_files", F.coalesce("n_files", F.count("*").over(partition_window))
        )
        .sortWithinPartitions("term", "part", "file_id")
        .drop("part")
    )


def file_keywords(lines: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` terms for each file by TF-IDF score."""
    n_bytes, total_files = lines.agg(
        F.zeroifnull(F.sum(F.octet_length("line"))),
        F.count_distinct(F.when(has_term("line"), F.col("file_id"))),
    ).first()
    with size_tasks_for_text(lines, "line", n_bytes=n_bytes):
        postings = materialize(build_postings(lines))
        frequencies = _with_file_counts(postings.drop("first_offset"))
    tf_idf = F.col("cnt") * F.ln(total_files / F.col("n_files"))
    scored = frequencies.withColumn("score", tf_idf)
    top_terms = top_per_group(
        scored, ["file_id"], order_by_score("score", "term"), size
    )
    return top_terms.select("file_id", "place", "term", "cnt", "score")


def _with_file_counts(postings: DataFrame, min_files: int = 1) -> DataFrame:
    """Add each term's document frequency as ``n_files``, or null if it is below ``min_files``."""
    file_counts = postings.groupBy("term").agg(F.count("*").alias("n_files"))
    frequent_terms = materialize(file_counts.where(F.col("n_files") >= min_files))
    return join_skewed_lookup(
        postings, frequent_terms, "term", "n_files", keep_unmatched=min_files > 1
    )
