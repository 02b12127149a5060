"""Bigram statistics: frequencies, collocations and next-word probabilities."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.operators.ordering import top_per_group
from tallyrank.operators.skew import HotKeys
from tallyrank.operators.text.files import deduplicate_lines
from tallyrank.operators.text.tokens import extract_bigrams, count_by_key, word_pairs
from tallyrank.sources.scratch import materialize

# Three levels of blocks cover a 64-bit offset, with at most 2**22 rows per block.
_BLOCK_BITS = (20, 22, 22)


def pair_frequencies(lines: DataFrame) -> DataFrame:
    """Return ``(first_word, second_word, cnt)``, materialized because every caller reuses it."""
    return materialize(
        count_by_key(extract_bigrams(lines), "first_word", "second_word")
    )


def join_word_attributes(
    pairs: DataFrame, first_word_attrs: DataFrame, second_word_attrs: DataFrame
) -> DataFrame:
    """Left-join pairs to lookup tables keyed by ``first_word`` and ``second_word`` respectively."""
    with_first_attrs = HotKeys(pairs, "first_word").join(
        pairs, first_word_attrs, "left"
    )
    return HotKeys(pairs, "second_word").join(
        with_first_attrs, second_word_attrs, "left"
    )


def pair_collocations(pairs: DataFrame, min_count: int = 5) -> DataFrame:
    """Score `pair_frequencies` by ``lift``: the observed count over the count expected by chance."""
    n_pairs = pairs.agg(F.sum("cnt")).scalar()
    frequent_pairs = join_word_attributes(
        pairs.where(F.col("cnt") >= min_count),
        pairs.groupBy("first_word").agg(F.sum("cnt").alias("first_cnt")),
        pairs.groupBy("second_word").agg(F.sum("cnt").alias("second_cnt")),
    )
    # Divide before multiplying to avoid overflow on large counts.
    lift = (F.col("cnt") / F.col("first_cnt")) * (n_pairs / F.col("second_cnt"))
    return frequent_pairs.select(
        *pairs.columns, "first_cnt", "second_cnt", lift.alias("lift")
    )


def next_word_table(pairs: DataFrame, size: int = 3) -> DataFrame:
    """Return the most frequent next words for each word in `pair_frequencies`, for autocomplete."""
    transitions = pairs.withColumnsRenamed(
        {"first_word": "word", "second_word": "next_word"}
    )
    totals = transitions.groupBy("word").agg(F.sum("cnt").alias("total"))
    top_transitions = top_per_group(
        transitions, ["word"], [F.desc("cnt"), "next_word"], size
    )
    return top_transitions.join(totals, "word").selectExpr(
        "word", "place", "next_word", "cnt", "cnt / total AS probability"
    )


def word_pairs_across_lines(lines: DataFrame) -> DataFrame:
    """Return ``(pair, cnt, across_cnt)`` over whole files, including pairs spanning line breaks."""
    within_line_pairs = word_pairs(deduplicate_lines(lines)).select(
        "pair", F.lit(False).alias("across")
    )
    cross_line_pairs = _find_cross_line_pairs(lines).withColumn("across", F.lit(True))
    return (
        within_line_pairs.unionByName(cross_line_pairs)
        .groupBy("pair")
        .agg(F.count("*").alias("cnt"), F.count_if("across").alias("across_cnt"))
    )


def _find_cross_line_pairs(lines: DataFrame) -> DataFrame:
    """Pair the last word of each line with the first word of the file's next non-blank line.

    One file may dominate the corpus, so windows are partitioned by blocks of nearby offsets within
    each file to avoid skew. Each block is then aggregated into a single row for the next level.
    """
    spans = materialize(
        lines.where(text.has_word("line"))
        .select("file_id", "byte_offset", text.words("line").alias("words"))
        .selectExpr(
            "file_id",
            "byte_offset AS position",
            "element_at(words, 1) AS opening",
            "element_at(words, -1) AS closing",
        )
        .distinct()
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("position")
    pair = F.concat(F.lag("closing").over(block_window), F.lit(" "), "opening").alias(
        "pair"
    )
    pairs_by_level = []
    for bits in _BLOCK_BITS:
        blocks = spans.withColumn("block", F.expr(f"position DIV {2**bits}"))
        pairs_by_level.append(blocks.select(pair))
        spans = (
            blocks.groupBy("file_id", "block")
            .agg(
                F.min_by("opening", "position").alias("opening"),
                F.max_by("closing", "position").alias("closing"),
            )
            .withColumnRenamed("block", "position")
        )
    return reduce(DataFrame.unionByName, pairs_by_level).dropna()
