"""Count and locate vocabulary entries in a corpus. Matching is literal and case-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.operators.skew import lookup
from tallyrank.operators.text.matching import (
    count_possible_phrases,
    prefilter_by_vocabulary,
)
from tallyrank.operators.text.tokens import boundary_tokens, count_by_key
from tallyrank.sources.scratch import materialize


def vocabulary_entries(vocabulary_lines: DataFrame) -> DataFrame:
    """Return ``(vocabulary, word, n_mentions)`` for boundary tokens in ``(vocabulary, line)`` rows."""
    counts = count_by_key(boundary_tokens(vocabulary_lines), "vocabulary", "word")
    return counts.withColumnRenamed("cnt", "n_mentions")


def vocabulary_words(vocabulary_lines: DataFrame) -> DataFrame:
    """Return the distinct boundary tokens as a single ``word`` column."""
    return boundary_tokens(vocabulary_lines).select("word").distinct()


def filter_by_vocabulary(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep counts whose ``word`` is in the vocabulary. Aggregating before the join avoids skew."""
    return counts.join(vocabulary, "word", "left_semi").select(*counts.columns)


def vocabulary_count(lines: DataFrame, vocabulary_lines: DataFrame) -> DataFrame:
    """Return ``(word, cnt)`` for each entry that occurs as a boundary token in the corpus."""
    vocabulary = vocabulary_words(vocabulary_lines)
    return filter_by_vocabulary(
        count_by_key(
            prefilter_by_vocabulary(boundary_tokens(lines), vocabulary), "word"
        ),
        vocabulary,
    )


def vocabulary_coverage(lines: DataFrame, vocabulary_lines: DataFrame) -> DataFrame:
    """Return ``(vocabulary, word, cnt, n_files)`` for all vocabularies in one pass; 0 if unmatched."""
    entries = vocabulary_entries(vocabulary_lines).select("vocabulary", "word")
    word_stats = (
        count_by_key(
            prefilter_by_vocabulary(boundary_tokens(lines), entries), "word", "file_id"
        )
        .groupBy("word")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("n_files"))
    )
    return (
        entries.join(word_stats, "word", "left")
        .select(*entries.columns, "cnt", "n_files")
        .fillna(0)
    )


def phrase_count(lines: DataFrame, phrase_lines: DataFrame) -> DataFrame:
    """Return ``(phrase, cnt)`` for each listed phrase. Matches may overlap within a line."""
    phrase = F.array_join(text.words("line"), " ").alias("phrase")
    phrases = phrase_lines.select(phrase).where("phrase != ''").distinct()
    counts = count_possible_phrases(
        lines.select(text.words("line").alias("tokens")), phrases
    )
    return phrases.join(counts, "phrase", "left").fillna(0)


def keyword_in_context(
    lines: DataFrame, keyword_lines: DataFrame, width: int = 5
) -> DataFrame:
    """Build a concordance of every keyword occurrence, with ``width`` tokens on either side.

    Deduplication runs on the occurrences rather than the lines to avoid shuffling the whole corpus.
    """
    keywords = keyword_lines.select(
        F.explode(text.extract_word_tokens("line")).alias("word")
    ).distinct()
    tokens = (
        lines.withColumn("tokens", text.boundary_tokens("line"))
        .select("*", F.posexplode_outer("tokens").alias("index", "word"))
        .where("word IS NOT NULL")
    )
    token_no = F.col("index") + 1
    left_width = F.least("index", F.lit(width))
    occurrences = prefilter_by_vocabulary(tokens, keywords).select(
        "file_id",
        "byte_offset",
        token_no.alias("token_no"),
        "word",
        text.span_text("tokens", token_no - left_width, left_width).alias(
            "left_context"
        ),
        text.span_text("tokens", token_no + 1, width).alias("right_context"),
    )
    matches = lookup(materialize(occurrences.distinct()), keywords, "word", "left_semi")
    return matches.select(*occurrences.columns)
