"""Tokenize the ``line`` column into one row per token, preserving all other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import text


def whitespace_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per ``word``, splitting on ASCII whitespace."""
    return lines.withColumn("word", F.explode(text.words("line"))).drop("line")


def boundary_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per ``word``: a run of either alphanumeric or punctuation characters."""
    return lines.withColumn("word", F.explode(text.boundary_tokens("line"))).drop(
        "line"
    )


def term_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per lowercased ``term``."""
    return lines.withColumn("term", F.explode(text.terms("line"))).drop("line")


def extract_bigrams(lines: DataFrame) -> DataFrame:
    """Return one row per ``(first_word, second_word)`` bigram within a line."""
    tokenized = lines.withColumn("_words", text.words("line"))
    return tokenized.select("*", F.inline(text.token_pairs("_words"))).drop(
        "line", "_words"
    )


def word_pairs(lines: DataFrame) -> DataFrame:
    """Return one row per ``pair``: two adjacent words in a line, joined by a space."""
    pair = F.concat_ws(" ", "first_word", "second_word")
    return (
        extract_bigrams(lines)
        .withColumn("pair", pair)
        .drop("first_word", "second_word")
    )


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows by key as ``cnt``. Map-side aggregation limits a hot key to one row per task."""
    return df.groupBy(*keys).agg(F.count("*").alias("cnt"))
