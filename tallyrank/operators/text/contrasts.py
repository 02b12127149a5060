"""Word frequency comparisons across genres, days and corpora."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.operators.ordering import top_per_group
from tallyrank.operators.text.files import with_genre
from tallyrank.operators.text.tokens import count_by_key, term_tokens, whitespace_tokens
from tallyrank.sources.scratch import materialize


def top_terms_per_genre(
    lines: DataFrame, files: DataFrame, stop_word_lines: DataFrame, size: int = 100
) -> DataFrame:
    """Return ``(genre, place, term, cnt)`` for each genre's top terms, excluding stop words."""
    counts = count_by_key(term_tokens(with_genre(lines, files)), "genre", "term")
    filtered_counts = counts.join(term_tokens(stop_word_lines), "term", "left_anti")
    top_terms = top_per_group(filtered_counts, ["genre"], [F.desc("cnt"), "term"], size)
    return top_terms.select("genre", "place", "term", "cnt")


def daily_trending_words(
    lines: DataFrame, size: int = 20, min_count: int = 5
) -> DataFrame:
    """Return the words with the highest day-over-day count growth for each ``written_on`` date."""
    dated_lines = lines.selectExpr("date(written_at) AS written_on", "line").dropna()
    counts = count_by_key(whitespace_tokens(dated_lines), "written_on", "word")
    # Each word has one row per day, so window partitions stay small even for frequent words.
    prev_day = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("written_on"))
        .rangeBetween(-1, -1)
    )
    with_growth = (
        counts.withColumn("previous_cnt", F.zeroifnull(F.sum("cnt").over(prev_day)))
        .where(F.col("cnt") >= min_count)
        .withColumn("growth", F.expr("cnt / (previous_cnt + 1)"))
    )
    top_words = top_per_group(
        with_growth, ["written_on"], [F.desc("growth"), "word"], size
    )
    return top_words.select(
        "written_on", "place", "word", "cnt", "previous_cnt", "growth"
    )


def compare_corpora(
    lines: DataFrame, articles: DataFrame, min_count: int = 10
) -> DataFrame:
    """Compare term counts between a corpus and article bodies.

    A ``ratio`` above 1 means the term has a higher relative frequency in the corpus.
    """
    combined = lines.selectExpr("line", "true AS in_corpus").unionByName(
        articles.selectExpr("body AS line", "false AS in_corpus")
    )
    counts = materialize(
        term_tokens(combined)
        .groupBy("term")
        .agg(
            F.count_if("in_corpus").alias("corpus_cnt"),
            F.count_if(~F.col("in_corpus")).alias("article_cnt"),
        )
    )
    corpus_freq, article_freq = (
        F.try_divide(F.col(name) + 0.5, counts.agg(F.sum(name)).scalar())
        for name in ("corpus_cnt", "article_cnt")
    )
    frequent_terms = counts.where(
        F.col("corpus_cnt") + F.col("article_cnt") >= min_count
    )
    return frequent_terms.withColumn("ratio", corpus_freq / article_freq)
