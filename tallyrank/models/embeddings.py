"""Word embeddings from co-occurrence counts, with each word's nearest neighbours.

Builds a word-context matrix of positive pointwise mutual information (PPMI) and reduces it to its
leading components (Levy, Goldberg and Dagan, 2015). Unlike Word2Vec in MLlib, this never holds the
vocabulary on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.models.factorization import reduce_rows
from tallyrank.models.similar_words import similar_words
from tallyrank.operators.sizing import size_tasks_for_text
from tallyrank.operators.skew import join_skewed_lookup
from tallyrank.operators.text.tokens import count_by_key, term_tokens
from tallyrank.sources.scratch import Workspace, materialize

# Raising context counts to this power keeps rare contexts from dominating.
_CONTEXT_SMOOTHING = 0.75
_SHRINKAGE_COUNT = 10


def word_embeddings(lines: DataFrame, size: int = 10) -> DataFrame:
    """Return ``(word, cnt, vector, similar_words, similarities)`` for terms seen at least twice."""
    vectors = word_vectors(lines)
    return vectors.join(similar_words(vectors, size).rows, "word", "left").selectExpr(
        *vectors.columns,
        "coalesce(similar_words, array()) AS similar_words",
        "coalesce(similarities, array()) AS similarities",
    )


def word_vectors(
    lines: DataFrame, dimensions: int = 48, window: int = 2, min_count: int = 2
) -> DataFrame:
    """Return ``(word, cnt, vector)`` with unit vectors, or zero vectors for words with no context.

    Terms below ``min_count`` get no vector but are still used as contexts.
    """
    counts = count_by_key(term_tokens(lines), F.col("term").alias("word"))
    with Workspace() as workspace:
        with size_tasks_for_text(lines, "line", cost=window / 4):
            terms = materialize(counts.withColumn("id", F.xxhash64("word")))
            pairs = workspace.store(_count_cooccurrences(lines, window))
            matrix = workspace.store(
                _mutual_information(pairs, terms, min_count), replacing=pairs
            )
        row_vectors = reduce_rows(matrix, dimensions, passes=2)
    term_vectors = terms.where(F.col("cnt") >= min_count).join(
        row_vectors, "id", "left"
    )
    vector_expr = f"coalesce(vector, array_repeat(0f, {dimensions})) AS vector"
    return materialize(term_vectors.selectExpr("word", "cnt", vector_expr))


def _count_cooccurrences(lines: DataFrame, window: int) -> DataFrame:
    """Return ``(low, high, cnt)`` for unordered term id pairs at most ``window`` tokens apart."""
    nearby = F.concat(
        *(text.token_pairs("terms", distance) for distance in range(1, window + 1))
    )
    pairs = lines.select(text.terms("line").alias("terms")).select(F.inline(nearby))
    ids = F.xxhash64("first_word"), F.xxhash64("second_word")
    return count_by_key(
        pairs, F.least(*ids).alias("low"), F.greatest(*ids).alias("high")
    )


def _mutual_information(
    pairs: DataFrame, terms: DataFrame, min_count: int
) -> DataFrame:
    """Return the sparse word-context PPMI matrix as ``(row, column, value)``.

    PMI is biased towards rare terms, so values are shrunk when the word or context count is low.
    """
    term_counts = pairs.selectExpr("explode(array(low, high)) AS id", "cnt")
    marginals = term_counts.groupBy("id").agg(F.sum("cnt").alias("total"))
    totals = materialize(marginals.join(terms.select("id", "cnt"), "id"))
    smoothed_sum = totals.agg(F.sum(F.pow("total", _CONTEXT_SMOOTHING))).first()[0]
    for side in ("low", "high"):
        term_stats = totals.toDF(side, f"{side}_total", f"{side}_cnt")
        pairs = join_skewed_lookup(pairs, term_stats, side, f"{side}_total")
    low = "low, low_total, low_cnt"
    high = "high, high_total, high_cnt"
    aliases = "row, total, row_cnt, column, context_total, context_cnt"
    positive_pairs = (
        pairs.selectExpr(
            "cnt", f"stack(2, {low}, {high}, {high}, {low}) AS ({aliases})"
        )
        .withColumn(
            "chance", F.pow("context_total", _CONTEXT_SMOOTHING) / F.lit(smoothed_sum)
        )
        .where(f"row_cnt >= {min_count} AND cnt > total * chance")
    )
    shrinkage = " * ".join(
        f"(1 / (1 + pow({_SHRINKAGE_COUNT} / {cnt}, 2)))"
        for cnt in ("row_cnt", "context_cnt")
    )
    return positive_pairs.selectExpr(
        "row", "column", f"float({shrinkage} * ln(cnt / total / chance)) AS value"
    )
