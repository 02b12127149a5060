"""TextRank-style PageRank over the term co-occurrence graph of a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import text
from tallyrank.operators.graph.rank_flow import (
    DEFAULT_ITERATIONS,
    DEFAULT_RESET,
    compute_damped_ranks,
)
from tallyrank.operators.skew import lookup
from tallyrank.operators.text.tokens import term_tokens
from tallyrank.sources.scratch import materialize

# Stop word lists up to this total size are inlined in the query plan as a set of literals.
INLINE_STOP_WORD_BYTES = 256 * 1024


def word_graph_rank(
    lines: DataFrame,
    stop_word_lines: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """Return ``(term, n_edges, rank)``, linking terms that are adjacent after stop word removal."""
    pairs = (
        _extract_content_terms(lines, stop_word_lines)
        .select(F.inline(text.token_pairs("terms")))
        .where("first_word != second_word")
        .selectExpr(
            "least(first_word, second_word) AS a",
            "greatest(first_word, second_word) AS b",
        )
        .groupBy("a", "b")
        .count()
    )
    edges = materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (src, dst)", "count AS n_links")
    )
    vertices = materialize(
        edges.groupBy(F.col("src").alias("page")).agg(F.sum("n_links").alias("n_edges"))
    )
    ranks = compute_damped_ranks(edges, vertices, iterations, reset)
    return vertices.join(ranks, "page").withColumnRenamed("page", "term")


def _extract_content_terms(lines: DataFrame, stop_word_lines: DataFrame) -> DataFrame:
    """Return each line's ``terms`` in their original order, with stop words removed."""
    stop_words = term_tokens(stop_word_lines).select("term").distinct()
    tokenized = lines.select(text.terms("line").alias("terms"))
    n_bytes = stop_words.agg(F.sum(F.octet_length("term"))).first()[0] or 0
    if n_bytes <= INLINE_STOP_WORD_BYTES:
        stop_list = [row.term for row in stop_words.collect()]
        return tokenized.select(
            F.filter("terms", lambda term: ~term.isin(stop_list)).alias("terms")
        )

    with_line_ids = materialize(
        tokenized.withColumn("line_no", F.monotonically_increasing_id())
    )
    tokens = with_line_ids.select(
        "line_no", F.posexplode("terms").alias("index", "term")
    )
    ordered_terms = F.sort_array(F.collect_list(F.struct("index", "term")))["term"]
    content_tokens = lookup(tokens, stop_words, "term", "left_anti")
    return content_tokens.groupBy("line_no").agg(ordered_terms.alias("terms"))
