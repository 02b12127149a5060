"""Approximate counts using bounded-size sketches, for corpora where exact counts are too costly."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import kernels, text
from tallyrank.operators.text.files import with_genre
from tallyrank.operators.text.tokens import boundary_tokens, count_by_key, word_pairs
from tallyrank.operators.text.vocabulary import vocabulary_entries
from tallyrank.sources.scratch import materialize

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# For N tokens, hash collisions add an average overcount of N / 131,072 per count-min sketch row.
_SKETCH_DEPTH = 5
_SKETCH_WIDTH = 2**17


def approx_distinct_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Estimate distinct word and pair counts per genre and for the whole corpus (genre ``all``).

    Only one sketch per task and genre is shuffled, and the total is the union of those sketches.
    """
    tokens = (
        with_genre(lines, files)
        .select("genre", text.words("line").alias("words"))
        .select("*", F.posexplode_outer("words").alias("index", "word"))
        .selectExpr("genre", "word", "concat(word, ' ', get(words, index + 1)) AS pair")
    )
    sketches = tokens.groupBy("genre").agg(
        F.hll_sketch_agg("word", _REGISTER_BITS).alias("n_words"),
        F.hll_sketch_agg("pair", _REGISTER_BITS).alias("n_pairs"),
    )
    sketches = materialize(sketches).withColumn("is_total", F.lit(False))
    total = sketches.agg(
        F.hll_union_agg("n_words").alias("n_words"),
        F.hll_union_agg("n_pairs").alias("n_pairs"),
    ).withColumns({"is_total": F.lit(True), "genre": F.lit("all")})
    estimates = [
        F.hll_sketch_estimate(name).alias(name) for name in ("n_words", "n_pairs")
    ]
    return sketches.unionByName(total).select("is_total", "genre", *estimates)


def approx_frequent_pairs(lines: DataFrame, inverse_support: int = 2000) -> DataFrame:
    """Return ``(pair, estimate)`` for pairs with at least 1 / ``inverse_support`` of all N pairs.

    Each task builds a Misra-Gries summary with ``4 * inverse_support`` counters, and only the
    summaries are shuffled. Their sums undercount by less than N / (4 * inverse_support) regardless
    of row order or partitioning, so pairs down to 75% of the threshold may also be returned.
    """
    summarize = partial(kernels.frequent_items, capacity=4 * inverse_support)
    pairs = word_pairs(lines).select("pair")
    summaries = materialize(pairs.mapInArrow(summarize, kernels.FREQUENT_ITEMS_SCHEMA))
    n_pairs = summaries.where("item IS NULL").agg(F.sum("cnt")).scalar()
    return (
        summaries.where("item IS NOT NULL")
        .groupBy(F.col("item").alias("pair"))
        .agg(F.sum("cnt").alias("estimate"))
        .where(F.col("estimate") >= n_pairs * 0.75 / inverse_support)
    )


def build_token_sketch(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of the boundary tokens, with at most 655,360 ``(cell, cnt)`` rows.

    Sketches from multiple corpora can be merged by summing ``cnt`` per cell.
    """
    return count_by_key(
        boundary_tokens(lines).select(_explode_sketch_cells("word")), "cell"
    )


def estimate_vocabulary_counts(
    sketch: DataFrame, vocabulary_lines: DataFrame
) -> DataFrame:
    """Return ``(vocabulary, word, estimate)`` from `build_token_sketch` output. Never undercounts."""
    probes = vocabulary_entries(vocabulary_lines).select(
        "vocabulary", "word", _explode_sketch_cells("word")
    )
    return (
        probes.join(sketch, "cell", "left")
        .groupBy("vocabulary", "word")
        .agg(F.min(F.zeroifnull("cnt")).alias("estimate"))
    )


def _explode_sketch_cells(token_col: str) -> Column:
    """Generate the token's ``cell`` index for each row of the sketch."""
    cells = [
        row * _SKETCH_WIDTH + F.pmod(F.xxhash64(F.lit(row), token_col), _SKETCH_WIDTH)
        for row in range(_SKETCH_DEPTH)
    ]
    return F.explode(F.array(*cells)).alias("cell")
