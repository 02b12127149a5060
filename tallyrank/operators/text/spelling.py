"""Suggest spelling corrections for rare terms using frequent terms at edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.ordering import most_frequent
from tallyrank.operators.skew import lookup
from tallyrank.operators.text.tokens import count_by_key, term_tokens
from tallyrank.sources.scratch import materialize

DEFAULT_MIN_COUNT = 5

# SQL expressions for one edit at zero-based position `at`. Terms never contain the `*` wildcard.
_SUBSTITUTION_EXPR = "left(term, at) || '*' || substr(term, at + 2)"
_INSERTION_EXPR = "left(term, at) || '*' || substr(term, at + 1)"
_DELETION_EXPR = "left(term, at) || substr(term, at + 2)"
_TRANSPOSITION_EXPR = (
    "left(term, at) || reverse(substr(term, at + 1, 2)) || substr(term, at + 3)"
)

_LONG_TERM_LENGTH = 40


def spelling_corrections(
    lines: DataFrame, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Return ``(term, cnt, n_candidates, correction, correction_cnt)`` per rare, digit-free term.

    A term is known if it occurs at least ``min_count`` times. Candidates are known terms one
    insertion, deletion, substitution or adjacent transposition away, found by joining on edit
    variants. The correction is the most frequent candidate, with ties broken lexicographically.
    """
    counts = materialize(
        count_by_key(term_tokens(lines), "term").where(~F.col("term").rlike(r"\p{Nd}"))
    )
    rare = counts.where(f"cnt < {min_count}")
    known = counts.where(f"cnt >= {min_count}")
    rare_variants = _generate_edit_variants(
        _prefilter_long_terms(rare, known),
        _SUBSTITUTION_EXPR,
        _INSERTION_EXPR,
        _DELETION_EXPR,
        _TRANSPOSITION_EXPR,
    )
    known_variants = _generate_edit_variants(
        _prefilter_long_terms(known, rare),
        f"if(at < length(term), {_SUBSTITUTION_EXPR}, term)",
    )
    corrections = (
        rare_variants.join(
            known_variants.toDF("candidate", "candidate_cnt", "form"), "form"
        )
        .select("term", "candidate", "candidate_cnt")
        .distinct()
        .groupBy("term")
        .agg(
            F.count("*").alias("n_candidates"),
            most_frequent("candidate", "candidate_cnt").alias("correction"),
            F.max("candidate_cnt").alias("correction_cnt"),
        )
    )
    return rare.join(corrections, "term", "left").fillna({"n_candidates": 0})


def _generate_edit_variants(terms: DataFrame, *edit_exprs: str) -> DataFrame:
    positions = terms.selectExpr(
        "term", "cnt", "explode(sequence(0, length(term))) AS at"
    )
    return positions.selectExpr(
        "term", "cnt", f"stack({len(edit_exprs)}, {', '.join(edit_exprs)}) AS form"
    )


def _prefilter_long_terms(terms: DataFrame, other_terms: DataFrame) -> DataFrame:
    """Drop long terms that share no prefix or suffix blocking key with ``other_terms``.

    The total size of a term's edit variants is quadratic in its length.
    """
    is_long = F.length("term") > _LONG_TERM_LENGTH
    blocking_keys = (
        _split_into_halves(other_terms.where(F.length("term") >= _LONG_TERM_LENGTH))
        .select("half")
        .distinct()
    )
    matched = lookup(
        _split_into_halves(terms.where(is_long)), blocking_keys, "half", "left_semi"
    )
    return terms.where(~is_long).unionByName(matched.drop("half").distinct())


def _split_into_halves(terms: DataFrame) -> DataFrame:
    """Hash each term's prefix and suffix to use as blocking keys.

    One edit leaves the first or second half of the shorter term unchanged. Either term in a pair
    may be the shorter one, so keys are generated for both cases.
    """
    with_lengths = terms.selectExpr(
        "*", "stack(2, length(term), length(term) - 1) AS shorter"
    )
    half_length = "int((shorter - 1) DIV 2)"
    hash_exprs = (
        f"xxhash64(shorter, {side}(term, {half_length}))" for side in ("left", "right")
    )
    return with_lengths.selectExpr(
        "term", "cnt", f"stack(2, {', '.join(hash_exprs)}) AS half"
    )
