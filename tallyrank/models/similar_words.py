"""Approximate nearest neighbour search over unit word vectors, run until a target recall is met.

Words are sorted by random-hyperplane LSH signature, which places similar vectors close together
(Charikar, 2002), and compared within consecutive blocks. Blocks are assigned by row position, so
duplicate vectors cannot skew their size. Each additional sort order finds some of the missing
neighbours, so a larger vocabulary takes more rounds but reaches the same recall.
"""

import itertools
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions import vectors as algebra
from tallyrank.models.evaluation import Predictions, report_predictions
from tallyrank.operators.ordering import with_row_numbers, with_running_totals
from tallyrank.operators.sizing import size_tasks_for_rows
from tallyrank.operators.skew import fan_out, lookup
from tallyrank.sources.scratch import Workspace, materialize

_NEIGHBOURS_SCHEMA = "word {0}, others array<{0}>, similarities array<float>"
_PERMUTATIONS_PER_ROUND = 6
_SIGNATURE_BITS = 48
_RECALL_SAMPLE_SIZE = 1000
_ROUNDING_TOLERANCE = 1e-5


def similar_words(
    vectors: DataFrame,
    size: int = 10,
    target_recall: float = 0.97,
    block_size: int = 8192,
) -> Predictions:
    """Return ``(word, similar_words, similarities)`` rows and their measured recall.

    Neighbours are sorted by descending cosine similarity. Recall is measured on a sample of up to
    1,000 words, whose exact neighbours are found by brute force.
    """
    is_nonzero = "array_max(vector) > 0 OR array_min(vector) < 0"
    vectors = vectors.where(is_nonzero).select("word", "vector")
    top_k = vectors.sparkSession.createDataFrame(
        [], _NEIGHBOURS_SCHEMA.format("string")
    )
    recall = None
    with Workspace() as workspace:
        vocab = with_row_numbers(vectors, "word", workspace)
        encoded_cols = ["number AS word", "vector"]
        sample = (
            vocab.orderBy(F.xxhash64("word"))
            .limit(_RECALL_SAMPLE_SIZE)
            .selectExpr(*encoded_cols)
            .toArrow()
        )
        if len(sample) > 1:
            vectors, top_k = vocab.selectExpr(*encoded_cols), None
            brute_force = partial(algebra.nearest_of_few, few=sample, size=size)
            exact = vectors.mapInArrow(
                brute_force, _NEIGHBOURS_SCHEMA.format(_word_type(vectors))
            )
            ground_truth = workspace.store(_merge_neighbour_lists(exact, size))
            with size_tasks_for_rows(vocab, cost=4 * _PERMUTATIONS_PER_ROUND):
                for seed in itertools.count():
                    with Workspace() as scratch:
                        candidates = _search_blocks(
                            vectors, top_k, size, block_size, seed, scratch
                        )
                        top_k = workspace.store(
                            _merge_neighbour_lists(candidates, size), replacing=top_k
                        )
                    if (
                        recall := _compute_recall(top_k, ground_truth)
                    ) >= target_recall:
                        break
                top_k = materialize(_decode_word_ids(top_k, vocab))
    return report_predictions(
        top_k.withColumnRenamed("others", "similar_words"), "recall", recall
    )


def _search_blocks(
    vectors: DataFrame,
    top_k: DataFrame | None,
    size: int,
    block_size: int,
    seed: int,
    workspace: Workspace,
) -> DataFrame:
    """Run one LSH round and return ``top_k`` plus the candidates similar enough to enter it."""
    n_words = vectors.count()
    word_type = _word_type(vectors)
    n_orders = _PERMUTATIONS_PER_ROUND if n_words > block_size else 1
    hash_fn = partial(
        algebra.hyperplane_signs, n_orders=n_orders, n_planes=_SIGNATURE_BITS, seed=seed
    )
    hashed = workspace.store(
        vectors.mapInArrow(hash_fn, f"word {word_type}, signatures array<bigint>")
    )
    signatures = hashed.select(
        "word", F.posexplode("signatures").alias("order_no", "signature")
    )
    sort_keys = ["order_no", "signature", "word"]
    numbered = with_running_totals(signatures, sort_keys, workspace, position=F.lit(1))
    block = F.expr(f"(position - 1) % {n_words} DIV {block_size}")
    assignments = numbered.select("word", "order_no", block.alias("block"))
    if top_k is not None:
        full_lists = top_k.where(F.size("others") >= size)
        thresholds = full_lists.selectExpr("word", "array_min(similarities) AS bar")
        vectors = vectors.join(thresholds, "word", "left")
    blocks = fan_out(assignments.join(vectors, "word", "left"), "order_no", "block")
    candidates = blocks.groupBy("order_no", "block").applyInArrow(
        lambda table: algebra.nearest_in_block(table, size),
        _NEIGHBOURS_SCHEMA.format(word_type),
    )
    return (
        candidates
        if top_k is None
        else top_k.union(candidates.where("size(others) > 0"))
    )


def _word_type(vectors: DataFrame) -> str:
    return dict(vectors.dtypes)["word"]


def _decode_word_ids(top_k: DataFrame, vocab: DataFrame) -> DataFrame:
    """Map word ids back to words, preserving neighbour order."""
    neighbours = top_k.selectExpr(
        "word AS number", "posexplode(others) AS (place, other)"
    )
    decoded = lookup(neighbours, vocab.selectExpr("number AS other", "word"), "other")
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))[
        "word"
    ].alias("others")
    return (
        fan_out(decoded, "number")
        .groupBy("number")
        .agg(sorted_words)
        .join(top_k.selectExpr("word AS number", "similarities"), "number", "right")
        .join(vocab, "number")
        .selectExpr("word", "coalesce(others, array()) AS others", "similarities")
    )


def _merge_neighbour_lists(candidates: DataFrame, size: int) -> DataFrame:
    """Merge each word's candidates into its top ``size`` distinct neighbours, excluding itself.

    Assumes each word has only a few short candidate lists.
    """
    merged = F.flatten(F.collect_list(F.arrays_zip("similarities", "others")))
    return (
        fan_out(candidates, "word")
        .groupBy("word")
        .agg(F.sort_array(merged, asc=False).alias("finds"))
        .select("word", F.col("finds.others").alias("seen"), "finds.similarities")
        .withColumn(
            "others", F.expr(f"slice(array_except(seen, array(word)), 1, {size})")
        )
        .selectExpr(
            "word",
            "others",
            "transform(others, x -> similarities[array_position(seen, x) - 1]) AS similarities",
        )
    )


def _compute_recall(top_k: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, where a hit is any result at least as similar as the last true neighbour."""
    threshold_expr = f"array_min(similarities) - {_ROUNDING_TOLERANCE} AS bar"
    thresholds = ground_truth.selectExpr("word", "size(others) AS n", threshold_expr)
    n_hits = F.expr("size(filter(similarities, x -> x >= bar))")
    return top_k.join(thresholds, "word").agg(F.sum(n_hits) / F.sum("n")).first()[0]
