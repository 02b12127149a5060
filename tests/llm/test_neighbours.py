import math

import numpy as np
import pytest

from tallyrank.llm import queries
from tallyrank.llm.dimension_scan import (
    Queries,
    Shard,
    split_column_blocks,
    inner_products,
)
from tallyrank.llm.neighbours import VectorIndex, nearest_neighbours
from tests.comparison import assert_rows
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    )


def compute_recall(rows, vectors, query_ids, k):
    """Return recall@k against brute-force search, asserting that scores and ordering are exact."""
    n_hits = 0
    for query_id in query_ids:
        scores = inner_products(vectors[query_id], vectors)
        ground_truth = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results = sorted(
            (row.rank, -row.score, row.vec_id)
            for row in rows
            if row.query_id == query_id
        )
        assert [result[0] for result in results] == list(range(1, k + 1))
        assert [result[1:] for result in results] == sorted(
            (-scores[result[2]], result[2]) for result in results
        )
        n_hits += len({result[2] for result in results} & {*ground_truth})
    return n_hits / (k * len(query_ids))


def make_clustered_vectors(n_vectors, n_dims):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, n_dims))[rng.integers(30, size=n_vectors)]
    return centres + 0.4 * rng.normal(size=(n_vectors, n_dims))


def test_scan_prunes_most_candidates_and_keeps_top_k():
    vectors = make_clustered_vectors(2_000, 96)
    ids = np.arange(2_000)
    rotation, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(96, 96)))
    ground_truth = np.argsort(-vectors[:50] @ vectors.T)[:, :10]
    min_scores = inner_products(vectors[:50], vectors[ground_truth[:, -1]])
    shard = Shard(ids, vectors, split_column_blocks(vectors @ rotation))
    pairs = shard.survivors(
        Queries(ids[:50], vectors[:50], min_scores), rotation, 10, 3
    )
    candidates = set(zip(*pairs, strict=True))
    assert len(candidates) < 600
    assert (
        sum(
            (query_id, vec_id) in candidates
            for query_id in range(50)
            for vec_id in ground_truth[query_id]
        )
        >= 495
    )


def test_index_splits_skewed_cluster_and_needs_few_probes(spark):
    vectors = make_clustered_vectors(6_000, 24)
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df)
    assert index.sizes.sum() == 6_000
    assert index.shards.selectExpr("max(size(ids))").first()[0] < 700

    queries_df = vectors_df.where("vec_id % 50 = 0").select("vec_id", "embedding")
    n_probes = index.probes_for(queries_df, 10, 0.96)
    assert n_probes < len(index.sizes) / 3
    results = index.search(queries_df, 10, n_probes).collect()
    assert compute_recall(results, vectors, range(0, 6_000, 50), 10) >= 0.95


def test_inner_product_search_handles_varying_norms(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_500, 16)) * rng.lognormal(size=(1_500, 1))
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    results = nearest_neighbours(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, k=5
    ).collect()
    assert compute_recall(results, vectors, range(0, 1_500, 5), 5) >= 0.9


def test_handles_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [3.0]),
        (12, [1.0, 1.0]),
        (13, [0.0, -1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    )
    result_df = nearest_neighbours(vectors_df.where("vec_id <= 10"), vectors_df, k=20)
    assert_rows(result_df, [(10, 1, 11, 3.0), (10, 2, 12, 3.0), (10, 3, 13, -2.0)])


@pytest.mark.parametrize(("n_queries", "n_vectors"), [(0, 0), (1, 0)])
def test_empty_input(spark, n_queries, n_vectors):
    vectors_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(
            vectors_df.limit(n_queries), vectors_df.limit(n_vectors)
        ).collect()
        == []
    )


def test_embedding_neighbours_query_on_sample_data(spark, larger_sample_dir):
    rows = sorted(
        read_table_rows(larger_sample_dir, "embeddings", "vec_id", "embedding")
    )
    result_df = queries.embedding_neighbours(spark, larger_sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    vectors = np.array([vector for _, vector in rows])
    assert (
        compute_recall(result_df.collect(), vectors, range(0, len(rows), 20), 20) >= 0.9
    )
