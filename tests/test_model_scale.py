"""Check that the models minimise shuffles and give the same results however tables are split."""

import numpy as np
import pyarrow as pa
import pytest
from tallyrank.models import embeddings, naive_bayes
from tallyrank.operators import skew
from tests.builders import make_df
from tests.comparison import assert_rows


@pytest.mark.parametrize("limit", [0, 2, 10])
def test_skew_join_includes_keys_beyond_broadcast_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    df = make_df(
        spark, "id bigint, key string", enumerate(["the"] * 9 + ["rare", "new", None])
    )
    lookup_rows = [("the", 9, 1), ("the", 9, 2), ("rare", 1, 3), (None, 1, 4)]
    lookup_df = make_df(spark, "key string, n bigint, x bigint", lookup_rows)
    assert_rows(
        skew.join_skewed_lookup(df, lookup_df, "key", "n"),
        df.join(lookup_df, "key").collect(),
    )


@pytest.mark.parametrize("limit", [0, 1, 10])
def test_skew_join_can_keep_unmatched_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", limit)
    df = make_df(
        spark, "key string", [("the",), ("the",), ("rare",), ("new",), (None,)]
    )
    lookup_df = make_df(
        spark, "key string, n bigint", [("the", 9), ("rare", 1), (None, 1)]
    )
    result_df = skew.join_skewed_lookup(df, lookup_df, "key", "n", keep_unmatched=True)
    assert_rows(
        result_df, [("the", 9), ("the", 9), ("rare", 1), ("new", None), (None, None)]
    )


def test_mutual_information_avoids_shuffle_for_frequent_terms(
    spark, as_if_large, capsys
):
    pairs_df = make_df(
        spark, "low bigint, high bigint, cnt bigint", [(1, 2, 10), (3, 4, 10)]
    )
    terms_df = make_df(
        spark, "id bigint, cnt bigint", [(term_id, 10) for term_id in (1, 2, 3, 4)]
    )
    matrix_df = embeddings._mutual_information(pairs_df, terms_df, min_count=2)
    matrix_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    weight = float(np.float32(np.log(4) / 4))
    assert_rows(
        matrix_df, [(1, 2, weight), (2, 1, weight), (3, 4, weight), (4, 3, weight)]
    )


def test_frequent_features_are_scored_without_shuffling_by_feature(
    spark, as_if_large, capsys
):
    rows = [(item, feature, 1) for item in range(4) for feature in "ab"]
    features_df = make_df(spark, "item bigint, feature string, weight bigint", rows)
    labels_df = make_df(spark, "item bigint, label string", enumerate("xxyy"))
    scores_df = naive_bayes.leave_one_out_scores(features_df, labels_df, smoothing=2)
    scores_df.explain()
    assert "hashpartitioning(feature" not in capsys.readouterr().out
    assert scores_df.count() == 8
