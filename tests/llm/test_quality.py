"""The low-quality examples are synthetic text that has been deliberately corrupted."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyrank.llm import queries
from tallyrank.llm.calibration import Calibration
from tallyrank.llm.inputs import QUALITY, TOXICITY
from tallyrank.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from tallyrank.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    generate_words,
    read_table_rows,
    text,
)


def make_example_text(doc_id):
    """Generate a document's text. Every fourth ID gets one of three low-quality variants."""
    words = generate_words(doc_id, 40 + doc_id % 200)
    low_quality_texts = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:1] * len(words)),
    ]
    return " ".join(words) if doc_id % 4 else low_quality_texts[doc_id % 3]


TEXTS = {doc_id: make_example_text(doc_id) for doc_id in range(400)}
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]


def test_statistics_for_short_text():
    (row,) = text_statistics(pa.array(["other", "É é é!\nA1 #\nA1 #"])[1:])
    actual = dict(zip(STATISTICS, row, strict=True))
    expected = dict(
        letters=3 / 16, symbols=2 / 16, repeated_words=2 / 7, repeated_lines=1 / 3
    )
    assert {name: actual[name] ** 2 for name in expected} == pytest.approx(expected)
    assert actual["log_words"] == pytest.approx(np.log(8))


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 3))
    scales = np.array([1, 2, 0.5])
    features = FourierFeatures.draw(scales, 20_000, bandwidth=2, seed=1)(points)
    squared_distances = (((points[:, None] - points) / scales) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.04
    )


def test_distributed_fit_matches_closed_form_ridge_solution(spark):
    statistics_df = document_statistics(make_documents_df(spark, TEXTS))
    model = fit_quality_model(
        statistics_df, make_labels_df(spark, LABELS), n_features=40, penalty=2
    )
    design = model.features(
        text_statistics(pa.array([TEXTS[doc_id] for doc_id, _ in LABELS]))
    )
    targets = [label - 0.75 for _, label in LABELS]
    expected_weights = np.linalg.solve(
        design.T @ design + 2 * np.eye(40), design.T @ targets
    )
    assert model.weights == pytest.approx(expected_weights)


@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_calibration_matches_isotonic_regression(labels):
    curve = Calibration.pooled((1, score, label) for score, label in enumerate(labels))
    expected = [
        max(
            min(np.mean(labels[i : j + 1]) for j in range(score, len(labels)))
            for i in range(score + 1)
        )
        for score in curve.scores.astype(int)
    ]
    assert curve.probabilities == pytest.approx(expected)


def test_scores_unseen_texts_and_edge_case_rows(spark):
    long_text = "\n".join(text(line_number, 100) for line_number in range(1_500))
    rows = [*TEXTS.items(), (500, None), (501, ""), (502, " \n"), (503, long_text)]
    rows += [(None, TEXTS[1]), (1, TEXTS[1])]
    labels_df = make_labels_df(
        spark, [*LABELS, *LABELS[:9], (None, 0), (201, None), (999, 1)]
    )
    scores = score_quality(make_documents_df(spark, rows), labels_df).collect()
    score_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        (score_by_id[doc_id] >= 0.5) == (doc_id % 4 > 0) for doc_id in range(200, 400)
    )
    assert (
        score_by_id[500] == score_by_id[501] == score_by_id[502] == 0
        and score_by_id[None] == score_by_id[1]
    )
    assert score_by_id[503] >= 0.5


def test_empty_input(spark):
    assert (
        score_quality(
            make_documents_df(spark, {}), make_labels_df(spark, LABELS)
        ).collect()
        == []
    )
    unlabelled_df = score_quality(
        make_documents_df(spark, {1: "a"}), make_labels_df(spark, [])
    )
    assert unlabelled_df.collect() == [(1, 0.5)]


@pytest.mark.parametrize(
    ("labelling", "n_folds", "fold"), [(QUALITY, 3, 1), (TOXICITY, 4, 2)]
)
def test_training_labels_exclude_held_out_fold(
    spark, sample_dir, labelling, n_folds, fold
):
    ids = [row.doc_id for row in labelling.training_labels(spark, sample_dir).collect()]
    assert {zlib.crc32(b"%d" % doc_id) % n_folds for doc_id in ids} == {
        *range(n_folds)
    } - {fold}


def test_quality_scores_query_on_sample_data(spark, larger_sample_dir):
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, larger_sample_dir).collect()
    assert len(rows) == len(read_table_rows(larger_sample_dir, "documents", "doc_id"))
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.97
    )
