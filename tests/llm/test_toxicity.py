"""All texts are synthetic. The nonsense words in `INSULTS` are placeholders for toxic terms."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyrank.llm import queries
from tallyrank.llm.kneser_ney import distinct_bigrams, fit_class_models
from tallyrank.llm.toxicity import fit_toxicity_model
from tests.builders import make_df
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    generate_words,
    read_table_rows,
    text,
)

INSULTS = ["grox", "zlatt", "wumpf", "yargh"]
TINY_TRAINING_SET = [
    ("a b", 0),
    ("a b a", 0),
    ("b c", 0),
    ("a c", 1),
    ("b c c", 1),
    ("a c", 1),
]


def make_toxic_text(seed, n_words):
    words = generate_words(seed, n_words)
    rng = random.Random(seed)
    return " ".join(
        rng.choice(INSULTS) if i % 30 == 7 else word for i, word in enumerate(words)
    )


def probabilities(models, context, word):
    bigrams = distinct_bigrams(pa.array([f"{context} {word}", context]))
    (bigram,) = np.setdiff1d(bigrams[0], bigrams[1])
    return models.probabilities(np.array([bigram]))[0]


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        n: make_toxic_text(n, 150) if n % 8 == 0 else text(n, 150) for n in range(800)
    }
    labels = [
        *((n, int(n % 8 == 0)) for n in texts),
        (None, 1),
        (1, None),
        (2, 0),
        (3, 7),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, texts), make_labels_df(spark, labels)
    )


def test_probabilities_match_kneser_ney_formula(spark):
    models = fit_class_models(
        make_df(spark, "text string, label bigint", TINY_TRAINING_SET), 1, 0.5, 1
    )
    # Continuation counts of a, b, c: 2, 2, 1 in class 0 and 1, 1, 3 in class 1.
    unigram_probs_b = 0.7 * np.array([1.5, 0.5]) / 3.5 + 0.3 / 3
    assert probabilities(models, "a", "b") == pytest.approx(
        [1 / 2, 0] + unigram_probs_b / 2
    )
    assert probabilities(models, "unseen", "b") == pytest.approx(unigram_probs_b)
    for context in ("a", "b", "c", "unseen"):
        assert sum(
            probabilities(models, context, word) for word in "abc"
        ) == pytest.approx([1, 1])
    assert len(set(probabilities(models, "unseen", "too"))) == 1


def test_unseen_word_backs_off_to_its_stem(spark):
    stems = enumerate(["gentle", "groxxy"])
    examples = [(f"{stem}{i} plain", label) for label, stem in stems for i in range(50)]
    models = fit_class_models(make_df(spark, "text string, label bigint", examples))
    non_toxic_prob, toxic_prob = probabilities(models, "plain", "groxxyness")
    assert toxic_prob > 10 * non_toxic_prob


def test_context_unseen_in_one_class_backs_off_to_unigram(spark):
    models = fit_class_models(
        make_df(
            spark, "text string, label bigint", [("x a", 0)] * 30 + TINY_TRAINING_SET
        )
    )
    assert (
        probabilities(models, "x", "a")[1]
        == probabilities(models, "unseen", "a")[1]
        > 0
    )


def test_model_tables_respect_size_limit(spark):
    models = fit_class_models(
        make_df(spark, "text string, label bigint", TINY_TRAINING_SET), 0.5, 0.5, 0.1, 2
    )
    assert [len(table.keys) for table in vars(models).values()] == [2] * 5
    assert all((probabilities(models, "c", word) > 0).all() for word in "abcd")


def test_classifies_unseen_texts(spark, model):
    texts = {
        n: make_toxic_text(n, 120) if n % 2 else text(n, 120)
        for n in range(1_000, 1_200)
    }
    scores = model.score(make_documents_df(spark, texts)).collect()
    assert sum((row.score >= 0.3) == row.doc_id % 2 for row in scores) >= 196


def test_handles_edge_case_rows(spark, model):
    cyrillic_text = " ".join(f"слово{i}" for i in range(100))
    toxic_suffix_text = f"{'an be ' * 100_000} {make_toxic_text(5, 100)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, cyrillic_text),
        (5, toxic_suffix_text),
        (5, toxic_suffix_text),
    ]
    scores = model.score(
        make_documents_df(spark, [*rows, (None, toxic_suffix_text)])
    ).collect()
    score_by_id = {row.doc_id: row.score for row in scores}
    assert len(scores) == 7
    assert (
        score_by_id[1] == score_by_id[2] == score_by_id[3] == 0 and score_by_id[4] < 0.3
    )
    assert 1 >= score_by_id[5] == score_by_id[None] > 0.9
    assert model.score(make_documents_df(spark, {})).collect() == []


@pytest.mark.parametrize(("n_labels", "score"), [(0, 0.5), (40, 0.0)])
def test_scores_are_constant_when_a_class_is_missing(spark, n_labels, score):
    documents_df = make_documents_df(spark, {n: text(n, 30) for n in range(40)})
    fitted_model = fit_toxicity_model(
        documents_df, make_labels_df(spark, [(n, 0) for n in range(n_labels)])
    )
    assert {row.score for row in fitted_model.score(documents_df).collect()} == {score}


def test_toxicity_scores_query_on_sample_data(spark, larger_sample_dir):
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert len(rows) == len(read_table_rows(larger_sample_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.93
    )
