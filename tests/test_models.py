"""Test the learned models against brute-force results, synthetic structure and held-out data."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyrank.models import classifiers, embeddings, link_prediction
from tallyrank.models.language_model import PairModel
from tallyrank.models.naive_bayes import leave_one_out_scores
from tallyrank.models.similar_words import similar_words
from tallyrank.operators.articles.records import project_articles
from tallyrank.operators.graph import shared_neighbours
from tallyrank.plans import inputs
from tests import brute_force
from tests.builders import make_df, make_graph, timestamp_at_hour, make_lines_df
from tests.comparison import assert_rows


def generate_topic_text(rng, topic, n_words):
    """Return a line of random synthetic words, each prefixed with the topic letter."""
    return " ".join(f"{topic}{rng.randrange(25)}" for _ in range(n_words))


def test_stored_language_model_sums_to_one_including_unseen_bigrams(spark, tmp_path):
    PairModel.fit(
        make_lines_df(spark, ["a b a b c", "c c d", "solo", None]), f"{tmp_path}/model"
    )
    pairs = [(first, second) for first in ["a", "b", "c", "new"] for second in "abcdz"]
    pairs_df = make_df(spark, "first_word string, second_word string", pairs)
    scored = PairModel.load(spark, f"{tmp_path}/model").score(pairs_df).collect()
    totals = Counter()
    for first, second, probability in scored:
        totals[first] += probability
        assert (probability > 0) == (second != "z")
    assert totals == pytest.approx(dict.fromkeys(["a", "b", "c", "new"], 1))


def test_leave_one_out_scores_match_training_without_the_item(spark):
    words = {1: "ab", 2: "abc", 3: "cd", 4: "de", 5: ""}
    rows = [(item, word, 1) for item in words for word in words[item]]
    features = make_df(spark, "item bigint, feature string, weight bigint", rows)

    def score_second_item(label):
        rows = [(1, "x"), (2, label), (3, "y"), (4, "y"), (5, "x")]
        labels = make_df(spark, "item bigint, label string", rows)
        return leave_one_out_scores(features, labels, smoothing=2).where("item = 2")

    unlabelled_scores = score_second_item(None).collect()
    assert {row.candidate for row in unlabelled_scores} == {"x", "y"}
    for label in ("x", "one of a kind"):
        assert_rows(score_second_item(label), unlabelled_scores)


def test_genre_classifier_accuracy_is_well_above_chance(spark, larger_sample_dir):
    files = inputs.corpus_files(spark, larger_sample_dir)
    predictions = classifiers.classify_file_genre(
        inputs.corpus(spark, larger_sample_dir), files
    )
    hits = [
        row.genre == row.predicted_genre
        for row in predictions.rows.collect()
        if row.genre
    ]
    assert predictions.quality == pytest.approx(np.mean(hits))
    assert predictions.quality > 0.7


def test_sole_labelled_file_gets_no_prediction(spark):
    texts = {1: "a b", 2: "?!", 3: "  ", 4: None}
    lines = make_df(
        spark,
        "corpus_lines",
        [(n, 0, text, None, timestamp_at_hour(0)) for n, text in texts.items()],
    )
    files = make_df(
        spark,
        "corpus_files",
        [
            (1, "a", "news", timestamp_at_hour(0)),
            (3, "c", "legal", timestamp_at_hour(0)),
        ],
    )
    predictions = classifiers.classify_file_genre(lines, files)
    assert_rows(predictions.rows, [(1, "news", None), (2, None, "news")])


def test_listed_pages_score_higher_than_unlisted_pages(spark, larger_sample_dir):
    titles = inputs.load_universities(spark, larger_sample_dir)
    scored = classifiers.suggest_list_members(
        inputs.articles(spark, larger_sample_dir), titles
    )
    rows = scored.rows.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    listed_scores = [row.score for row in rows if row.is_listed]
    unlisted_scores = [row.score for row in rows if not row.is_listed]
    auc = (np.sign(np.subtract.outer(listed_scores, unlisted_scores)).mean() + 1) / 2
    assert scored.quality == pytest.approx(auc, abs=0.001)
    assert auc > 0.9


def test_link_suggestions_match_brute_force(spark, monkeypatch):
    for limit, value in {
        "NARROW_DEGREE": 5,
        "HUBS_PER_PAGE": 2,
        "TILE_SIDE": 20,
    }.items():
        monkeypatch.setattr(shared_neighbours, limit, value)
    links = brute_force.random_links(seed=5, n_pages=70, n_links=160)
    links["index"] = list(links)[:50]
    neighbours = brute_force.build_undirected_adjacency(links)
    targets = brute_force.build_adjacency(links)
    in_degree = Counter(target for linked in targets.values() for target in linked)

    def score(page, candidate):
        closeness = sum(
            len(neighbours[via]) ** -0.5
            for via in neighbours[page] & neighbours[candidate]
        )
        return round(closeness * (1 + in_degree[candidate]) ** 0.25, 9)

    expected = []
    for page in links:
        candidates = (
            set().union(*(neighbours[via] for via in neighbours[page]))
            - targets[page]
            - {page}
        )
        top_k = sorted(
            (-score(page, candidate), candidate) for candidate in candidates
        )[:4]
        expected += [
            (page, position, candidate)
            for position, (_, candidate) in enumerate(top_k, start=1)
        ]
    suggestions = link_prediction.suggest_links(
        make_graph(spark, links), size=4, popularity_weight=0.25
    )
    assert_rows(suggestions, expected)


def test_candidate_with_many_shared_neighbours_ranks_first_regardless_of_their_degree(
    spark,
):
    links = {}
    for degree in (64, 65, 1000):
        page, candidate = f"a{degree}", f"twin{degree}"
        for via in range(20):
            leaf_pages = [f"{degree}.{via}.{i}" for i in range(degree - 2)]
            links[f"via{degree}.{via}"] = [page, candidate, *leaf_pages]
            links[f"near{degree}.{via}"] = [
                page,
                *(f"near{degree}.{via}.{n}" for n in range(3)),
            ]
    links |= {target: [] for targets in links.values() for target in targets}
    suggestions = link_prediction.suggest_links(make_graph(spark, links))
    top_suggestions = suggestions.where("page_key LIKE 'a%' AND place = 1")
    assert_rows(
        top_suggestions,
        [(f"a{degree}", 1, f"twin{degree}") for degree in (64, 65, 1000)],
    )


def test_recovers_popularity_weight_from_synthetic_data(spark):
    features = spark.range(200_000).selectExpr(
        "rand(1) + 0.1 AS closeness", "id % 50 AS n_sources"
    )
    log_odds = "2 * ln(closeness) + 0.6 * log1p(n_sources) - 2"
    sampled_df = features.selectExpr(
        "*", f"rand(2) < 1 / (1 + exp(-({log_odds}))) AS drawn"
    )
    training_df = sampled_df.selectExpr(
        "closeness",
        "n_sources + int(drawn) AS n_sources",
        "nullif(drawn, false) AS linked",
    )
    assert link_prediction.learn_popularity_weight(training_df) == pytest.approx(
        0.3, abs=0.02
    )


def test_predicts_links_missing_from_cliques(spark):
    cliques = {
        f"{prefix}{n}": [f"{prefix}{m}" for m in range(6)]
        for prefix in "abc"
        for n in range(6)
    }
    earlier_graph = make_graph(spark, cliques | {"a0": ["a1", "a2"]})
    later_graph = make_graph(spark, cliques | {"b0": ["c0", "new"], "new": ["a0"]})
    suggestions = link_prediction.suggest_links(earlier_graph)
    evaluation = link_prediction.evaluate_suggestions(
        suggestions, earlier_graph, later_graph
    )
    assert_rows(
        evaluation.rows,
        [("a0", position, f"a{position + 2}", True) for position in (1, 2, 3)],
    )
    assert evaluation.quality == 0.75


def test_similar_words_share_a_topic(spark):
    rng = random.Random(6)
    lines = [generate_topic_text(rng, topic, 8) for topic in "xyz" for _ in range(200)]
    edge_case_lines = [None, "", "once", "Lonely", "lonely!"]
    embedding_rows = embeddings.word_embeddings(
        make_lines_df(spark, lines + edge_case_lines), size=3
    ).collect()
    assert len(embedding_rows) == 3 * 25 + 1
    for row in embedding_rows:
        if row.word == "lonely":
            assert (row.cnt, row.similar_words, set(row.vector)) == (2, [], {0})
        else:
            assert np.linalg.norm(row.vector) == pytest.approx(1, abs=1e-5)
            assert [neighbour[0] for neighbour in row.similar_words] == [
                row.word[0]
            ] * 3
            assert row.word not in row.similar_words
            assert row.similarities == sorted(row.similarities, reverse=True)


def compute_recall(embedding_rows):
    """Return nearest-neighbour recall@10 over a sample of 500 words."""
    vectors = {
        row.word: np.array(row.vector) for row in embedding_rows if any(row.vector)
    }
    matrix = np.array(list(vectors.values()))
    hits = []
    for row in random.Random(0).sample(
        [row for row in embedding_rows if row.word in vectors], 500
    ):
        threshold = np.sort(matrix @ vectors[row.word])[-11]
        hits += [
            vectors[neighbour] @ vectors[row.word] >= threshold - 1e-6
            for neighbour in row.similar_words
        ]
    return sum(hits) / 5_000


def test_blocked_nearest_neighbour_search_has_high_recall(spark):
    rng = np.random.default_rng(7)
    points = np.repeat(rng.normal(size=(100, 32)), 12, axis=0)
    points += 0.6 * rng.normal(size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(i), point.tolist()) for i, point in enumerate(points)]
    vectors = spark.createDataFrame(rows, "word string, vector array<float>")
    true_neighbours = np.argsort(-(points @ points.T), axis=1)[:, 1:6]
    results = similar_words(vectors, size=5, block_size=109).rows.collect()
    hits = [
        int(neighbour) in true_neighbours[int(row.word)]
        for row in results
        for neighbour in row.similar_words
    ]
    assert sum(hits) > 0.95 * true_neighbours.size
