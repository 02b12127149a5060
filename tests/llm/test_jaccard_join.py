import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.llm import queries, tiles
from tallyrank.llm.components import find_connected_components
from tallyrank.llm.jaccard_join import similar_pairs, similarity_components
from tallyrank.llm.parity_sketches import SetComparison, JaccardThreshold, bit_sketches
from tallyrank.llm.words import Ragged, sizes_to_bounds, mix64
from tallyrank.sources.scratch import Workspace
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    read_table_rows,
    text,
    words_of,
)


def build_shingle_sets(texts, width):
    shingle_sets = {}
    for doc_id, content in texts.items():
        words = words_of((content or "").encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets[doc_id] = {
            " ".join(words[start : start + width]) for start in starts
        }
    return shingle_sets


def brute_force(texts, width, percent):
    shingle_sets = build_shingle_sets(texts, width)
    components = {doc_id: {doc_id} for doc_id in texts}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if (
            min_size
            and 100 * min_size >= percent * max_size
            and components[a] is not components[b]
        ):
            n_shared = len(left & right)
            if 100 * n_shared >= percent * (min_size + max_size - n_shared):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"edit{rng.randrange(50)}"]
    return words


@given(
    st.integers(0, 10**9),
    st.integers(1, 3000),
    st.sampled_from([30, 80, 85, 100]),
    st.floats(0, 1),
)
@settings(deadline=None, max_examples=200)
def test_sets_at_threshold_share_required_blocks(
    seed, union_size, percent, left_fraction
):
    values = mix64(np.arange(seed, seed + union_size, dtype=np.uint64))
    n_different = union_size * (100 - percent) // 100
    n_left = round(n_different * left_fraction)
    pair = [
        np.sort(values[n_left:]),
        np.sort(values[: union_size - n_different + n_left]),
    ]
    sets = Ragged(
        np.concatenate(pair), sizes_to_bounds([len(hashes) for hashes in pair])
    )

    sketches = JaccardThreshold(percent).banded_sketches(sets, spread=1.1)
    assert any(
        len(np.intersect1d(sketches.blocks[a], sketches.blocks[b]))
        >= max(sketches.needed[[a, b]])
        > 0
        for a in np.flatnonzero(sketches.owners == 0)
        for b in np.flatnonzero(sketches.owners == 1)
    )
    assert np.bitwise_count(np.bitwise_xor(*bit_sketches(sets, 3))).sum() <= n_different
    assert list(SetComparison(sets, JaccardThreshold(percent)).leaders()) == [0, 0]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 50)])
def test_handles_clusters_chains_and_boilerplate_in_small_tiles(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(tiles, "MAX_SLICE_WEIGHT", 8_000)
    rng = random.Random(percent)
    cluster = [
        apply_random_edits(generate_words("cloud", 90), rng.randint(1, 5), rng)
        for _ in range(150)
    ]
    chain = [
        generate_words("chain", 700)[start : start + 100] for start in range(0, 600, 6)
    ]
    prefixes = [
        generate_words("growing", 400)[: round(5 * 1.15**step)] for step in range(32)
    ]
    boilerplate = [
        generate_words("stock", 60) + generate_words(seed, rng.randint(1, 25))
        for seed in range(120)
    ]
    bodies = cluster + chain + prefixes + boilerplate
    ids = rng.sample(range(-9, 999), len(bodies))
    texts = dict(zip(ids, map(" ".join, bodies), strict=True))
    result = similarity_components(make_documents_df(spark, texts), width, percent)
    assert_rows(result, brute_force(texts, width, percent))


def test_pairs_link_representatives_to_each_other_and_to_exact_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_SLICE_WEIGHT", 8_000)
    rng = random.Random(2)
    bodies = {
        " ".join(
            apply_random_edits(generate_words("cloud", 90), rng.randint(0, 3), rng)
        )
        for _ in range(90)
    }
    texts = dict(enumerate(sorted(bodies)))
    shingle_sets = build_shingle_sets(texts, 5).items()
    pairs = [
        (b, a, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    ]
    result = similar_pairs(
        make_documents_df(spark, {**texts, 100: texts[3], 101: texts[3], 102: None})
    )
    assert_rows(
        result,
        [(100, 3, 1.0), (101, 3, 1.0), *(pair for pair in pairs if pair[2] >= 0.8)],
    )


def test_verification_scales_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_SLICE_WEIGHT", 30_000)
    original_compare = tiles.Tiles._compare
    assignment_counts = []
    monkeypatch.setattr(
        tiles.Tiles,
        "_compare",
        lambda *args: assignment_counts.append(args[1].distinct().count())
        or original_compare(*args),
    )
    texts = {doc_id: f"{text('page', 80)} visit{doc_id}" for doc_id in range(3_000)}
    result = similarity_components(make_documents_df(spark, texts))
    assert_rows(result.groupBy("component_id").count(), [(0, 3_000)])
    assert sum(assignment_counts) < 3_300


def test_handles_edge_case_rows_and_threshold_ties(spark):
    base_words = [f"w{i}" for i in range(23)]
    texts = {
        **dict(
            enumerate(
                [None, None, "", " \n", "One two", "one\tTWO", "É", "é", "a a a a a a"]
            )
        ),
        9: "a a a a",
        10: " ".join(base_words),
        11: " ".join(base_words[:20]),
        12: " ".join(base_words[4:]),
        13: text("long", 120_000),
        14: text("long", 110_000),
    }
    rows = [*texts.items(), (None, "one two"), (5, texts[5])]
    expected = brute_force(texts, 4, 85)
    assert expected[11:13] == [(11, 17, 10), (12, 16, 12)]
    assert_rows(similarity_components(make_documents_df(spark, rows), 4, 85), expected)


def test_empty_input_returns_no_rows(spark):
    assert similarity_components(make_documents_df(spark, {})).collect() == []


def test_merges_components_across_tasks(spark):
    ids = random.Random(1).sample(range(300), 300)
    edges = [*pairwise(ids), *((1_000, spoke) for spoke in range(900, 1_100))]
    with Workspace() as workspace:
        result = find_connected_components(
            make_df(spark, "a bigint, b bigint", edges), workspace, 200
        )
        assert_rows(
            result,
            [(n, 0) for n in range(1, 300)] + [(n, 900) for n in range(901, 1_100)],
        )


def test_query_matches_brute_force_on_sample_data(spark, larger_sample_dir):
    texts = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "text"))
    assert_rows(
        queries.similar_documents(spark, larger_sample_dir), brute_force(texts, 4, 85)
    )
