"""Test sketch estimates against exact counts."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.functions import kernels
from tallyrank.operators.text import sketches
from tests.builders import make_df, timestamp_at_hour, make_lines_df


@pytest.fixture(scope="module")
def skewed_words():
    rng = random.Random(4)
    return [[f"w{int(50_000 ** rng.random())}" for _ in range(12)] for _ in range(6000)]


def extract_bigrams(lines):
    return [" ".join(pair) for words in lines for pair in itertools.pairwise(words)]


def test_approx_distinct_counts_are_within_five_percent(spark, skewed_words):
    rows = [
        (n % 2, n, " ".join(words), None, timestamp_at_hour(0))
        for n, words in enumerate(skewed_words)
    ]
    rows += [
        (2, 0, None, None, timestamp_at_hour(0)),
        (3, 0, "w1", None, timestamp_at_hour(0)),
    ]
    files = [
        (0, "a", "news", timestamp_at_hour(0)),
        (2, "b", "blank", timestamp_at_hour(0)),
        (3, "c", "all", timestamp_at_hour(0)),
    ]
    lines_by_group = {
        (False, "news"): skewed_words[0::2],
        (False, "unknown"): skewed_words[1::2],
        (False, "blank"): [],
        (False, "all"): [["w1"]],
        (True, "all"): skewed_words,
    }
    estimates = sketches.approx_distinct_counts(
        make_df(spark, "corpus_lines", rows), make_df(spark, "corpus_files", files)
    ).collect()
    assert len(estimates) == len(lines_by_group)
    for is_total, genre, n_words, n_pairs in estimates:
        lines = lines_by_group[is_total, genre]
        assert n_words == pytest.approx(len(set(itertools.chain(*lines))), rel=0.05)
        assert n_pairs == pytest.approx(len(set(extract_bigrams(lines))), rel=0.05)


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_approx_frequent_pairs_are_within_error_bounds(
    spark, skewed_words, n_partitions
):
    exact_counts = Counter(extract_bigrams(skewed_words))
    threshold = exact_counts.total() / 2000
    lines = make_lines_df(spark, [None, "", *map(" ".join, skewed_words)]).repartition(
        n_partitions
    )
    estimates = dict(sketches.approx_frequent_pairs(lines).collect())
    assert {
        pair for pair, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    assert estimates
    for pair, estimate in estimates.items():
        assert exact_counts[pair] >= threshold / 2
        assert abs(estimate - exact_counts[pair]) <= threshold / 2


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from("aaaabbcdefg"))), st.integers(1, 4))
def test_frequent_items_error_bound_holds_for_arbitrary_batches(batches, capacity):
    arrow_batches = [
        pa.record_batch({"item": pa.array(batch, pa.string())}) for batch in batches
    ]
    sketch = pa.Table.from_batches(
        kernels.frequent_items(iter(arrow_batches), capacity)
    ).to_pydict()
    estimates = dict(zip(sketch["item"], sketch["cnt"], strict=True))
    exact_counts = Counter(itertools.chain(*batches))
    assert estimates.pop(None) == exact_counts.total()
    assert len(estimates) <= capacity
    for item, count in exact_counts.items():
        assert (
            0 <= count - estimates.get(item, 0) <= exact_counts.total() / (capacity + 1)
        )


def test_vocabulary_counts_from_sketch_are_within_error_bounds(spark, skewed_words):
    exact_counts = Counter(itertools.chain(*skewed_words))
    sketch = sketches.build_token_sketch(
        make_lines_df(spark, [None, "", *map(" ".join, skewed_words)])
    )
    entries = [("first", f"w{i}") for i in range(3000)] + [("second", "w1 w1")]
    estimates = sketches.estimate_vocabulary_counts(
        sketch, make_df(spark, "vocabulary_lines", entries)
    )
    overcounts = sorted(
        row.estimate - exact_counts[row.word] for row in estimates.collect()
    )
    assert len(overcounts) == len(entries)
    assert overcounts[0] >= 0
    assert overcounts[-1] <= exact_counts.total() / 1000
    assert overcounts[-len(overcounts) // 100] <= exact_counts.total() / 10_000
