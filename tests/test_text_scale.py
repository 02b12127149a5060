"""Tests that n-gram counting keeps shuffles and tasks small on large text inputs."""

from collections import Counter

import pyarrow as pa
import pytest

from tallyrank.functions.grams import add_counts, gram_counts
from tallyrank.operators.skew import ROWS_PER_SLICE_SETTING
from tallyrank.operators.text import counts
from tests.builders import make_lines_df
from tests.comparison import assert_rows


@pytest.mark.parametrize(("lengths", "n_sent"), [((3, 4, 5), 9), ((4, 1), 15)])
def test_ngram_count_shuffles_each_position_once_and_preaggregates_hot_keys(
    spark, monkeypatch, configure, calls_of, lengths, n_sent
):
    monkeypatch.setattr(counts, "_LINES_PER_SAMPLED", 1)
    configure({ROWS_PER_SLICE_SETTING: "20"})
    shuffled_dfs = calls_of(counts, "fan_out")
    lines = ["a b c d e f", "a  b\tc d e g h", "a b", "", *["x x x x x"] * 30]
    expected_counts = Counter(
        (" ".join(words[start : start + length]), length)
        for words in map(str.split, lines)
        for length in lengths
        for start in range(len(words) - length + 1)
    )
    actual_df = counts.word_ngram_count(make_lines_df(spark, [*lines, None]), lengths)
    assert_rows(
        actual_df,
        [(*ngram, count) for ngram, count in expected_counts.items() if count > 1],
    )
    assert shuffled_dfs[0].count() == n_sent


@pytest.mark.parametrize("bytes_at_once", [1, 1000])
def test_gram_counts_keeps_documents_intact_for_any_chunk_size(
    monkeypatch, bytes_at_once
):
    monkeypatch.setattr("tallyrank.functions.grams.BYTES_AT_ONCE", bytes_at_once)
    texts = ["a é\r\né\ta \fé", "", " \n", "a é", "x\vy", "a"]
    batch = pa.record_batch({"lang": ["en"] * 5 + ["fr"], "text": texts})
    shards = {}
    for partial in pa.Table.from_batches(gram_counts([batch], n_shares=3)).to_pylist():
        shards.setdefault((partial["lang"], partial["share"]), []).append(partial)
    totals = pa.concat_tables(
        add_counts(pa.Table.from_pylist(partials)) for partials in shards.values()
    )
    assert sorted(tuple(row.values()) for row in totals.to_pylist()) == [
        ("en", "a", 3, 2),
        ("en", "a é", 3, 2),
        ("en", "x\vy", 1, 1),
        ("en", "é", 4, 2),
        ("en", "é a", 1, 1),
        ("fr", "a", 1, 1),
    ]
