import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrank.llm import queries
from tallyrank.llm.recompression import window_anchors
from tallyrank.llm.substring_dedup import deduplicate_substrings
from tallyrank.llm.words import mix64
from tests.comparison import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    read_table_rows,
    text,
    words_of,
)


def brute_force_dedup(texts, window):
    seen, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        deduplicated[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated


def assert_matches_brute_force(spark, texts, window, extra_rows=()):
    rows = deduplicate_substrings(
        make_documents_df(spark, [*texts.items(), *extra_rows]), window
    ).collect()
    assert len(rows) == len(texts)
    assert {row.doc_id: words_of(row.text) for row in rows} == brute_force_dedup(
        texts, window
    )
    for row in rows:
        assert row.n_words == len(words_of(texts[row.doc_id]))
        assert row.n_words - len(words_of(row.text)) == row.n_removed
        assert row.n_removed == sum(span.end - span.start for span in row.removed)


@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 2, 3, 50]),
    st.sampled_from([1, 2, 7, 16, 50]),
)
@settings(deadline=None, max_examples=150)
def test_equal_windows_get_equal_anchors_in_any_context(seed, vocab_size, width):
    rng = random.Random(seed)
    fragments = [
        rng.choices(range(vocab_size), k=k) for k in rng.choices([1, 2, 3, 30, 70], k=5)
    ]
    anchor_by_window = {}
    for _ in range(3):
        repeat_counts = rng.choices([1, 1, 2, 9], k=12)
        tokens = [
            token for count in repeat_counts for token in rng.choice(fragments) * count
        ]
        anchors = window_anchors(mix64(np.array(tokens, np.uint64) + 1), width)
        assert len(anchors) == max(len(tokens) - width + 1, 0)
        for start, anchor in enumerate(anchors):
            assert (
                anchor_by_window.setdefault(
                    tuple(tokens[start : start + width]), anchor
                )
                == anchor
            )


def test_anchors_are_long_and_shared_by_neighbouring_windows():
    anchors = window_anchors(mix64(np.arange(20_000, dtype=np.uint64)), 50)
    assert np.median(anchors >> 58) >= 12
    assert len(set(anchors)) < len(anchors) / 8


@pytest.mark.parametrize(
    ("window", "n_letters"), [(1, 400), (7, 3), (50, 2), (50, 500)]
)
def test_deduplicates_spliced_and_periodic_texts(spark, as_if_large, window, n_letters):
    rng = random.Random(window)
    source_words = [f"w{token}" for token in rng.choices(range(n_letters), k=1500)]

    def sample_fragment():
        start = rng.randrange(len(source_words))
        periodic = source_words[start : start + rng.randint(1, 4)] * rng.randint(5, 60)
        return (
            periodic
            if rng.random() < 0.2
            else source_words[start : start + rng.randint(1, 130)]
        )

    ids = rng.sample(range(-50, 1000), 60)
    texts = {
        doc_id: " ".join(sample_fragment() + sample_fragment() + sample_fragment())
        for doc_id in ids
    }
    assert_matches_brute_force(spark, texts, window)


def test_handles_edge_case_rows(spark):
    passage = generate_words("passage", 50)
    texts = {
        0: None,
        1: "",
        2: " \n",
        3: " ".join(passage * 2),
        4: "\t\v".join(passage),
        5: " ".join([*passage[:49], "end"]),
        6: "\xa0".join(passage),
        7: " ".join(passage).upper(),
        8: f"{text('long', 150_000)} {' '.join(passage)} end",
        **dict.fromkeys(range(10, 400), text("copy", 80)),
    }
    assert_matches_brute_force(
        spark, texts, 50, [(None, texts[7]), (3, texts[3]), (4, texts[4])]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    deduplicated_df = deduplicate_substrings(
        make_documents_df(spark, {1: "b c d", 2: " é\n\nb c\td  x\ty "}), window=3
    )
    assert_rows(
        deduplicated_df.where("doc_id = 2"), [(2, 6, 3, [(1, 4)], " é\n\nx\ty ")]
    )


def test_empty_input(spark):
    assert deduplicate_substrings(make_documents_df(spark, {})).collect() == []


def test_repeated_passages_query_on_sample_data(spark, larger_sample_dir):
    texts = dict(read_table_rows(larger_sample_dir, "documents", "doc_id", "text"))
    word_counts = {doc_id: len(words_of(content)) for doc_id, content in texts.items()}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(words),
            sha256(" ".join(words).encode()).hexdigest(),
        )
        for doc_id, words in brute_force_dedup(texts, 50).items()
    ]
    assert_rows(queries.repeated_passages(spark, larger_sample_dir), expected)
