import random
import re

import pytest

from tallyrank.llm import queries
from tallyrank.llm.decontamination import find_contamination
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import (
    make_documents_df,
    generate_words,
    read_table_rows,
    text,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


def brute_force(documents, items, percent=80):
    def get_shingles(content):
        words = re.findall(r"[^\W_]+", (content or "").lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    item_sets = [(item_id, get_shingles(content)) for item_id, content in set(items)]
    return [
        (
            doc_id,
            item_id,
            len(item_set),
            len(item_set & doc_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in (
            (doc_id, get_shingles(content)) for doc_id, content in set(documents)
        )
        for item_id, item_set in item_sets
        if doc_id is not None
        and item_set
        and 100 * len(item_set & doc_set) >= percent * len(item_set)
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_detects_partial_and_split_items_of_varying_length(spark, percent):
    rng = random.Random(percent)
    items = [
        generate_words(f"item {n}", rng.choice([5, 9, 14, 20, 21, 54, 300]))
        for n in range(40)
    ]
    documents = []
    for doc_id in range(400):
        item = rng.choice(items)
        prefix = item[: round(len(item) * rng.uniform(0.5, 1.1))]
        split_index = rng.randrange(len(item))
        words = (
            prefix[:split_index]
            + generate_words(doc_id, rng.choice([0, 0, 2_000]))
            + prefix[split_index:]
        )
        documents.append((doc_id, " ".join(words)))
    items = list(enumerate(map(" ".join, items)))
    benchmark = make_benchmark_df(spark, items)
    result = find_contamination(
        make_documents_df(spark, documents), benchmark, min_percent=percent
    )
    expected = brute_force(documents, items, percent)
    assert 30 < len(expected) < 390
    assert_rows(result, expected)


@pytest.mark.parametrize("min_phrase_words", [1, 3])
def test_items_shorter_than_a_shingle_match_as_phrases(spark, min_phrase_words):
    rng = random.Random(min_phrase_words)

    def generate_rows(lengths, count):
        sizes = rng.choices(lengths, k=count)
        return list(enumerate(" ".join(rng.choices("abcde", k=size)) for size in sizes))

    def matches_item(content, item):
        return (
            content == item or len(item.split()) >= min_phrase_words and item in content
        )

    items = generate_rows([1, 2, 3, 4, 5], 30)
    documents = generate_rows([0, 1, 2, 3, 4, 5, 40], 200)
    expected = [
        (doc_id, item_id, 1, 1, 1.0)
        for doc_id, content in documents
        for item_id, item in items
        if matches_item(content, item)
    ]
    tables = make_documents_df(spark, [*documents, (200, None)]), make_benchmark_df(
        spark, items
    )
    assert_rows(
        find_contamination(*tables, min_phrase_words=min_phrase_words), expected
    )


def test_handles_edge_case_rows_threshold_ties_and_skew(spark, as_if_large):
    item = text("item", 14)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "Yes."),
        (5, "?"),
    ]
    documents = [
        *enumerate(
            [None, "", "?", "yes", "yes and no", text("item", 12), text("item", 11)]
        ),
        *[(7, f"{text('long', 200_000)} {item.upper().replace(' ', '!! ')}")] * 2,
        *((doc_id, item) for doc_id in (None, *range(10, 400))),
    ]
    expected = brute_force(documents, items)
    assert {row[0] for row in expected if row[0] < 10} == {3, 5, 7}
    result = find_contamination(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )
    assert_rows(result, expected)


@pytest.mark.parametrize(("documents", "items"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_rows(spark, documents, items):
    assert find_contamination(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    ).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, larger_sample_dir):
    documents = read_table_rows(larger_sample_dir, "documents", "doc_id", "text")
    items = read_table_rows(larger_sample_dir, "benchmark", "item_id", "text")
    result = queries.benchmark_contamination(spark, larger_sample_dir)
    assert_rows(result, brute_force(documents, items))
