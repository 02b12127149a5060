import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyrank.llm import queries
from tallyrank.llm.mixing import Recipe, mix_sources
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpora import read_table_rows, with_conflicting_columns, words_of

SCHEMA = "doc_id bigint, domain string, lang string, source string, text string"


def corpus(spark, sizes_by_leaf):
    """Create one document for each word count listed under a ``(domain, lang, source)`` leaf."""
    rows = [
        (*path, "w " * size) for path, sizes in sizes_by_leaf.items() for size in sizes
    ]
    return with_conflicting_columns(
        make_df(spark, SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    )


def sum_sampled_tokens(rows):
    totals = Counter()
    for row in rows:
        totals[row.domain, row.lang, row.source] += row.n_taken
    return totals


def allocate_fair_shares(capacities, weights, budget, path=()):
    """Recursively allocate exact weighted shares until the budget or all capacity is exhausted."""
    if len(path) == 3:
        return {path: budget}
    limits, allocated = Counter(), Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            limits[leaf[: len(path) + 1]] += capacity
    while (remaining := budget - allocated.total()) and (
        unsaturated := [c for c in limits if allocated[c] < limits[c]]
    ):
        total_weight = sum(weights.get(child, 1) for child in unsaturated)
        for child in unsaturated:
            share = Fraction(remaining * weights.get(child, 1), total_weight)
            allocated[child] = min(limits[child], allocated[child] + share)
    shares = (
        allocate_fair_shares(capacities, weights, allocated[child], child)
        for child in limits
    )
    return {
        leaf: share for child_shares in shares for leaf, share in child_shares.items()
    }


def test_reallocates_shortfall_to_siblings_before_ancestors(spark):
    sizes_by_leaf = {
        "aex": [10],
        "aey": [900],
        "afx": [900],
        "bex": [30],
        "bfx": [40],
        "cex": [900],
    }
    recipe = Recipe({("a",): 2, ("b",): 1, ("c",): 1}, total_tokens=670, max_epochs=1)
    expected = {"aex": 10, "aey": 190, "afx": 200, "bex": 30, "bfx": 40, "cex": 200}
    totals = sum_sampled_tokens(
        mix_sources(corpus(spark, sizes_by_leaf), recipe).collect()
    )
    assert totals == {tuple(path): tokens for path, tokens in expected.items()}


@pytest.mark.parametrize("budget", [101, 20_000, 10**7])
def test_samples_fair_shares_as_contiguous_prefixes_for_random_tree(
    spark, as_if_large, budget
):
    rng = random.Random(budget)
    paths = {tuple(rng.choices("abc", k=3)) for _ in range(25)}
    doc_counts = {path: rng.choice([1, 5, 300]) for path in sorted(paths)}
    sizes_by_leaf = {
        path: rng.choices(range(1, 40), k=n_docs) for path, n_docs in doc_counts.items()
    }
    weights = {path[: rng.randint(1, 3)]: rng.randint(1, 9) for path in sorted(paths)}
    recipe = Recipe(weights, budget, max_epochs=3, seed=4)
    mixed = mix_sources(corpus(spark, sizes_by_leaf), recipe)
    rows = mixed.withColumn("turn", F.xxhash64(F.lit(4), "epoch", "doc_id")).collect()

    capacities = {path: 3 * sum(sizes) for path, sizes in sizes_by_leaf.items()}
    totals = sum_sampled_tokens(rows)
    assert totals.total() == min(budget, sum(capacities.values()))
    assert all(
        abs(totals[p] - x) < 3
        for p, x in allocate_fair_shares(capacities, weights, budget).items()
    )
    offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.epoch, row.turn)):
        path = row.domain, row.lang, row.source
        assert row.token_offset == offsets[path]
        assert row.epoch == row.token_offset // sum(sizes_by_leaf[path])
        offsets[path] += row.n_tokens


def test_mix_depends_on_seed_but_not_partitioning(spark):
    documents = corpus(spark, {"abc": [3] * 100})
    baseline = mix_sources(documents, Recipe(total_tokens=100)).collect()
    assert_rows(
        mix_sources(documents.repartition(7), Recipe(total_tokens=100)), baseline
    )
    assert set(
        mix_sources(documents, Recipe(total_tokens=100, seed=1)).collect()
    ) != set(baseline)


def test_handles_edge_case_rows_wildcards_and_zero_weights(spark):
    rows = [
        *[(1, None, None, None, "w " * 100_000)] * 2,
        *[
            (2, "a", "en", "x", None),
            (3, "a", "en", "y", ""),
            (4, "a", "en", "y", "w w"),
        ],
        *[
            (5, "a", "de", "x", "w"),
            (6, "b", "de", "x", "w"),
            (None, "c", "en", "x", "w"),
        ],
    ]
    recipe = Recipe(
        {("*", "de"): 0, ("b", "de"): 1, (None,): 2}, total_tokens=50, max_epochs=2
    )
    mixed = mix_sources(with_conflicting_columns(make_df(spark, SCHEMA, rows)), recipe)
    assert_rows(
        mixed.select("doc_id", "epoch", "n_taken"),
        [(1, 0, 44), (4, 0, 2), (4, 1, 2), (6, 0, 1), (6, 1, 1)],
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(corpus(spark, {}), Recipe(total_tokens=5)).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"weights": {("a",): -1}}, {"weights": {(): 1}}, {"max_epochs": 0}]
)
def test_rejects_invalid_recipes(wrong):
    with pytest.raises(ValueError):
        Recipe(**wrong)


def test_query_matches_domain_weights_without_python_udfs(
    spark, larger_sample_dir, capsys
):
    mixed = queries.source_mix(spark, larger_sample_dir)
    mixed.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    texts = read_table_rows(larger_sample_dir, "documents", "text")
    total_tokens = sum(len(words_of(text)) for (text,) in texts)
    shares = dict(
        mixed.groupBy("domain").agg(F.sum("n_taken") / total_tokens).collect()
    )
    assert shares == pytest.approx({"web": 0.5, "books": 0.3, "science": 0.2}, abs=1e-4)
