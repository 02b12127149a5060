"""Test the query plan properties that let jobs scale to large, skewed tables."""

import random

import pytest
from pyspark.sql import functions as F

from tallyrank.operators.articles.links import build_adjacency_parts, distinct_links
from tallyrank.operators.graph import pages
from tallyrank.operators.graph.link_rank import pagerank_links
from tallyrank.operators.graph.rank_flow import RankPropagator
from tallyrank.operators.graph.standings import top_pages
from tallyrank.operators.ordering import with_running_totals, top_per_group
from tallyrank.operators.skew import ROWS_PER_SLICE_SETTING, lookup
from tallyrank.operators.text import counts, matching, vocabulary, word_graph
from tallyrank.plans import inputs, specifications
from tallyrank.plans.catalog import QUERIES
from tallyrank.sources.scratch import Workspace, materialize
from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("count", [counts.word_count, counts.word_pair_count])
def test_counts_read_one_column_and_shuffle_once(spark, sample_dir, plan_of, count):
    plan = plan_of(count(inputs.corpus(spark, sample_dir)))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan
    assert "Python" not in plan


def test_vocabulary_prefilter_runs_before_shuffle(
    spark, as_if_large, sample_dir, plan_of
):
    vocabulary_df = inputs.load_vocabularies(spark, sample_dir, "watchlist")
    plan = plan_of(
        vocabulary.vocabulary_count(inputs.corpus(spark, sample_dir), vocabulary_df)
    )
    assert plan.count("BroadcastHashJoin") == 1
    assert plan.index("partial_count") < plan.index("BroadcastHashJoin")


def test_dump_lines_are_parsed_only_once(spark, sample_dir, plan_of):
    plan = plan_of(distinct_links(inputs.outlines(spark, sample_dir)))
    assert plan.count("split(rtrim(") == 1
    assert plan.count("regexp_extract_all(") == 1


def test_pagerank_iterations_reuse_edge_shuffle(
    spark, as_if_large, sample_dir, plan_of
):
    ranks = pagerank_links(
        distinct_links(inputs.outlines(spark, sample_dir)), iterations=4
    )
    ranks.collect()
    assert plan_of(ranks).count("ReusedExchange") == 3


@pytest.mark.parametrize("n_hub_links", [1, 60])
def test_join_does_not_shuffle_bucketed_edges(spark, as_if_large, plan_of, n_hub_links):
    src_expr = f"if(id < {n_hub_links}, 0, id) AS src"
    edges = materialize(
        spark.range(90).selectExpr(src_expr, "id + 1 AS dst", "1L AS n_links")
    )
    propagator = RankPropagator(edges, spark.range(91).toDF("page"))
    expected = propagator.contributions(propagator.start()).collect()
    with Workspace() as workspace:
        propagator.bucket_edges(workspace)
        contributions = propagator.contributions(propagator.start())
        plan = plan_of(contributions)
        assert "Bucketed: true" in plan and plan.count("Exchange") == 1
        assert ("_salt" in plan) == (n_hub_links > 1)
        assert_rows(contributions, expected)
    assert spark.sql("SHOW TABLES LIKE 'tallyrank*'").isEmpty()


def test_top_k_limit_is_applied_before_shuffle(spark, plan_of):
    ranks_df = spark.range(10_000).selectExpr(
        "id % 3 AS list", "string(id) title", "id / 7 rank"
    )
    assert "TakeOrderedAndProject" in plan_of(top_pages(ranks_df))
    per_group_plan = plan_of(top_per_group(ranks_df, ["list"], ["rank"], 100))
    assert per_group_plan.index("Exchange") < per_group_plan.index("100, Partial")


def test_top_k_is_salted_above_window_group_limit_threshold(spark, configure):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": "-1"})
    df = spark.range(50).selectExpr("id % 2 AS list", "id")
    top_k = top_per_group(df, ["list"], [F.desc("id")], 2)
    assert_rows(top_k, [(0, 48, 1), (0, 46, 2), (1, 49, 1), (1, 47, 2)])


def test_hot_key_is_spread_across_join_partitions(spark, as_if_large, configure):
    configure({ROWS_PER_SLICE_SETTING: "100", "spark.sql.shuffle.partitions": "16"})
    df = spark.range(30_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup(df, df.groupBy("key").count(), "key")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 16


def test_hot_key_is_detected_in_highly_compressed_table(spark, plan_of):
    df = materialize(spark.range(2_000_000).selectExpr("id DIV 1000000 AS key"))
    assert "_salt" in plan_of(lookup(df, spark.range(2).toDF("key"), "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_does_not_change_join_results(spark, as_if_large, how):
    keys = ["hot"] * 20 + [None] * 10 + ["unmatched"] * 10 + ["cold"]
    df = make_df(spark, "id bigint, key string", enumerate(keys))
    lookup_df = make_df(
        spark, "key string, x bigint", [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    )
    assert_rows(
        lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how).collect()
    )


def test_hot_bigint_key_matches_int_join_key(spark, as_if_large):
    df = spark.range(30).selectExpr("7L AS key", "id")
    lookup_df = spark.range(1).selectExpr("int(id + 7) AS key")
    assert_rows(lookup(df, lookup_df, "key"), df.collect())


def test_long_adjacency_list_is_split_into_consecutive_parts(spark, as_if_large):
    links = make_df(
        spark, "src string, dst string", [("a", "z"), *(("hub", x) for x in "edcba")]
    )
    assert_rows(
        build_adjacency_parts(links, part_size=3),
        [("a", 1, ["z"], 1), ("hub", 1, ["a", "b", "c"], 5), ("hub", 2, ["d", "e"], 5)],
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_large):
    numbers = random.Random(1).sample(range(1, 201), 200)
    df = make_df(spark, "n bigint", [(number,) for number in numbers])
    totals = with_running_totals(df, ["n"], place=F.lit(1), total=F.col("n"))
    assert_rows(totals, [(n, n, n * (n + 1) // 2) for n in numbers])


@pytest.mark.parametrize(
    ("name", "module", "limit", "value"),
    [
        ("vocabulary_count", matching, "SIEVE_BUCKETS", 2),
        ("vocabulary_coverage", matching, "SIEVE_BUCKETS", 2),
        ("phrase_count", matching, "SIEVE_BUCKETS", 2),
        ("keyword_in_context", matching, "SIEVE_BUCKETS", 2),
        ("unlinked_title_mentions", matching, "SIEVE_BUCKETS", 2),
        ("word_graph_rank", word_graph, "INLINE_STOP_WORD_BYTES", 1),
        ("graph_triplets", pages, "REPEATS_PER_TASK", 2),
    ],
)
def test_results_match_spec_when_size_limit_is_exceeded(
    spark, monkeypatch, odd_dir, name, module, limit, value
):
    monkeypatch.setattr(module, limit, value)
    assert_matches_sql(
        QUERIES[name](spark, odd_dir), specifications.load(name), odd_dir
    )
