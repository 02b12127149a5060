"""Test every query expressible in SQL against its SQL specification."""

from pathlib import Path

import pytest

from tallyrank.plans import specifications
from tallyrank.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql

QUERIES_WITH_SPEC = [name for name in QUERIES if specifications.exists(name)]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if name not in QUERIES_WITH_SPEC]
END_TO_END_JOBS = [
    "word_count",
    "word_pair_count",
    "vocabulary_count",
    "ranking_reports",
]


def select_spec_queries(default_queries):
    """Return pytest params, marking queries outside `default_queries` as exhaustive-only.

    Every query still runs on the edge-case data by default.
    """
    return [
        pytest.param(
            name, marks=[] if name in default_queries else [pytest.mark.exhaustive]
        )
        for name in QUERIES_WITH_SPEC
    ]


def assert_query_matches_spec(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), specifications.load(name), data_dir
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_query_matches_spec_on_edge_cases(spark, configure, odd_dir, name):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    assert_query_matches_spec(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", select_spec_queries([*END_TO_END_JOBS, "link_history", "repair_dump_links"])
)
def test_query_matches_spec_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_spec(spark, name, sample_dir)


@pytest.mark.parametrize("name", select_spec_queries(END_TO_END_JOBS))
def test_query_matches_spec_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_spec(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_handles_edge_cases(spark, odd_dir, name):
    assert QUERIES[name](spark, odd_dir).collect()


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_handles_empty_tables(spark, odd_dir, empty_dir, name):
    edge_case_result = QUERIES[name](spark, odd_dir)
    empty_result = QUERIES[name](spark, empty_dir)
    assert edge_case_result.dtypes == empty_result.dtypes
    assert len(empty_result.collect()) == (1 if name == "approx_distinct_counts" else 0)
