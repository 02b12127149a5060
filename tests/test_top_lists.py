"""Tests for every top-N report, using synthetic tables with ties at the rank cutoff."""

import pytest

from tallyrank.plans import specifications
from tallyrank.plans.catalog import QUERIES
from tallyrank.sources.scratch import materialize
from tests.builders import timestamp_at_hour, make_article_record, write_data_dir
from tests.comparison import assert_matches_sql

CYCLE_TITLES = [f"Ring {number}" for number in range(130)]
MISSING_TITLES = [f"Missing {number}" for number in range(20)]
WORDS = " ".join(f"w{number}" for number in range(130))


@pytest.fixture(scope="module")
def tied_dir(tmp_path_factory):
    """Write a dataset with tied pages in a link cycle. The two rankings differ as only one counts missing pages."""
    articles = [
        make_article_record(n, title, [CYCLE_TITLES[n - 1]], "alike")
        for n, title in enumerate(CYCLE_TITLES)
    ]
    articles += [
        make_article_record(
            200 + n, f"Fan {n}", [f"Fan {n}", *CYCLE_TITLES[90:110], *MISSING_TITLES]
        )
        for n in range(2)
    ]
    articles += [
        make_article_record(
            300, "Shouter", [title.upper() for title in CYCLE_TITLES[70:85]]
        )
    ]
    tables = {
        "article_dump": list(enumerate(articles)),
        "title_lists": [("universities", title) for title in CYCLE_TITLES],
        "corpus_lines": [
            (1, offset, WORDS, timestamp_at_hour(1), timestamp_at_hour(1))
            for offset in range(5)
        ],
        "corpus_files": [(1, "a.txt", "news", timestamp_at_hour(0))],
        "vocabulary_lines": [("glossary", "alike")],
    }
    return write_data_dir(tmp_path_factory.mktemp("ties"), tables)


@pytest.mark.parametrize(
    ("name", "n_places"),
    [
        ("top_terms_per_genre", 100),
        ("daily_trending_words", 20),
        ("file_keywords", 10),
        ("ranked_article_search", 10),
        ("top_pages_per_list", 100),
        ("ranking_reports", 100),
    ],
)
def test_top_n_report_truncates_ties_at_cutoff(spark, tied_dir, name, n_places):
    report_df = materialize(QUERIES[name](spark, tied_dir))
    assert report_df.selectExpr("max(place)").first()[0] == n_places
    assert_matches_sql(report_df, specifications.load(name), tied_dir)


def test_compare_rankings_includes_ranks_beyond_top_100(spark, tied_dir):
    comparison_df = materialize(QUERIES["compare_rankings"](spark, tied_dir))
    assert comparison_df.count() > 100
    assert_matches_sql(comparison_df, specifications.load("compare_rankings"), tied_dir)
