"""Tests for the inverted index and file keyword jobs, covering scan counts and edge-case rows."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyrank.jobs.counting import build_inverted_index
from tallyrank.operators import sizing, skew
from tallyrank.operators.text import files
from tests.builders import make_df
from tests.comparison import assert_rows

LINES_SCHEMA = "file_id bigint, byte_offset bigint, line string"

# Synthetic data: terms of varying document frequency, then duplicate, null and term-free lines.
ROWS = [
    *((n, 0, f"The the half{n % 2} few{n % 15} own{n}") for n in range(30)),
    *(
        (n, 50, " ".join(f"w{word_id}" for word_id in range(n, 3 * n)))
        for n in range(12)
    ),
    *[(3, 20, "the late, late own3")] * 3,
    (4, 20, None),
    (40, 0, None),
    (41, 0, ""),
    (42, 0, " ... "),
    (43, 0, "\U0001f600 \u0301"),
    (44, 0, "\U00010428"),
    (45, 0, "- _"),
    (46, 0, "\u0663"),
    (None, 7, "the few1 stray"),
]


def expected_index(rows):
    """Return ``(term, file_id, cnt, first_offset, n_files)`` rows sorted by term and file ID."""
    offsets = defaultdict(list)
    for file_id, offset, line in set(rows):
        for term in re.findall(r"\w+", (line or "").lower()):
            offsets[term, file_id].append(offset)
    n_files = Counter(term for term, _ in offsets)
    keys = sorted(offsets, key=lambda key: (key[0], key[1] is not None, key[1]))
    return [
        (*key, len(offsets[key]), min(offsets[key]), n_files[key[0]]) for key in keys
    ]


def read_part_files(output_dir):
    tables = map(pq.read_table, sorted(output_dir.glob("part-*")))
    return [[tuple(row.values()) for row in table.to_pylist()] for table in tables]


def test_index_estimates_input_size_once(spark, calls_of, tmp_path):
    sizing_calls = calls_of(sizing, "text_tasks")
    build_inverted_index(make_df(spark, LINES_SCHEMA, ROWS), f"{tmp_path}/index")
    assert len(sizing_calls) == 1


def test_index_needs_no_extra_scan_or_sort_for_rare_terms(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    files.inverted_index(make_df(spark, LINES_SCHEMA, ROWS)).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"FileScan parquet \[term#\d+,file_id", plan)) == 1
    assert plan.count(" Exchange ") == plan.count("Sort ") == 1


@pytest.mark.parametrize(
    ("window_rows", "n_broadcast"), [(1000, 1000), (3, 1000), (3, 1), (1, 5)]
)
def test_index_is_complete_and_sorted_across_window_and_broadcast_thresholds(
    spark, as_if_large, monkeypatch, tmp_path, window_rows, n_broadcast
):
    monkeypatch.setattr(files, "_WINDOW_ROWS", window_rows)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", n_broadcast)
    build_inverted_index(make_df(spark, LINES_SCHEMA, ROWS), f"{tmp_path}/index")
    parts = read_part_files(tmp_path / "index")
    assert len(parts) > 1
    assert [row for part in parts for row in part] == expected_index(ROWS)


def test_index_splits_skewed_term_across_partitions(spark, as_if_large, tmp_path):
    rows = [(file_id, 0, "the") for file_id in range(5000)]
    build_inverted_index(make_df(spark, LINES_SCHEMA, rows), f"{tmp_path}/index")
    parts = read_part_files(tmp_path / "index")
    assert max(map(len, parts)) < len(rows) / 2
    assert [row for part in parts for row in part] == expected_index(rows)


@pytest.mark.parametrize("n_broadcast", [0, 5, 1000])
def test_keyword_tf_idf_counts_only_files_with_terms(spark, monkeypatch, n_broadcast):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", n_broadcast)
    index = expected_index(ROWS)
    scores_by_file = defaultdict(list)
    total_files = len({row[1] for row in index} - {None})
    for term, file_id, cnt, _, n_files in index:
        scores_by_file[file_id].append(
            (term, cnt, cnt * math.log(total_files / n_files))
        )
    expected = [
        (file_id, rank, *row)
        for file_id, rows in scores_by_file.items()
        for rank, row in enumerate(
            sorted(rows, key=lambda row: -round(row[2], 6))[:10], 1
        )
    ]
    assert_rows(files.file_keywords(make_df(spark, LINES_SCHEMA, ROWS)), expected)


@pytest.mark.parametrize("rows", [[], [(1, 0, None)], [(1, 0, "?")]])
def test_corpus_without_terms_has_no_keywords(spark, rows):
    assert_rows(files.file_keywords(make_df(spark, LINES_SCHEMA, rows)), [])


def test_keywords_need_no_extra_scan_for_file_count_or_broadcast(
    spark, as_if_large, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 5)
    n_rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(
        lambda: n_rows_read.add(1) or True, "boolean"
    ).asNondeterministic()
    keywords_df = files.file_keywords(
        make_df(spark, LINES_SCHEMA, ROWS).where(count_row_udf())
    )
    keywords_df.collect()
    keywords_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert n_rows_read.value == 2 * len(ROWS)
    assert "Subquery" not in plan
    assert len(re.findall(r"FileScan parquet \[[^]]*file_id", plan)) == 2
    assert plan.count("+- BroadcastExchange") == 1
