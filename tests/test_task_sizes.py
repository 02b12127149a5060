"""Tests that larger inputs increase the number of tasks rather than the size of each task."""

import pytest

from tallyrank.errors import IncompleteInputError
from tallyrank.jobs.counting import build_inverted_index, combine_counts
from tallyrank.operators import sizing
from tallyrank.operators.graph import neighbourhoods
from tallyrank.operators.text import files
from tests.brute_force import make_chain
from tests.builders import make_df, make_graph
from tests.comparison import assert_rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(sizing, "TEXT_BYTES_PER_TASK", 100)


def test_bounded_tasks_restores_spark_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), sizing.bounded_tasks(spark, 50):
        assert spark.range(9).repartition("id").rdd.getNumPartitions() == 50
        raise KeyError
    assert spark.conf.getAll == original_conf


def test_approx_page_reach_merges_sketches_in_bounded_tasks(spark, calls_of):
    materialized_dfs = calls_of(neighbourhoods, "materialize")
    reach_df = neighbourhoods.approx_page_reach(make_graph(spark, make_chain("p", 100)))
    assert_rows(reach_df, [(f"p{n}", f"p{n}", min(4, 100 - n)) for n in range(100)])
    assert len(materialized_dfs[-1].inputFiles()) == 10


@pytest.fixture
def lines(spark):
    """Return corpus lines with 1,000 bytes of text across 100 files."""
    rows = [(file_id, 0, f"the a{file_id:03} a") for file_id in range(100)]
    return make_df(spark, "file_id bigint, byte_offset bigint, line string", rows)


def test_inverted_index_is_aggregated_and_sorted_in_bounded_tasks(
    calls_of, lines, tmp_path
):
    materialized_dfs = calls_of(files, "materialize")
    index_df = build_inverted_index(lines, f"{tmp_path}/index")
    common_term_rows = [
        (term, n, 1, 0, 100) for term in ("the", "a") for n in range(100)
    ]
    assert_rows(
        index_df, common_term_rows + [(f"a{n:03}", n, 1, 0, 1) for n in range(100)]
    )
    assert len(materialized_dfs[0].inputFiles()) == len(index_df.inputFiles()) == 10


def test_file_stats_are_computed_in_bounded_tasks(spark, calls_of, lines):
    materialized_dfs = calls_of(files, "materialize")
    stats_df = files.corpus_file_stats(lines, make_df(spark, "corpus_files", []))
    assert_rows(
        stats_df, [(file_id, None, 1, 0, 0, 10, 3, 3) for file_id in range(100)]
    )
    assert len(materialized_dfs[-1].inputFiles()) == 10


def write_counts_dir(directory, text):
    directory.mkdir()
    (directory / "part-0").write_bytes(text.encode())
    (directory / "_SUCCESS").touch()
    return str(directory)


def test_combine_counts_sums_and_sorts_in_bounded_tasks(spark, tmp_path):
    text = "".join(f"{number:02}\t3\n" for number in range(100))
    input_dirs = [write_counts_dir(tmp_path / name, text) for name in "ab"]
    totals_df = combine_counts(spark, input_dirs, f"{tmp_path}/sum")
    assert_rows(totals_df, [(f"{number:02}", 6, 2) for number in range(100)])
    part_files = sorted(tmp_path.glob("sum/part-*"))
    assert "".join(path.read_text() for path in part_files) == text.replace(
        "\t3", "\t6"
    )
    assert len(totals_df.inputFiles()) == len(part_files) == 10


def test_combine_counts_sums_edge_case_lines_across_tasks(spark, tmp_path):
    # Synthetic data: BOM-prefixed, empty and duplicate keys, and a missing trailing newline.
    text_by_dir = {
        "a": "\ufeffa\t1\n" + "null\t1\r\n\t2\n" * 60 + "a\t5",
        "b": "\ufeffa\t2\n",
        "c": "",
    }
    input_dirs = [
        write_counts_dir(tmp_path / name, text) for name, text in text_by_dir.items()
    ]
    totals_df = combine_counts(spark, input_dirs, f"{tmp_path}/sum")
    assert_rows(
        totals_df, [("\ufeffa", 3, 2), ("null", 60, 60), ("", 120, 60), ("a", 5, 1)]
    )
    with pytest.raises(IncompleteInputError):
        combine_counts(spark, [*input_dirs, f"{tmp_path}/missing"], f"{tmp_path}/other")
