"""End-to-end tests of the CLI commands on text files."""

import json

import pytest

from tallyrank.cli import main
from tallyrank.jobs import ranking
from tallyrank.jobs.counting import WeeklyWordCounts
from tallyrank.jobs.editing import ArticleStore
from tallyrank.streaming.counts import read_stored_counts
from tests.builders import (
    SIX_ARTICLES,
    append_parquet_file,
    timestamp_at_hour,
    make_article_record,
    make_article_records,
)
from tests.comparison import assert_rows


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    (tmp_path / "corpus").write_bytes(b"the cat  the\tcat\r\nThe cat, the hat.\r\rsolo")
    (tmp_path / "words").write_text("cat, hat\ncat dog\n")
    (tmp_path / "_hidden").write_text("cat")
    (tmp_path / "list").write_text("Beta\nBeta\ngamma ray\nDelta\nNowhere\nAlpha \n")
    # The last record is deliberately truncated.
    (tmp_path / "dump").write_text(
        "\n".join([*make_article_records(SIX_ARTICLES), "9\tCut"])
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def read_text_output(output_dir):
    return "".join(part.read_text() for part in sorted(output_dir.glob("part-*")))


def test_count_commands_write_expected_output(run, tmp_path):
    assert run("word-count @corpus @a") == 0
    assert (
        read_text_output(tmp_path / "a")
        == "The\t1\ncat\t2\ncat,\t1\nhat.\t1\nsolo\t1\nthe\t3\n"
    )
    assert run("word-pair-count @corpus @b") == 0
    assert read_text_output(tmp_path / "b") == (
        "The cat,\t1\ncat the\t1\ncat, the\t1\nthe cat\t2\nthe hat.\t1\n"
    )
    assert run("vocabulary-count @corpus @c @words") == 0
    assert read_text_output(tmp_path / "c") == ",\t1\ncat\t3\nhat\t1\n"
    assert run("combine-counts @sum @a @c") == 0
    assert "\ncat\t5\n" in read_text_output(tmp_path / "sum")


@pytest.mark.parametrize(
    "command",
    ["", "word-count @corpus", "top-link-pages @dump @r --size 0", "query what @data"],
)
def test_rejects_invalid_arguments(run, command):
    with pytest.raises(SystemExit) as exc_info:
        run(command)
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("word-count @corpus @words", "already exists"),
        ("word-count @absent @out", "does not exist"),
        ("vocabulary-count @corpus @out @absent", "does not exist"),
        ("vocabulary-count @corpus @out @_hidden", "no readable file"),
        ("combine-counts @out @a @a/", "named twice"),
        ("top-graph-pages @dump @out --strict", "/dump, from byte 0 on: '9"),
        ("ranking-reports @dump @reports --reports listed", "needs a title list"),
    ],
)
def test_failed_commands_print_error_and_write_no_output(
    run, tmp_path, capsys, command, complaint
):
    assert run(command) == 1
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_vocabulary_count_fails_on_non_utf8_vocabulary(run, tmp_path):
    (tmp_path / "latin").write_bytes("café".encode("latin-1"))
    with pytest.raises(Exception, match="INVALID_UTF8_STRING"):
        run("vocabulary-count @corpus @out @latin")
    assert not (tmp_path / "out").exists()


def test_report_commands_write_top_ranked_pages(run, tmp_path, capsys, monkeypatch):
    assert run("top-link-pages @dump @links.txt --size 2") == 0
    assert json.loads(capsys.readouterr().out)["n_sources"] == 4
    first, second = (tmp_path / "links.txt").read_text().splitlines()
    assert first.startswith("Alpha has rank: 0.43133")
    assert second.startswith("Gamma Ray has rank: 0.41070")

    assert run("top-graph-pages @dump @graph.txt") == 0
    assert (
        (tmp_path / "graph.txt")
        .read_text()
        .startswith("Gamma Ray has pagerank score: 1.85493")
    )

    monkeypatch.delattr(ranking, "pagerank_graph")
    assert run("top-listed-pages @dump @list @listed.txt") == 0
    first, second = (tmp_path / "listed.txt").read_text().splitlines()
    assert first.startswith("Beta has rank : 1.17636")
    assert second.startswith("Delta has rank : 0.81429")


@pytest.mark.parametrize(
    ("command", "table", "n_rows"),
    [
        ("split-lines @corpus @out", "out", 4),
        ("read-vocabulary @words @out", "out", 4),
        ("validate-dump @dump @out", "out", 1),
        ("read-articles @dump @out @bad", "out", 6),
        ("extract-links @dump @out", "out", 10),
        ("build-page-graph @dump @out", "out/edges", 8),
        ("pagerank-links @dump @out --iterations 1", "out", 6),
        ("pagerank-graph @dump @out --iterations 1 --state @state", "out", 6),
        ("pagerank-graph @dump @out --tolerance 0.1 --reset 0.9", "out", 6),
    ],
)
def test_table_commands_write_expected_row_counts(
    spark, run, tmp_path, command, table, n_rows
):
    assert run(command) == 0
    assert spark.read.parquet(str(tmp_path / table)).count() == n_rows


def test_incremental_commands_update_stored_state(spark, run, tmp_path):
    for _ in range(2):
        assert run("merge-word-counts @words @weekly 2024-02-12") == 0
    merged_df = WeeklyWordCounts(spark, f"{tmp_path}/weekly").read()
    assert_rows(
        merged_df.select("word", "cnt"),
        [("cat,", 1), ("hat", 1), ("cat", 1), ("dog", 1)],
    )

    append_parquet_file(
        tmp_path / "feed",
        "article_changes",
        [
            (
                1,
                "delete",
                timestamp_at_hour(1),
                timestamp_at_hour(1),
                make_article_record(0, "A"),
            )
        ],
    )
    assert run("apply-changes @dump @feed @articles") == 0
    assert ArticleStore(spark, f"{tmp_path}/articles").articles().count() == 5

    append_parquet_file(
        tmp_path / "inbox", "corpus_lines", [(1, 0, "a a", None, timestamp_at_hour(0))]
    )
    assert run("stream-word-count @inbox @running") == 0
    assert_rows(read_stored_counts(spark, f"{tmp_path}/running"), [("a", 2)])


def test_query_command_runs_query_by_name(spark, run, sample_dir, tmp_path, capsys):
    assert run(f"query link_stats {sample_dir} @out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().n_links > 0
    with pytest.raises(SystemExit):
        run("query --help")
    assert "link_stats: Report the sizes" in capsys.readouterr().out
