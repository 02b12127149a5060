"""Test streaming jobs across micro-batches and restarts, with duplicate and late-arriving rows."""

import datetime
import os

import pytest
from pyspark.errors import StreamingQueryException

from tallyrank.operators.articles.records import project_articles
from tallyrank.sources.stored_table import StoredTable
from tallyrank.streaming import counts, links
from tallyrank.streaming.runner import read_file_stream
from tests.builders import (
    append_parquet_file,
    make_dump_df,
    timestamp_at_hour,
    make_lines_df,
    make_article_record,
)
from tests.comparison import assert_rows


class StreamHarness:
    """Manage the input directory and state store path for a streaming job under test."""

    def __init__(self, spark, base_dir, table_name):
        self._spark = spark
        self._inbox = base_dir / "inbox"
        self._table = table_name
        self.store = str(base_dir / "store")

    def after(self, *batches):
        for rows in batches:
            append_parquet_file(self._inbox, self._table, rows)
        return read_file_stream(
            self._spark, str(self._inbox), self._table, files_per_batch=1
        )


@pytest.fixture
def lines(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "corpus_lines")


@pytest.fixture
def edits(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "article_changes")


@pytest.fixture
def stop_after_storing(monkeypatch):
    """Return a runner that fails a job after it writes rows but before Spark commits the batch."""
    original_append = StoredTable.append

    def append_and_fail(table, df, **progress):
        original_append(table, df, **progress)
        raise RuntimeError("stopped")

    def run(job, *args):
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "append", append_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job(*args)

    return run


def line(offset, text, written=0, arrived=0):
    return (
        1,
        offset,
        text,
        None if written is None else timestamp_at_hour(written),
        timestamp_at_hour(arrived),
    )


def make_change_event(change_id, kind, event_hour, article_id, *targets):
    return (
        change_id,
        kind,
        timestamp_at_hour(event_hour),
        timestamp_at_hour(99),
        make_article_record(article_id, f"T{article_id}", targets),
    )


def test_word_counts_recover_after_failure(spark, lines, stop_after_storing):
    stop_after_storing(
        counts.stream_word_count, lines.after([line(0, "a b")]), lines.store
    )
    assert_rows(counts.read_stored_counts(spark, lines.store), [("a", 1), ("b", 1)])
    resumed_stream = lines.after(
        [line(0, "a b"), line(5, None)], [line(9, "a", written=None)]
    )
    assert_rows(
        counts.stream_word_count(resumed_stream, lines.store), [("a", 3), ("b", 2)]
    )
    assert_rows(
        counts.stream_word_count(lines.after(), lines.store), [("a", 3), ("b", 2)]
    )


def test_late_file_is_processed_regardless_of_age(lines, tmp_path):
    counts.stream_word_count(lines.after([line(0, "new")]), lines.store)
    os.utime(
        append_parquet_file(tmp_path / "inbox", "corpus_lines", [line(4, "old")]),
        (1, 1),
    )
    assert_rows(
        counts.stream_word_count(lines.after(), lines.store), [("new", 1), ("old", 1)]
    )


def test_lines_are_deduplicated_across_batches_and_restarts(lines, stop_after_storing):
    initial_stream = lines.after([line(0, "a b"), line(0, "a b")])
    stop_after_storing(counts.stream_word_pair_count, initial_stream, lines.store)
    resumed_stream = lines.after([line(4, "a b c", arrived=9000)], [line(0, "a b")])
    assert_rows(
        counts.stream_word_pair_count(resumed_stream, lines.store),
        [("a b", 2), ("b c", 1)],
    )


def test_late_lines_update_earlier_daily_counts(spark, lines):
    vocabulary = make_lines_df(spark, ["cat"])
    initial_stream = lines.after(
        [line(0, "cat dog", 1, 25), line(1, "cat", 500, 500), line(2, "cat", None)]
    )
    counts.stream_vocabulary_daily(initial_stream, vocabulary, lines.store)
    late_stream = lines.after([line(3, "cat, cat", 2, 900)])
    assert_rows(
        counts.stream_vocabulary_daily(late_stream, vocabulary, lines.store),
        [
            (datetime.date(2024, 2, 12), "cat", 3, 2),
            (datetime.date(2024, 3, 3), "cat", 1, 0),
        ],
    )
    assert_rows(spark.read.parquet(f"{lines.store}/quarantine"), [line(2, "cat", None)])


def test_link_log_records_each_change_exactly_once(spark, edits):
    valid_event = make_change_event(1, "upsert", 5, 7, "A", "A")
    invalid_event = make_change_event(2, "protect", 5, 7, "B")
    links.stream_link_log(edits.after([valid_event, invalid_event]), edits.store)
    new_events = [
        make_change_event(3, "upsert", 1, 7, "C"),
        make_change_event(4, "delete", 9, 7, "D"),
    ]
    link_log = links.stream_link_log(
        edits.after([valid_event, invalid_event], new_events), edits.store
    )
    assert_rows(
        link_log, [(1, 1, 7, "T7", "A"), (1, 2, 7, "T7", "A"), (3, 1, 7, "T7", "C")]
    )
    quarantine = spark.read.parquet(f"{edits.store}/quarantine")
    assert_rows(quarantine.select("change_id", "reason"), [(2, "unknown_kind")])


def test_inlink_counts_handle_out_of_order_edits(spark, edits, stop_after_storing):
    dump = make_dump_df(
        spark,
        [
            make_article_record(1, "T1", ["A", "a", "B"]),
            make_article_record(2, "T2", ["A", "Gone"]),
        ],
    )
    articles = project_articles(dump)
    initial_events = [
        make_change_event(5, "upsert", 5, 1, "B", "B", "C"),
        make_change_event(6, "delete", 5, 2, "Stub"),
    ]
    stop_after_storing(
        links.stream_inlink_counts, articles, edits.after(initial_events), edits.store
    )
    assert_rows(
        links.read_stored_inlink_counts(spark, edits.store), [("b", 2, 1), ("c", 1, 1)]
    )

    stale_events = [
        make_change_event(4, "upsert", 5, 1, "Old"),
        make_change_event(9, "upsert", 4, 2, "Old"),
    ]
    resumed_stream = edits.after(
        stale_events, initial_events, [make_change_event(7, "upsert", 1, 3, "c")]
    )
    inlink_counts = links.stream_inlink_counts(articles, resumed_stream, edits.store)
    assert_rows(inlink_counts, [("b", 2, 1), ("c", 2, 2)])


def test_version_lookup_for_small_batch_avoids_full_scan(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "100",
        }
    )
    harness = StreamHarness(spark, tmp_path, "article_changes")
    dump = make_dump_df(
        spark, [make_article_record(i, f"Page {i}", ["Hub"]) for i in range(3_000)]
    )
    delete_event = (
        1,
        "delete",
        timestamp_at_hour(1),
        timestamp_at_hour(1),
        make_article_record(7, "Page 7"),
    )
    append_parquet_file(tmp_path / "inbox", "article_changes", [delete_event])
    change_stream = read_file_stream(spark, f"{tmp_path}/inbox", "article_changes")
    inlink_counts = links.stream_inlink_counts(
        project_articles(dump), change_stream, harness.store
    )
    assert_rows(inlink_counts, [("hub", 2_999, 2_999)])

    versions_table = StoredTable(spark, f"{harness.store}/versions")
    versions_df = links.lookup_stored_versions(
        versions_table, spark.range(7, 9).toDF("article_id")
    )
    assert sorted((row.article_id, row.change_id) for row in versions_df.collect()) == [
        (7, 1),
        (8, None),
    ]
    scan = versions_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 300
