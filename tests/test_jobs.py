"""Tests for job outputs, idempotency and recovery after interruption."""

import datetime

import pytest

from tallyrank.errors import BadRecordError, StateMismatchError
from tallyrank.jobs import counting, editing, ingest, ranking
from tallyrank.jobs.editing import ArticleStore
from tallyrank.jobs.ranking import RankingJob, RankingSettings
from tallyrank.jobs.resumable import ResumableRanking
from tallyrank.operators.graph.page_rank import pagerank_graph
from tallyrank.operators.graph.rank_flow import RankPropagator
from tallyrank.sources.stored_table import StoredTable
from tests.builders import (
    SIX_ARTICLES,
    make_dump_df,
    make_df,
    make_graph,
    timestamp_at_hour,
    make_lines_df,
    make_article_record,
    make_article_records,
    make_titles_df,
)
from tests.comparison import assert_rows

SINGLE_ITERATION_SETTINGS = RankingSettings(iterations=1)
# The last two lines are deliberately malformed.
MALFORMED_DUMP = [*make_article_records(SIX_ARTICLES), "just a remark", "7\tCut short"]


class SimulatedInterruption(Exception):
    pass


def stop(*args, **kwargs):
    raise SimulatedInterruption


def test_ingest_quarantines_bad_records_or_raises_in_strict_mode(spark, tmp_path):
    dump_df = make_dump_df(spark, MALFORMED_DUMP)
    assert (
        ingest.ingest_articles(dump_df, f"{tmp_path}/a", f"{tmp_path}/q").count() == 6
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/q"), [(7, 2, "too_few_fields", "7\tCut short")]
    )
    with pytest.raises(BadRecordError, match="line 7.*Cut short"):
        ingest.ingest_articles(dump_df, f"{tmp_path}/b", f"{tmp_path}/r", strict=True)
    assert not (tmp_path / "b").exists()


def test_strict_ingest_can_be_rerun_after_input_is_fixed(spark, tmp_path):
    paths = f"{tmp_path}/articles", f"{tmp_path}/quarantine"
    with pytest.raises(BadRecordError):
        ingest.ingest_articles(make_dump_df(spark, MALFORMED_DUMP), *paths, strict=True)
    repaired_df = make_dump_df(spark, MALFORMED_DUMP[:-1])
    assert ingest.ingest_articles(repaired_df, *paths, strict=True).count() == 6


def test_counts_preserve_byte_order_mark_in_first_key(spark, tmp_path):
    lines_df = make_lines_df(spark, ["\ufeffa \ufeffb"])
    results = {
        "words": counting.count_words(lines_df, f"{tmp_path}/words"),
        "pairs": counting.count_word_pairs(lines_df, f"{tmp_path}/pairs"),
        "marks": counting.count_vocabulary(
            lines_df, make_lines_df(spark, ["\ufeff"]), f"{tmp_path}/marks"
        ),
    }
    for name, result_df in results.items():
        output = "".join(
            path.read_text() for path in sorted(tmp_path.glob(f"{name}/part-*"))
        )
        assert output.startswith("\ufeff")
        assert output == "".join(
            f"{key}\t{count}\n" for key, count in sorted(result_df.collect())
        )


def test_combine_counts_matches_keys_exactly_and_counts_sources(spark, tmp_path):
    runs = {
        "a": ["\ufeffa b"],
        "b": ["a b", "a b"],
        "c": ["a b", "\ufeffa b", "c d"],
        "d": [],
    }
    for name, lines in runs.items():
        counting.count_word_pairs(make_lines_df(spark, lines), f"{tmp_path}/{name}")
    input_dirs = [f"{tmp_path}/{name}" for name in runs]
    combined_df = counting.combine_counts(spark, input_dirs, f"{tmp_path}/sum")
    assert_rows(combined_df, [("\ufeffa b", 2, 2), ("a b", 3, 2), ("c d", 1, 1)])


def test_reusing_stored_ranks_skips_parsing(spark, monkeypatch, tmp_path):
    def get_ranks(lines):
        return (
            RankingJob(
                make_dump_df(spark, lines),
                f"{tmp_path}/state",
                SINGLE_ITERATION_SETTINGS,
            )
            .graph_ranks()
            .rows
        )

    initial_ranks = get_ranks(MALFORMED_DUMP).collect()
    monkeypatch.setattr(ingest.records, "parse_records", stop)
    assert_rows(get_ranks(MALFORMED_DUMP[::-1]), initial_ranks)


def test_validation_reports_whether_strict_run_would_pass(spark, tmp_path):
    failing_result = ingest.validate_dump(
        make_dump_df(spark, MALFORMED_DUMP), f"{tmp_path}/a"
    )
    assert failing_result.lines_per_reason == {"no_record": 1, "too_few_fields": 1}
    assert not failing_result.passes_strict_run
    passing_result = ingest.validate_dump(
        make_dump_df(spark, MALFORMED_DUMP[:-1]), f"{tmp_path}/b"
    )
    assert passing_result.passes_strict_run


def test_ranking_job_reports_metrics_and_quarantines_bad_records(spark, tmp_path):
    dump_df = make_dump_df(spark, MALFORMED_DUMP)
    job = RankingJob(dump_df, f"{tmp_path}/state", SINGLE_ITERATION_SETTINGS)
    reports = job.write_reports(str(tmp_path), ["links", "graph"])
    assert reports["links"].figures == {
        "n_articles": 6,
        "n_bad_records": 1,
        "n_sources": 4,
    }
    assert reports["graph"].figures == {
        "n_articles": 6,
        "n_bad_records": 1,
        "n_raw_vertices": 6,
        "n_raw_edges": 10,
        "n_vertices": 6,
        "n_edges": 9,
    }
    quarantine_df = StoredTable(spark, f"{tmp_path}/state/quarantine").read()
    assert_rows(quarantine_df.select("line"), [("7\tCut short",)])
    with pytest.raises(BadRecordError):
        RankingJob(dump_df, f"{tmp_path}/state", RankingSettings(strict=True))


def test_restart_recomputes_only_unfinished_reports(spark, monkeypatch, tmp_path):
    def run_job():
        job = RankingJob(
            make_dump_df(spark, make_article_records(SIX_ARTICLES)),
            f"{tmp_path}/state",
            SINGLE_ITERATION_SETTINGS,
        )
        job.write_reports(
            str(tmp_path), ["graph", "links", "listed"], make_titles_df(spark, ["Beta"])
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(ranking, "pagerank_links", stop)
        run_job()
    original_mtime = (tmp_path / "graph.txt").stat().st_mtime_ns
    assert not (tmp_path / "links.txt").exists()

    monkeypatch.setattr(ranking, "pagerank_graph", stop)
    run_job()
    assert (tmp_path / "graph.txt").stat().st_mtime_ns == original_mtime
    assert len((tmp_path / "links.txt").read_text().splitlines()) == 6
    assert (tmp_path / "listed.txt").read_text().startswith("Beta has rank : ")


def test_stored_results_are_invalidated_when_dump_or_title_list_changes(
    spark, tmp_path
):
    def rank_listed_titles(links, titles):
        job = RankingJob(
            make_dump_df(spark, make_article_records(links)),
            f"{tmp_path}/state",
            SINGLE_ITERATION_SETTINGS,
        )
        job.write_report(
            "listed", f"{tmp_path}/report.txt", make_titles_df(spark, titles)
        )
        return [line[0] for line in (tmp_path / "report.txt").read_text().splitlines()]

    assert rank_listed_titles({"a": ["b"], "b": []}, ["a", "b"]) == ["b", "a"]
    assert rank_listed_titles({"a": [], "b": ["a"]}, ["a", "b"]) == ["a", "b"]
    assert rank_listed_titles({"a": [], "b": ["a"]}, ["b"]) == ["b"]


def test_hash32_mode_limits_candidate_pages_to_edge_count(spark, tmp_path):
    dump_df = make_dump_df(
        spark, make_article_records({"a": ["b"], "b": ["c"], "c": []})
    )
    job = RankingJob(dump_df, f"{tmp_path}/state", RankingSettings(hash32=True))
    reports = job.write_reports(
        str(tmp_path), ["graph", "listed"], make_titles_df(spark, ["a", "b"])
    )
    assert_rows(reports["graph"].rows.select("place", "title"), [(1, "c"), (2, "b")])
    assert_rows(reports["listed"].rows.select("place", "title"), [(1, "b")])


def test_resumed_ranking_matches_uninterrupted_run(spark, monkeypatch, tmp_path):
    dump_df = make_dump_df(spark, make_article_records(SIX_ARTICLES))
    state_dir = str(tmp_path)
    initial_job = ResumableRanking(dump_df, state_dir, iterations=7)
    initial_job.advance_to(2)
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(StoredTable, "_publish", stop)
        initial_job.advance_to(3)

    resumed_job = ResumableRanking(dump_df, state_dir, iterations=7)
    assert resumed_job.finished_iterations == 2
    assert_rows(
        resumed_job.finish(),
        pagerank_graph(make_graph(spark, SIX_ARTICLES), 7).collect(),
    )
    with pytest.raises(StateMismatchError):
        ResumableRanking(dump_df, state_dir, iterations=7, reset=0.2)
    with pytest.raises(StateMismatchError):
        ResumableRanking(
            make_dump_df(
                spark, make_article_records(SIX_ARTICLES | {"Delta": ["Echo"]})
            ),
            state_dir,
            7,
        )


def test_resumable_ranking_joins_bucketed_edges_on_integer_ids(
    spark, calls_of, capsys, tmp_path
):
    contribution_dfs = calls_of(RankPropagator, "contributions")
    ResumableRanking(
        make_dump_df(spark, make_article_records(SIX_ARTICLES)), str(tmp_path), 2
    ).advance_to(2)
    contribution_dfs[-1].explain(extended=True)
    assert "spark_catalog.default.tallyrank_" in capsys.readouterr().out
    assert contribution_dfs[-1].dtypes == [
        ("page", "int"),
        ("src", "int"),
        ("contribution", "double"),
    ]


def test_ranking_resumes_from_state_stored_by_page_key(spark, tmp_path):
    dump_df = make_dump_df(spark, make_article_records(SIX_ARTICLES))
    graph = make_graph(spark, SIX_ARTICLES)
    metadata = {
        "dump": ingest.ScannedDump(dump_df).digest,
        "iterations": 1,
        "reset": 0.15,
    }
    StoredTable(spark, f"{tmp_path}/pages").replace(graph.pages)
    StoredTable(spark, f"{tmp_path}/edges").replace(graph.edges, stamp=metadata)
    ranks_df = ResumableRanking(dump_df, str(tmp_path), iterations=1).finish()
    assert_rows(ranks_df, pagerank_graph(graph, 1).collect())


def test_weekly_batch_merge_is_idempotent_and_order_independent(spark, tmp_path):
    first_week = datetime.date(2024, 2, 12)
    second_week = datetime.date(2024, 2, 19)
    store = counting.WeeklyWordCounts(spark, str(tmp_path))
    assert store.merge_delivery(make_lines_df(spark, ["a c"]), second_week)
    assert not store.merge_delivery(make_lines_df(spark, ["a c"]), second_week)

    incoming_rows = [
        (1, 0, "a b a", None, timestamp_at_hour(167.9)),
        (1, 9, "a c", None, timestamp_at_hour(168)),
    ]
    reopened_store = counting.WeeklyWordCounts(spark, str(tmp_path))
    merged_df = reopened_store.merge_deliveries(
        make_df(spark, "corpus_lines", incoming_rows)
    )
    assert reopened_store.merged_weeks == [first_week, second_week]
    assert_rows(
        merged_df,
        [
            ("a", 3, first_week, second_week),
            ("b", 1, first_week, first_week),
            ("c", 1, second_week, second_week),
        ],
    )


def test_feed_replay_is_idempotent_and_late_upserts_do_not_undo_deletes(
    spark, tmp_path
):
    dump_df = make_dump_df(
        spark,
        [
            make_article_record(1, "Old"),
            make_article_record(1, "Kept"),
            make_article_record(2, "Doomed"),
        ],
    )
    newer_changes = [
        (
            5,
            "delete",
            timestamp_at_hour(5),
            timestamp_at_hour(5),
            make_article_record(2, "Doomed"),
        ),
        (6, "move", None, timestamp_at_hour(5), None),
    ]
    late_changes = [
        (
            7,
            "upsert",
            timestamp_at_hour(1),
            timestamp_at_hour(9),
            make_article_record(2, "Revived"),
        ),
        (
            8,
            "upsert",
            timestamp_at_hour(1),
            timestamp_at_hour(9),
            make_article_record(3, "New"),
        ),
    ]
    for changes in (newer_changes, late_changes, newer_changes + late_changes):
        store = ArticleStore(spark, str(tmp_path))
        store.load(dump_df)
        store.apply(make_df(spark, "article_changes", changes))
    assert_rows(
        store.articles().select("title", "change_id"), [("Kept", None), ("New", 8)]
    )
    assert_rows(store.quarantine().select("change_id", "reason"), [(6, "unknown_kind")])


def test_interrupted_refresh_leaves_previous_ranks_readable(
    spark, monkeypatch, tmp_path
):
    store = ArticleStore(spark, str(tmp_path))
    store.load(
        make_dump_df(spark, [make_article_record(1, "A"), make_article_record(2, "B")])
    )
    unchanged_df = store.refresh_ranks(make_df(spark, "article_changes", []))
    assert_rows(unchanged_df, [("a", "A", 1.0, 1.0), ("b", "B", 1.0, 1.0)])

    changes_df = make_df(
        spark,
        "article_changes",
        [
            (
                1,
                "delete",
                timestamp_at_hour(1),
                timestamp_at_hour(1),
                make_article_record(2, "B"),
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(editing, "pagerank_graph", stop)
        store.refresh_ranks(changes_df)
    reopened_store = ArticleStore(spark, str(tmp_path))
    assert reopened_store.ranks().count() == 2
    assert_rows(
        reopened_store.refresh_ranks(changes_df),
        [("a", "A", 1.0, 1.0), ("b", "B", 1.0, None)],
    )
    assert_rows(reopened_store.ranks(), [("a", "A", 1.0)])
