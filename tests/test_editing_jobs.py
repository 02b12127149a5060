"""Tests for spelling correction, link repair and link history on synthetic and malformed text."""

import json
import random
from collections import Counter

import pyarrow.parquet as pq

from tallyrank.cli import main
from tallyrank.jobs.editing import store_link_history
from tallyrank.operators.articles.history import links_as_of
from tallyrank.operators.text.spelling import spelling_corrections
from tests.builders import (
    append_parquet_file,
    make_dump_df,
    make_df,
    timestamp_at_hour,
    make_lines_df,
    make_article_record,
)
from tests.comparison import assert_rows


def generate_single_edits(term, alphabet):
    for i in range(len(term) + 1):
        prefix, suffix = term[:i], term[i:]
        yield from (prefix + suffix[1:], prefix + suffix[1::-1] + suffix[2:])
        yield from (
            prefix + letter + rest
            for letter in alphabet
            for rest in (suffix, suffix[1:])
        )


def test_spelling_corrections_match_brute_force(spark, as_if_large):
    rng, alphabet = random.Random(1), "abя\U0001d41a"
    terms = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(400)]
    counts = {term: rng.choice([1, 4, 5, 5, 9]) for term in terms}
    for length in (39, 40, 41, 42, 301):
        known_term = "".join(rng.choices(alphabet, k=length))
        misspelled = list(generate_single_edits(known_term, "a"))[:: 1 + length // 50]
        counts |= dict.fromkeys(misspelled, 1) | {known_term: 5}

    expected = []
    for term in (term for term in counts if counts[term] < 5):
        candidates = {
            candidate
            for candidate in generate_single_edits(term, alphabet)
            if counts.get(candidate, 0) >= 5
        }
        correction = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate.encode()),
            default=None,
        )
        expected.append(
            (term, counts[term], len(candidates), correction, counts.get(correction))
        )
    uppercase_lines = [f"{term.upper()}!" for term in Counter(counts).elements()]
    lines = [None, "a1 a1 a1 a1 a1 b٢", *uppercase_lines]
    assert_rows(spelling_corrections(make_lines_df(spark, lines)), expected)


def test_spelling_command_respects_min_count(spark, tmp_path):
    (tmp_path / "text.txt").write_text("the The teh\n")
    main(
        [
            "spelling-corrections",
            f"{tmp_path}/text.txt",
            f"{tmp_path}/out",
            "--min-count",
            "2",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("teh", 1, 1, "the", 2)])


def test_dump_repair_changes_only_repairable_links(
    spark, as_if_large, tmp_path, capsys
):
    def make_dump_lines(first_target, second_target):
        return [
            make_article_record(1, "R&D $1 Lab", ["a_b", "No_Page", "#Top"]),
            "2\tCut <target>r&amp;d_$1_lab</target>",
            "",
            make_article_record(
                3,
                "a_b",
                [first_target, second_target, first_target],
                body="<target>r&amp;d_$1_lab</target>\t\t",
            ),
            f"4\t\t2024\t <target>{second_target}</target><label>x_y</label><target>never closed ",
        ]

    broken_lines = make_dump_lines(
        "r&amp;d_$1_lab", "</target><target>R&D $1 Lab#Staff#2"
    )
    (tmp_path / "dump.tsv").write_text("\n".join(broken_lines))
    main(["repair-dump-links", f"{tmp_path}/dump.tsv", f"{tmp_path}/out"])
    output = "".join(path.read_text() for path in sorted(tmp_path.glob("out/part-*")))
    assert output.split("\n")[:-1] == make_dump_lines("R&D $1 Lab", "R&D $1 Lab")
    assert json.loads(capsys.readouterr().out) == {"n_repaired": 4, "n_without_page": 2}


def test_link_history_supports_point_in_time_queries_after_many_edits(
    spark, as_if_large, tmp_path
):
    edits = [
        (
            n,
            "upsert",
            timestamp_at_hour(n),
            timestamp_at_hour(0),
            make_article_record(1, "Hub", ["kept", *["blinking"] * (n % 3)]),
        )
        for n in range(1, 61)
    ]
    dump_df = make_dump_df(
        spark,
        [
            make_article_record(1, "Hub", ["kept", "gone"]),
            make_article_record(2, "Calm", ["kept"]),
        ],
    )
    history_df = store_link_history(
        dump_df, make_df(spark, "article_changes", edits), f"{tmp_path}/out"
    )
    intermittent_rows = [
        (
            1,
            "blinking",
            n + 1,
            timestamp_at_hour(3 * n + 1),
            timestamp_at_hour(3 * n + 3),
        )
        for n in range(20)
    ]
    unchanged_rows = [(article_id, "kept", 1, None, None) for article_id in (1, 2)]
    assert_rows(
        history_df,
        [
            *intermittent_rows,
            *unchanged_rows,
            (1, "gone", 1, None, timestamp_at_hour(1)),
        ],
    )
    assert_rows(
        links_as_of(history_df, timestamp_at_hour(1)),
        [(1, "kept"), (1, "blinking"), (2, "kept")],
    )


def test_link_history_command_quarantines_invalid_changes(spark, tmp_path):
    (tmp_path / "dump.tsv").write_text(make_article_record(1, "A", ["B"]))
    append_parquet_file(
        tmp_path / "feed",
        "article_changes",
        [(1, "upsert", None, timestamp_at_hour(1), make_article_record(1, "A"))],
    )
    main(
        ["link-history", f"{tmp_path}/dump.tsv", f"{tmp_path}/feed", f"{tmp_path}/out"]
    )
    assert pq.read_table(tmp_path / "out/quarantine")["reason"].to_pylist() == [
        "undated"
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/history"), [(1, "B", 1, None, None)]
    )
