import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyrank.errors import (
    OutputExistsError,
    StateMismatchError,
    TallyrankError,
    IncompleteInputError,
)
from tallyrank.operators.graph.iteration import iterate
from tallyrank.operators.text.lines import split_files, split_uploads
from tallyrank.sources import stored_table, text_files
from tallyrank.sources.count_files import read_counts, write_counts
from tallyrank.sources.filesystem import Location
from tallyrank.sources.reports import write_ranking
from tallyrank.sources.scratch import (
    materialize,
    make_scratch_path,
    get_shared_folder,
    temporary_table,
)
from tallyrank.sources.stored_table import StoredTable
from tests.builders import make_df
from tests.comparison import assert_rows

COUNTS_SCHEMA = "word string, cnt bigint"


def make_failing_counts_df(spark):
    """Return a counts DataFrame whose last row raises an error when evaluated."""
    count_expr = "if(id < 99, id + 1, raise_error('stopped'))"
    return spark.range(0, 100, 1, 4).selectExpr(
        "string(id) AS word", f"{count_expr} AS cnt"
    )


def add_up(rows):
    return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def test_read_lines_accepts_files_directories_and_globs(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\ntwo\rthree\n\nfour")
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"five \xff"))
    (tmp_path / "_marker").write_text("hidden")
    first_file_rows = [("one",), ("two",), ("three",), ("",), ("four",)]
    assert_rows(text_files.read_lines(spark, str(tmp_path / "a.txt")), first_file_rows)
    assert_rows(text_files.read_lines(spark, str(tmp_path / "*.txt")), first_file_rows)
    assert_rows(
        text_files.read_lines(spark, str(tmp_path)),
        [*first_file_rows, ("five \ufffd",)],
    )


def test_dump_line_ids_preserve_order_across_files_and_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {i}" for i in range(90)]
    for name, part in (("a", lines[:5]), ("b", lines[5:70]), ("c", lines[70:])):
        (tmp_path / name).write_text("\n".join(part))
    dump = materialize(text_files.read_dump(spark, str(tmp_path)))
    assert [row.line for row in dump.orderBy("line_id").collect()] == lines


def test_lines_from_file_splits_match_lines_from_whole_texts(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    texts = ["é\r\n\r\nb\rc\n\n\rd\x0c\u2028e" * 9, "one\n", "\r", "", "last\r"]
    for i, text in enumerate(texts):
        (tmp_path / str(i)).write_bytes(text.encode())
    uploads = make_df(
        spark, "text_uploads", [(n, str(n), text) for n, text in enumerate(texts)]
    )
    lines = split_files(text_files.read_fragments(spark, str(tmp_path)))
    lines_with_file_id = lines.withColumn(
        "file_path", F.expr("bigint(right(file_path, 1))")
    )
    assert_rows(lines_with_file_id, split_uploads(uploads).collect())


def test_offsets_include_byte_order_mark(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "8"})
    texts = ["\ufeffab\ncd\n", "\ufeff\r\n\ufeffcd\nlast", "no\nmark"]
    for i, text in enumerate(texts):
        (tmp_path / str(i)).write_bytes(text.encode())
    lines = split_files(text_files.read_fragments(spark, str(tmp_path)))
    uploads = make_df(
        spark, "text_uploads", [(n, "file", text) for n, text in enumerate(texts)]
    )
    lines_with_file_id = lines.withColumn(
        "file_path", F.expr("bigint(right(file_path, 1))")
    )
    assert_rows(lines_with_file_id, split_uploads(uploads).collect())


def test_byte_order_marks_are_detected_without_sorting(
    spark, monkeypatch, capsys, tmp_path
):
    def explain_and_materialize(rows):
        rows.explain()
        return materialize(rows)

    monkeypatch.setattr(text_files, "materialize", explain_and_materialize)
    (tmp_path / "a").write_bytes("\ufeffone\ntwo\n".encode())
    fragments = text_files.read_fragments(spark, str(tmp_path))
    assert_rows(fragments.select("text"), [("\ufeffone\n",), ("two\n",)])
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


def test_compressed_file_size_does_not_trigger_byte_order_mark_detection(
    spark, tmp_path
):
    texts = ["a" * length + "\n" for length in range(15, 30)]
    compressed = [gzip.compress(text.encode()) for text in texts]
    assert any(
        len(data) - len(text) == 3 for data, text in zip(compressed, texts, strict=True)
    )
    for i, data in enumerate(compressed):
        (tmp_path / f"{i}.gz").write_bytes(data)
    fragments = text_files.read_fragments(spark, str(tmp_path))
    assert_rows(fragments.select("text"), [(text,) for text in texts])


def test_counts_are_sorted_bytewise_across_files_and_round_trip(
    spark, as_if_large, tmp_path
):
    words = [
        "b",
        "B",
        '"',
        "null",
        "\\",
        ",\t-",
        " ",
        "\uff5e",
        "\U0001f600",
        "é",
        "a\u2028b",
    ]
    counts = [(word, 2**40 + i) for i, word in enumerate(words)]
    write_counts(make_df(spark, COUNTS_SCHEMA, counts), "word", str(tmp_path / "out"))
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert len(part_files) > 1
    sorted_counts = sorted(counts, key=lambda row: row[0].encode())
    output = b"".join(path.read_bytes() for path in part_files).decode()
    assert output == "".join(f"{word}\t{count}\n" for word, count in sorted_counts)
    assert_rows(read_counts(spark, [str(tmp_path / "out")], "word"), counts)


def test_write_counts_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(OutputExistsError):
        write_counts(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), "word", str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_read_counts_rejects_output_of_failed_write(spark, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        write_counts(make_failing_counts_df(spark), "word", str(tmp_path / "out"))
    assert not list(tmp_path.glob("out/part-*"))
    with pytest.raises(IncompleteInputError):
        read_counts(spark, [str(tmp_path / "out")], "word")


# These lines are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    "line", ["12", "a\t", "a\t0", "a\t-1", "a\t1.0", f"a\t{2**63}", ""]
)
def test_malformed_count_line_raises_even_if_only_keys_are_selected(
    spark, tmp_path, line
):
    (tmp_path / "part-0").write_text(f"fine\t1\n{line}\n")
    (tmp_path / "_SUCCESS").touch()
    with pytest.raises(Exception, match="malformed count line"):
        read_counts(spark, [str(tmp_path)], "word").select("word").collect()


def test_report_overwrites_file_but_not_directory(spark, tmp_path):
    ranking_df = spark.sql(
        "FROM VALUES (2, 'Été', 0.5d), (1, 'A', 2.25d) AS top(place, title, rank)"
    )
    (tmp_path / "report.txt").write_bytes(
        b"an earlier report in another encoding: \xe9"
    )
    write_ranking(ranking_df, "listed", str(tmp_path / "report.txt"))
    output = (tmp_path / "report.txt").read_text("utf-8")
    assert output == "A has rank : 2.25\nÉté has rank : 0.5\n"
    with pytest.raises(OutputExistsError):
        write_ranking(ranking_df, "listed", str(tmp_path))


def test_stored_table_merges_appends_and_persists_progress(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), add_up)
    table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1)]), first=True)
    table.append(make_df(spark, COUNTS_SCHEMA, [("a", 2)]), batch=7)
    reopened = StoredTable(spark, str(tmp_path), add_up)
    assert reopened.progress == {"first": True, "batch": 7}
    assert_rows(reopened.read(), [("a", 3), ("b", 1)])
    reopened.compact()
    assert_rows(reopened.read_unmerged(), [("a", 3), ("b", 1)])
    assert len(reopened.unused_folders()) == 2
    assert_rows(table.read(), [("a", 3), ("b", 1)])


def test_appends_are_compacted_without_rewriting_base_files(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(stored_table, "FOLDERS_PER_MERGE", 2)
    table = StoredTable(spark, str(tmp_path), add_up)
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 10)]))
    base_files = set(table.read().inputFiles())
    for batch in range(4):
        table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), batch=batch)
    assert_rows(table.read_unmerged(), [("a", 10), ("a", 4)])
    assert base_files < set(table.read().inputFiles())
    assert table.progress == {"batch": 3}


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(IncompleteInputError):
        table.read()
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 1)]), batch=0)
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_failing_counts_df(spark), batch=1)
    reopened = StoredTable(spark, str(tmp_path))
    assert reopened.progress == {"batch": 0}
    assert_rows(reopened.read(), [("a", 1)])


def test_stored_table_rejects_conflicting_writer(spark, tmp_path):
    first_writer = StoredTable(spark, str(tmp_path))
    second_writer = StoredTable(spark, str(tmp_path))
    first_writer.replace(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    with pytest.raises(StateMismatchError):
        second_writer.replace(make_df(spark, COUNTS_SCHEMA, [("b", 1)]))


def test_scratch_tables_are_written_to_configured_shared_folder(spark):
    folder_uri = Path(get_shared_folder(spark).removeprefix("file:")).as_uri()
    assert all(
        uri.startswith(folder_uri) for uri in materialize(spark.range(3)).inputFiles()
    )


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark.range(3)) as table:
        data_file = Path(table.inputFiles()[0].removeprefix("file:"))
        assert data_file.exists()
    assert not data_file.exists()


def test_iterate_keeps_only_latest_scratch_table(spark):
    def count_scratch_tables():
        return len(Location(spark, make_scratch_path(spark, "probe")).parent.names())

    initial_count = count_scratch_tables()
    assert_rows(
        iterate(spark.range(1), lambda rows: rows.selectExpr("id + 1 id"), 40), [(40,)]
    )
    assert count_scratch_tables() == initial_count + 1


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert get_shared_folder(spark).startswith("file:")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(TallyrankError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
