import pytest

from tallyrank.errors import OutputExistsError
from tallyrank.llm.__main__ import main
from tests.llm.corpora import read_table_rows


def test_writes_query_output_and_rejects_existing_path(spark, sample_dir, tmp_path):
    command = ["warc_round_trip", sample_dir, f"{tmp_path}/pages.parquet"]
    main(command)
    output_rows = read_table_rows(str(tmp_path), "pages", "page_id")
    assert sorted(output_rows) == sorted(
        read_table_rows(sample_dir, "pages", "page_id")
    )
    with pytest.raises(OutputExistsError):
        main(command)


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "similar_documents" in capsys.readouterr().out
