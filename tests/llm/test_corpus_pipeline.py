"""Corpus pipeline tests. The injected documents and the credential in one of them are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyrank.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.corpora import read_table_rows, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_drops_or_redacts_expected_documents(spark, sample_dir):
    rows = read_table_rows(
        sample_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    quality_texts = [
        row[1] for row in rows if labels.get(row[0]) == 1 and row[4] > 2_000
    ]
    (benchmark_text,) = read_table_rows(sample_dir, "benchmark", "text")[0]

    def make_distinct(original):
        return original.replace("e", "o")

    injected = {
        "junk": make_distinct(quality_texts[0]).upper().replace(" ", "!! "),
        "null": None,
        "empty": "",
        "copy": quality_texts[1],
        "near copy": f"{quality_texts[1]} One more.",
        "leak": f"{make_distinct(quality_texts[2])} {benchmark_text}",
        "secret": f"{make_distinct(quality_texts[3])} password: hunter2hunter2",
        "long": "\n".join(
            quality_texts[4].replace("e", letter) for letter in "bcdfghjklmnpqrstvwxz"
        ),
    }
    ids = {name: 10_000 + i for i, name in enumerate(injected)}
    rows += [(ids[name], text, None, None, None) for name, text in injected.items()]
    docs = with_conflicting_columns(
        make_df(spark, SCHEMA, [*rows, rows[-1], (None, *rows[0][1:])])
    )

    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, sample_dir))
        assert stage_output.dtypes == docs.dtypes
        dropped_ids = {
            row.doc_id
            for row in docs.join(stage_output, "doc_id", "left_anti").collect()
        }
        dropped_by_stage.append({name for name in injected if ids[name] in dropped_ids})
        docs = stage_output
    assert dropped_by_stage == [
        {"junk", "null", "empty"},
        {"copy", "near copy"},
        {"leak"},
        set(),
    ]
    secret_doc, long_doc = docs.where("doc_id >= 10000").orderBy("doc_id").collect()
    assert secret_doc.text.endswith(
        " password: [SECRET]"
    ) and secret_doc.n_chars == len(secret_doc.text)
    assert long_doc.text == injected["long"]

    mixed = corpus_pipeline.mix(spark, docs, sample_dir)
    assert (
        0 < mixed.count() == mixed.join(docs, ["doc_id", "text"], "left_semi").count()
    )


def test_pipeline_runs_end_to_end_on_sample_data(spark, sample_dir):
    mixed = corpus_pipeline.run(spark, sample_dir)
    n_rows, n_ids, n_texts = mixed.agg(
        F.count("*"), *map(F.count_distinct, ("doc_id", "text"))
    ).first()
    assert n_rows >= n_ids == n_texts > 50


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, sample_dir, stage):
    assert stage(spark, make_df(spark, SCHEMA, []), sample_dir).collect() == []
