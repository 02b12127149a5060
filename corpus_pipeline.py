"""Build a training data mix from raw documents in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

Each stage consumes the full output of the previous one and is materialized before the next starts.
All but the last preserve their input columns, including any extra ones. Stages that filter
documents require an id: they drop rows with a null ``doc_id`` and deduplicate on it.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm.character_models import (
    fit_randomness_model,
    generate_labelled_samples,
)
from tallyrank.llm.decontamination import find_contamination
from tallyrank.llm.documents import deduplicate_by_key
from tallyrank.llm.inputs import QUALITY, RECIPE, read_input, with_domain
from tallyrank.llm.jaccard_join import similarity_components
from tallyrank.llm.mixing import mix_sources
from tallyrank.llm.quality import score_quality
from tallyrank.llm.secret_scan import SecretScanner
from tallyrank.llm.tasks import configure_arrow_batch_size
from tallyrank.session import build_session
from tallyrank.sources.scratch import Workspace, materialize
from tallyrank.sources.tables import require_path_absent, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text."""
    scores = score_quality(docs, QUALITY.training_labels(spark, sf_dir))
    return _exclude_documents(
        docs, materialize(scores.where(~QUALITY.predicted).select("doc_id"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component (80% Jaccard similarity on five-word shingles).

    Documents with null or empty text never match and are retained.
    """
    components = similarity_components(docs, shingle_words=5, min_percent=80)
    return _exclude_documents(docs, components.where("component_id != doc_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return _exclude_documents(
        docs, find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted rows.

    All rows are retained, and null and empty texts are unchanged.
    """
    configure_arrow_batch_size(spark)
    scanner = SecretScanner(fit_randomness_model(generate_labelled_samples(docs)))
    redacted = scanner.redacted("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its text and `mix_sources` position.

    Null and empty texts have no tokens and are never selected.
    """
    docs = deduplicate_by_key(
        docs.select("doc_id", "text", "lang", "source", "n_chars"), "doc_id"
    )
    return docs.join(
        mix_sources(with_domain(docs), RECIPE).drop("lang", "source"), "doc_id"
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", redact_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    docs = read_input(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as NAME.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    require_path_absent(spark, args.output)
    write_table(run(spark, args.data_dir), args.output)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    docs = deduplicate_by_key(docs, "doc_id")
    excluded_ids = excluded_docs.select("doc_id")
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


if __name__ == "__main__":
    main()
