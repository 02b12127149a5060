"""Queries that run the training-data operators on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.llm import warc
from tallyrank.llm.character_models import (
    fit_randomness_model,
    generate_labelled_samples,
)
from tallyrank.llm.decontamination import find_contamination
from tallyrank.llm.inputs import (
    QUALITY,
    RECIPE,
    TOXICITY,
    LabelConfig,
    read_input,
    with_domain,
)
from tallyrank.llm.jaccard_join import similarity_components
from tallyrank.llm.mixing import mix_sources
from tallyrank.llm.neighbours import nearest_neighbours
from tallyrank.llm.quality import score_quality
from tallyrank.llm.secret_scan import SecretScanner
from tallyrank.llm.substring_dedup import deduplicate_substrings
from tallyrank.llm.toxicity import fit_toxicity_model
from tallyrank.sources.scratch import materialize, make_scratch_path

# The input pages have no capture timestamp.
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = make_scratch_path(spark, "archives")
    warc.write_archives(
        read_input(spark, data_dir, "pages"), archive_dir, _UNKNOWN_DATE
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    records = warc.read_archives(spark, archive_dir, strict=True)
    metadata = materialize(
        records.select("record_id", "record_type", "refers_to", *payload_cols)
    )

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, f"<{warc.PAGE_URN}(.+)>", 1).cast(
            "bigint"
        )

    return warc.resolve_revisits(metadata, payload_cols).select(
        extract_page_id("record_id").alias("page_id"),
        *payload_cols,
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mix from the standard recipe, with one row per document occurrence."""
    return mix_sources(with_domain(read_input(spark, data_dir, "documents")), RECIPE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match benchmark items to documents containing at least 80% of their five-word shingles."""
    documents = read_input(spark, data_dir, "documents")
    return find_contamination(documents, read_input(spark, data_dir, "benchmark"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 20 = 0"), embeddings, k=20)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern matches."""
    documents = read_input(spark, data_dir, "documents")
    findings = SecretScanner(
        fit_randomness_model(generate_labelled_samples(documents))
    ).find(documents)

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span.kind != "random")
    return findings.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("random"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a quarter from training."""
    documents = read_input(spark, data_dir, "documents")
    model = fit_toxicity_model(documents, TOXICITY.training_labels(spark, data_dir))
    return _select_predictions(model.score(documents), TOXICITY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third from training."""
    documents = read_input(spark, data_dir, "documents")
    return _select_predictions(
        score_quality(documents, QUALITY.training_labels(spark, data_dir)), QUALITY
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduplicated = deduplicate_substrings(
        read_input(spark, data_dir, "documents"), window=50
    )
    single_spaced = F.trim(F.regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of four-word shingles."""
    documents = read_input(spark, data_dir, "documents")
    return similarity_components(documents, shingle_words=4, min_percent=85)


def _select_predictions(scores: DataFrame, label_config: LabelConfig) -> DataFrame:
    return scores.select(
        "doc_id",
        label_config.held_out.alias("held_out"),
        "score",
        label_config.predicted.cast("int").alias("predicted"),
    )
