"""Document deduplication and bounded sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.operators.ordering import first_per_group


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the duplicate whose JSON sorts last.

    Keys are usually unique, so the key column is checked first to avoid shuffling full rows.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").count() == 0:
        return df
    row_struct = F.struct("*")
    packed = df.select(key, row_struct, F.to_json(row_struct)).toDF(
        "key", "row", "json"
    )
    return first_per_group(packed, ["key"], [F.desc("json")]).select("row.*")


def select_texts_with_unique_ids(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` deduplicated by id, for operators that compare documents."""
    return deduplicate_by_key(select_texts(documents), "doc_id")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``(doc_id, text)``, so other columns cannot cause name collisions."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string")
    )


def bounded_sample(documents: DataFrame, metadata: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows of ``metadata`` by ``doc_id`` hash and join in their ``text``.

    Only the sample is broadcast, which avoids shuffling the documents.
    """
    return select_texts(documents).join(
        F.broadcast(sample_by_hash(metadata, "doc_id", size)), "doc_id"
    )


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key`` hash, filtering out most others map-side."""
    scaled_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        df.where(scaled_hash * df.count() <= 2 * size + 100)
        .orderBy(scaled_hash)
        .limit(size)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per document, dropping nulls and labels other than 0 and 1.

    Conflicting labels resolve to 1.
    """
    typed = labels.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"))
    valid_labels = typed.where("doc_id IS NOT NULL AND label IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
