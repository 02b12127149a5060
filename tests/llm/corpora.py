"""Synthetic documents for testing the training-data operators."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "n count key first item score label path range ranges spans band tile at _salt".split()

_SYLLABLES = "an be co da el fi go ha in jo ka le mo na or pe ri so tu vé".split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def text(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def words_of(content: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", content or "")


def make_documents_df(
    spark: SparkSession, texts: Mapping | Iterable[tuple]
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with conflicting extra columns."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def make_labels_df(spark: SparkSession, labels: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, label bigint", labels)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]
