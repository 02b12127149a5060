"""Read the declared Parquet input tables and write new Parquet output tables."""

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyrank.errors import OutputExistsError
from tallyrank.sources.filesystem import Location, get_input_bytes

SCHEMAS = {
    "corpus_lines": (
        "file_id bigint, byte_offset bigint, line string, "
        "written_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "corpus_files": "file_id bigint, file_path string, genre string, created_at timestamp_ntz",
    "text_uploads": "upload_id bigint, file_path string, file_text string",
    "documents": "doc_id bigint, text string, lang string",
    "vocabulary_lines": "vocabulary string, line string",
    "article_dump": "line_id bigint, line string",
    "article_changes": (
        "change_id bigint, change_kind string, "
        "changed_at timestamp_ntz, arrived_at timestamp_ntz, line string"
    ),
    "title_lists": "list_name string, title string",
}

_MIN_TASK_BYTES = 512 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if needed to parallelize expensive text parsing."""
    df = read_table(spark, data_dir, name)
    n_partitions = choose_partition_count(df)
    return df.repartition(n_partitions) if n_partitions else df


def choose_partition_count(df: DataFrame) -> int | None:
    """Return a partition count for a table too small for its scan to parallelize well.

    A scan cannot split a Parquet row group, so a table with one or two row groups would be
    parsed on only one or two cores. Return None to avoid a shuffle if the table is larger than
    that or repartitioning would add little parallelism.
    """
    input_bytes = get_input_bytes(df, limit=2 * _ROW_GROUP_BYTES)
    if input_bytes is None:
        return None
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, math.ceil(input_bytes / _MIN_TASK_BYTES))
    return n_partitions if n_partitions > 2 * len(df.inputFiles()) else None


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with `OutputExistsError` if the output path already exists."""
    if Location(spark, path).exists():
        raise OutputExistsError(f"{path} already exists")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed(
    df: DataFrame, path: str, key: Sequence[str], n_buckets: int | None = None
) -> DataFrame:
    """Write and return a Parquet table bucketed by ``key``, so joins on it can skip a shuffle.

    Spark only writes bucketed tables through its catalog, so the table is registered under a
    temporary name and the catalog entry is dropped afterwards.
    """
    spark = df.sparkSession
    name = f"tallyrank_{uuid.uuid4().hex}"
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        df.repartition(n_buckets, *key).write.bucketBy(n_buckets, *key).sortBy(*key)
    )
    writer.saveAsTable(name, "parquet", path=path)
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
