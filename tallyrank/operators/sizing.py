"""Task sizing based on estimated processing cost rather than input bytes."""

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.operators.skew import get_shuffle_partitions
from tallyrank.sources.filesystem import Location

ROWS_PER_TASK = 1_000_000
TEXT_BYTES_PER_TASK = 8_000_000


@contextmanager
def bounded_tasks(spark: SparkSession, n_tasks: float) -> Iterator[None]:
    """Use about ``n_tasks`` partitions for the scans and shuffles executed in this context.

    Spark sizes tasks by compressed input, so a task whose rows explode or decompress can exceed its
    memory and spill. The session config is left unchanged if the tasks fit in a single wave.
    """
    cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    overrides = {
        "spark.sql.shuffle.partitions": str(math.ceil(n_tasks)),
        "spark.sql.files.minPartitionNum": str(math.ceil(n_tasks)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {
        key: spark.conf.get(key, None) for key in overrides if n_tasks > cores
    }
    try:
        for key in original_conf:
            spark.conf.set(key, overrides[key])
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def size_tasks_for_rows(rows: DataFrame, cost: float = 1) -> AbstractContextManager:
    """Return `bounded_tasks` for a materialized table, weighting a row as ``cost`` narrow rows."""
    return bounded_tasks(rows.sparkSession, cost * rows.count() / ROWS_PER_TASK)


def size_tasks_for_text(
    rows: DataFrame, column: str, cost: float = 1, n_bytes: int | None = None
) -> AbstractContextManager:
    """Return `bounded_tasks` for a text column that produces about ``cost`` rows per word."""
    return bounded_tasks(rows.sparkSession, text_tasks(rows, column, cost, n_bytes))


def size_tasks_for_folders(
    spark: SparkSession, folders: Sequence[str]
) -> AbstractContextManager:
    """Return `bounded_tasks` for folders of text files, sized from file metadata without a scan."""
    n_bytes = sum(Location(spark, folder).total_size() for folder in folders)
    return bounded_tasks(spark, n_bytes / TEXT_BYTES_PER_TASK)


def text_tasks(
    rows: DataFrame, column: str, cost: float = 1, n_bytes: int | None = None
) -> int:
    """Estimate the task count for a text column, scanning it once unless ``n_bytes`` is given."""
    if n_bytes is None:
        n_bytes = rows.agg(F.sum(F.octet_length(column))).first()[0]
    return math.ceil(cost * (n_bytes or 1) / TEXT_BYTES_PER_TASK)
