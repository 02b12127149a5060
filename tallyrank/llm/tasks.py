"""Helpers for processing size-bounded Arrow batches with NumPy, and for skew-aware joins."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrank.operators.skew import HotKeys

Columns = Mapping[str, Any]
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# Sized so that the arrays derived from one slice of text fit in the CPU cache.
_SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * _SLICE_BYTES

# Each row represents a text or work on one, so even a few hundred are worth distributing.
_MIN_ROWS_PER_SLICE = 100

_TREE_REDUCE_PARTITIONS = (1024, 32, 1)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to slices of rows containing about 512 KiB of ``text_col`` each.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    configure_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_text_size(batch, batch[text_col]):
                yield pa.record_batch(func(chunk), schema=output_schema)

    return df.withColumn(text_col, F.make_valid_utf8(text_col)).mapInArrow(
        map_batches, schema
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a batch size.

    The JVM and the Python worker both hold off-heap copies of a batch and retain that memory.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def slice_by_text_size(rows: Rows, texts: pa.Array) -> Iterator[Rows]:
    """Slice ``rows`` by the cumulative byte size of ``texts``, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True)
    return (rows[start:end] for start, end in pairwise([*starts.tolist(), len(sizes)]))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column. The inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_over_partitions(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``func`` returns for each batch of ``df``.

    Each task emits one partial sum. These are tree-reduced, so only the total is collected.
    """
    schema = "part int, total binary"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, partition_id = np.zeros(shape), None
        for batch in batches:
            total = total + func(batch)
            partition_id = batch["part"][:1]
        if partition_id is not None:
            yield pa.record_batch({"part": partition_id, "total": [total.tobytes()]})

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(cell.as_buffer())
            for batch in batches
            for cell in batch["total"]
        )
        yield pa.record_batch(
            {"part": pa.array(key, pa.int32()), "total": [total.tobytes()]}
        )

    sums = df.withColumn("part", F.spark_partition_id()).mapInArrow(
        sum_partition, schema
    )
    for n_groups in _TREE_REDUCE_PARTITIONS:
        grouped = sums.withColumn("part", F.col("part") % n_groups).groupBy("part")
        sums = grouped.applyInArrow(merge_partial_sums, schema)
    totals = sums.collect()
    return np.frombuffer(totals[0].total).reshape(shape) if totals else np.zeros(shape)


def find_hot_keys(
    df: DataFrame, key: str | Sequence[str], count_col: str | None = None
) -> HotKeys:
    return HotKeys(df, key, count_col, _MIN_ROWS_PER_SLICE)


def lookup(
    df: DataFrame, lookup_table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``df`` to a ``lookup_table`` with few rows per key, salting hot keys."""
    return find_hot_keys(df, key).join(df, lookup_table, how)
