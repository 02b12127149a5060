"""Sources, sinks and query lifecycle helpers shared by the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyrank.functions import kernels
from tallyrank.sources.filesystem import Location
from tallyrank.sources.stored_table import StoredTable
from tallyrank.sources.tables import SCHEMAS

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Cap the micro-batch size so that a failure reprocesses one batch rather than the whole backlog.
_MAX_BATCH_BYTES = 64 * 1024**3


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the table's declared schema."""
    # By default Spark would skip a late file whose modification time is a week behind the newest.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
    source = Location(spark, path)
    if source.exists() and not source.is_folder():
        # The file source requires a directory or glob, so build a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by ``key``. Rows that share a key are assumed to be identical.

    Spark shuffles all rows with the same key to one task. Dropping nearby duplicates before the
    shuffle limits the skew caused by a stuck producer that keeps resending the same row.
    """
    deduplicate_locally = partial(kernels.without_nearby_copies, key=key)
    return stream.mapInArrow(deduplicate_locally, stream.schema).dropDuplicates(key)


def append_batch_idempotently(
    table: StoredTable, rows: DataFrame, batch_id: int
) -> bool:
    """Append a batch unless it was already committed. Return whether it was appended."""
    is_new = batch_id > table.progress.get("batch_id", -1)
    if is_new:
        table.append(rows, batch_id=batch_id)
    return is_new


def build_table_sink(
    stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], table: StoredTable
) -> DataStreamWriter:
    """Build a sink that appends each micro-batch's aggregates to a stored table exactly once.

    A missing table is created empty so that it can be read before any data arrives.
    """
    if not table.exists:
        table.create(aggregate(stream).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not append_batch_idempotently(table, aggregate(batch), batch_id):
            # Upstream stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    return stream.writeStream.foreachBatch(write_batch)


def build_log_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Build an append-only Parquet sink. Spark's metadata log provides exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def run_streams(
    spark: SparkSession,
    store: str,
    writers: dict[str, DataStreamWriter],
    every: str | None,
) -> None:
    """Run the named writers concurrently, resuming from the checkpoints in ``store``.

    If ``every`` is a trigger interval such as ``'1 minute'``, the queries poll for new files
    indefinitely. Otherwise they stop once the available input is processed. If one query fails,
    the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        with _use_rocksdb_state_store(spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", f"{store}/checkpoints/{name}"
                )
                active_queries.append(checkpointed_writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store, unless the session already sets a provider.

    A row may be redelivered after any delay, so deduplication state has no watermark and would
    outgrow the default on-heap state store.
    """
    if spark.conf.get(_PROVIDER_SETTING, None):
        yield
        return
    spark.conf.set(_PROVIDER_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_PROVIDER_SETTING)
