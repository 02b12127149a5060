"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyrank.errors import TallyrankError
from tallyrank.memory import trim_native_memory
from tallyrank.sources.filesystem import Location, TemporaryFolder
from tallyrank.sources.tables import write_bucketed, write_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors and cleaned up on application exit."""
    return f"{_get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TallyrankError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table that survives executor loss.

    Like ``checkpoint()``, this truncates the lineage. It also allows downstream column pruning and
    lets Spark choose join strategies from the table's actual size instead of an estimate whose
    error compounds with every iteration. The table is retained until the application exits.
    """
    return _store(rows, make_scratch_path(rows.sparkSession, "table"))


class Workspace:
    """Context manager for tables like those from `materialize`, deleted on exit or on release.

    DataFrames used after the block must not depend on them, so `keep` or materialize any result.
    """

    def __init__(self):
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(
        self,
        rows: DataFrame,
        replacing: DataFrame | None = None,
        bucket_by: Sequence[str] = (),
        n_buckets: int | None = None,
    ) -> DataFrame:
        """Materialize ``rows``, then release the table passed as ``replacing``.

        Joins on the ``bucket_by`` columns read the table without shuffling it.
        """
        spark = rows.sparkSession
        temp_dir = TemporaryFolder(
            Location(spark, _get_application_folder(spark)), "temporary"
        )
        table = _store(rows, f"{temp_dir}/table", bucket_by, n_buckets)
        self._folders[table] = temp_dir
        self.release(replacing)
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from workspace cleanup, retaining it until the application exits."""
        self._folders.pop(table, None)
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given tables, ignoring any that this workspace does not own."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in its own `Workspace` for the duration of a ``with`` block."""
    with Workspace() as workspace:
        yield workspace.store(rows)


def _store(
    rows: DataFrame,
    path: str,
    bucket_by: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Write a table and clean up its shuffle files, which are no longer needed."""
    trim_native_memory(rows.sparkSession)
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        if bucket_by:
            return write_bucketed(rows, path, bucket_by, n_buckets)
        return write_table(rows, path)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_application_folder(spark: SparkSession) -> str:
    shared_dir = get_shared_folder(spark)
    key = spark.sparkContext.applicationId, shared_dir
    if key not in _application_folders:
        _application_folders[key] = str(
            TemporaryFolder(Location(spark, shared_dir), "tallyrank")
        )
    return _application_folders[key]
