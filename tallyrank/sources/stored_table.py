"""Parquet tables with atomic, manifest-based commits."""

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyrank.errors import StateMismatchError, IncompleteInputError
from tallyrank.sources.filesystem import Location

FOLDERS_PER_MERGE = 8


class StoredTable:
    """A table backed by the Parquet directories listed in its latest manifest.

    Each write creates a directory under ``data/`` and then commits the next manifest version under
    ``manifests/``. Readers see the previous snapshot until the commit, and an interrupted job
    leaves only an orphaned directory. The manifest also stores the writer's ``progress``, so
    data and progress metadata are committed atomically.

    ``merge`` combines rows from separate appends, for example by summing counts, so the cost of
    an append depends only on the rows it adds. An instance sees the snapshot that was current
    when it was opened, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._merge = merge
        manifests = [
            name
            for name in (self._root / "manifests").names()
            if name.endswith(".json")
        ]
        # "folders" maps each directory to the number of appends it contains (0 for an overwrite).
        self._manifest = {"version": 0, "folders": {}, "progress": {}}
        if manifests:
            self._manifest = json.loads(
                (self._root / f"manifests/{manifests[-1]}").read_text()
            )

    @property
    def exists(self) -> bool:
        return self._manifest["version"] > 0

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata that writers committed with their changes."""
        return self._manifest["progress"]

    def read(self) -> DataFrame:
        df = self.read_unmerged()
        return self._merge(df) if len(self._folders) > 1 else df

    def read_unmerged(self) -> DataFrame:
        """Read the rows without applying ``merge``, so that callers can filter by key first."""
        if not self.exists:
            raise IncompleteInputError(f"no finished table is stored in {self._root}")
        return self._scan(self._folders)

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema."""
        self._publish({}, schema, {})

    def replace(self, df: DataFrame, **progress: Any) -> None:
        """Overwrite the table with ``df``."""
        self._publish({self._write(df): 0}, df.schema, progress)

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append ``df``, whose rows must already be merged within the batch.

        Tiered compaction merges directories with the same append count once enough accumulate.
        This keeps the directory count low with only logarithmic write amplification.
        """
        self._publish({**self._folders, self._write(df): 1}, df.schema, progress)
        n_appends = 1
        while len(tier_dirs := self._folders_with(n_appends)) >= FOLDERS_PER_MERGE:
            n_appends *= FOLDERS_PER_MERGE
            other_dirs = {
                name: count
                for name, count in self._folders.items()
                if name not in tier_dirs
            }
            compacted_dir = self._write(self._merge(self._scan(tier_dirs)))
            self._publish({**other_dirs, compacted_dir: n_appends}, df.schema, {})

    def compact(self) -> None:
        """Compact the table into a single directory to avoid merging on read."""
        if len(self._folders) > 1:
            self.replace(self.read())

    def unused_folders(self) -> list[str]:
        """List superseded and partially written directories for retention cleanup between runs."""
        unused = set((self._root / "data").names()) - set(self._folders)
        return [f"{self._root}/data/{name}" for name in sorted(unused)]

    @property
    def _folders(self) -> dict[str, int]:
        return self._manifest["folders"]

    def _folders_with(self, n_appends: int) -> list[str]:
        return [name for name, count in self._folders.items() if count == n_appends]

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(self._manifest["schema"]))
        return reader.parquet(*(f"{self._root}/data/{name}" for name in folders))

    def _write(self, df: DataFrame) -> str:
        dir_name = f"{self._manifest['version'] + 1:010d}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self._root}/data/{dir_name}")
        return dir_name

    def _publish(
        self, folders: dict[str, int], schema: StructType, progress: dict
    ) -> None:
        manifest = {
            "version": self._manifest["version"] + 1,
            "folders": folders,
            "progress": {**self.progress, **progress},
            "schema": schema.jsonValue(),
        }
        manifest_path = self._root / f"manifests/{manifest['version']:010d}.json"
        if manifest_path.exists():
            raise StateMismatchError(
                f"another job has changed {self._root} since it was opened"
            )
        manifest_path.write_text(json.dumps(manifest))
        self._manifest = manifest
