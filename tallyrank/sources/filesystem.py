"""File utilities for any file system that Spark supports (HDFS, object stores, local)."""

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A Hadoop file system path, accessed through the JVM gateway."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(self._configuration)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def total_size(self) -> int:
        """The bytes of all files in a folder; 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> list[str]:
        """The sorted names in a folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def rename(self, name: str) -> None:
        """Rename a file within its directory. The target must not already exist."""
        target = self.parent / name
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"{self} could not be renamed to {name}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = False) -> None:
        """Write a small UTF-8 file atomically, so that readers never see a partial write."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._java_class(
            "org.apache.hadoop.fs.FileContext"
        ).getFileContext(self._system.getUri(), self._configuration)
        file_context.rename(temp_file._path, self._path, options)

    def _java_class(self, name: str):
        return getattr(self._jvm, name)


class TemporaryFolder(Location):
    """A new directory, deleted by `remove` or on exit. The library deletes no other directories."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)


def get_input_bytes(df: DataFrame, limit: int) -> int | None:
    """Return the total input file size, or None if there are no files or it exceeds ``limit``."""
    total_bytes = None
    for uri in df.inputFiles():
        total_bytes = (total_bytes or 0) + Location(
            df.sparkSession, unquote(uri)
        ).size()
        if total_bytes > limit:
            return None
    return total_bytes
