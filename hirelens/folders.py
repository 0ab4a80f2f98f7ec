"""Directory helpers for any file system that Spark can access."""

from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._location = self._hadoop.Path(self.path)
        self._file_system = self._location.getFileSystem(self._settings)

    @property
    def qualified(self) -> str:
        """The fully qualified path, which resolves to the same location in every process."""
        return self._file_system.makeQualified(self._location).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = (
            self._file_system.globStatus(self._hadoop.Path(self._location, pattern))
            or []
        )
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]


class ManagedFolder(HadoopFolder):
    """A uniquely named directory owned by this run. Only these directories are moved or deleted.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._file_system.createNewFile(self._hadoop.Path(self._location, name))

    def rename(self, path: str) -> None:
        """Atomically rename the directory. Fails if the destination already exists."""
        file_context = self._hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._settings
        )
        no_options = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 0
        )
        file_context.rename(self._location, self._hadoop.Path(path), no_options)

    def remove(self) -> None:
        """Delete the directory recursively. No-op if it was renamed or never written to."""
        self._file_system.delete(self._location, True)
