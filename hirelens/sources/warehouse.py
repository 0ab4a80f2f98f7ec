"""Parquet tables with atomic multi-table commits.

A job writes all its output to a hidden staging directory, validates it there and then renames the
directory to the next commit number::

    <path>/commit=7/table=postings/mode=append/...
    <path>/commit=7/table=rejects/mode=append/...

A job that fails midway therefore leaves the tables unchanged. Concurrency is optimistic: if two
jobs run at once, the first to finish gets the commit number, and the other fails and can be
retried. Committed files are never modified or deleted. Like a streaming checkpoint, this requires
a file system with atomic renames.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens.folders import HadoopFolder, ManagedFolder
from hirelens.operators.dedup import keep_last_per_key
from hirelens.scratch import create_scratch_dir, materialize_to_parquet

_APPEND = "append"
_REPLACE = "replace"
# Filters on sorted columns skip whole Parquet pages. Smaller pages make skipping more effective.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 2000}


class DataQualityError(Exception):
    """Raised when a job's output fails validation. Nothing is committed."""


def check_row_count(description: str, actual: int, expected: int) -> None:
    """Raise :class:`DataQualityError` if the actual row count differs from the expected one."""
    if actual != expected:
        raise DataQualityError(f"Expected {expected} {description}, but found {actual}")


@dataclass(frozen=True)
class Table:
    """A table's name, schema and file layout.

    If the table has a ``key``, appends act as upserts: a new row supersedes the earlier row with
    the same key, so an update only needs to write the changed rows.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


class Commit:
    """A job's staged output, not yet visible to readers."""

    def __init__(self, number: int, staging: ManagedFolder, scratch: ManagedFolder):
        self.number = number
        self._staging = staging
        self._scratch = scratch
        self._paths: dict[Table, str] = {}

    @property
    def has_changes(self) -> bool:
        """Whether there are staged changes to publish."""
        return bool(self._paths)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        _write(table, df, self.folder(table))

    def replace(self, table: Table, df: DataFrame, since: int = 0) -> None:
        """Overwrite the whole table, or only the data written from commit ``since`` onward."""
        _write(table, df, self.folder(table, True, since))

    def folder(self, table: Table, replacing: bool = False, since: int = 0) -> str:
        """Register a table with this commit and return its staging path."""
        mode = (f"{_REPLACE}-{since}" if since else _REPLACE) if replacing else _APPEND
        self._paths[table] = f"{self._staging.path}/table={table.name}/mode={mode}"
        return self._paths[table]

    def label(self, label: str) -> None:
        """Label the commit with a marker file that :meth:`Warehouse.labels` finds by name alone."""
        self._staging.touch(f"_{label}")

    def written(self, table: Table) -> DataFrame:
        """Read back the rows this commit has staged for a table."""
        return self._staging.spark.read.schema(table.schema).parquet(self._paths[table])

    def spool(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the shared scratch directory until the commit ends."""
        return materialize_to_parquet(df, self._scratch)

    def abandon(self) -> None:
        """Discard the staged changes, leaving the tables unchanged."""
        self._paths.clear()


def _write(table: Table, df: DataFrame, path: str) -> None:
    schema = StructType.fromDDL(table.schema)
    df = df.select(schema.fieldNames()).to(schema)
    if table.sort_by:
        df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
    df.write.options(**_SMALL_PAGE_OPTIONS).partitionBy(*table.partition_by).parquet(
        path
    )


class Warehouse:
    """A directory of tables. A table with no commits reads as empty."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path

    def read(self, table: Table, commits: Collection[int] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally restricted to the given commits."""
        paths = [
            path
            for n, path in self.folders(table).items()
            if commits is None or n in commits
        ]
        if not paths:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], table.schema).limit(0)
        df = (
            self.spark.read.schema(table.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        if table.key and len(paths) > 1:
            df = keep_last_per_key(df, table.key, "commit")
        return df.select(StructType.fromDDL(table.schema).fieldNames())

    def commits(self, table: Table) -> list[int]:
        """Return the commit numbers in the table's current snapshot, oldest first."""
        return list(self.folders(table))

    def folders(self, table: Table) -> dict[int, str]:
        """Map each commit in the table's current snapshot to its directory, oldest first."""
        folders = {}
        for number, replaces_since, relative_path in self._history(table):
            folders = {n: path for n, path in folders.items() if n < replaces_since}
            folders[number] = f"{self.path}/{relative_path}"
        return folders

    def appended_since(self, table: Table, number: int) -> list[int] | None:
        """Return the table's commits after ``number``, or None if any overwrote data up to it."""
        if any(since <= number < later for later, since, _ in self._history(table)):
            return None
        return [later for later in self.commits(table) if later > number]

    def append_pattern(self, table: Table) -> str:
        """Return a glob pattern matching the table's existing and future append directories."""
        return f"{self.path}/commit=*/table={table.name}/mode={_APPEND}"

    def has_commit(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return bool(self.labels(label))

    def labels(self, pattern: str) -> dict[int, str]:
        """Return the labels matching a glob pattern, keyed by commit number."""
        marker_paths = self._folder.glob(f"commit=*/_{pattern}")
        return {
            _parse_commit_number(path): path.partition("/_")[2] for path in marker_paths
        }

    @contextmanager
    def commit(self, label: str | None = None) -> Iterator[Commit]:
        """Atomically publish all writes made inside the block if it exits without an error.

        Read any tables the change depends on inside the block, so that a concurrent write by
        another job makes this commit fail.
        """
        number = (
            max(map(_parse_commit_number, self._folder.glob("commit=*")), default=0) + 1
        )
        with (
            ManagedFolder(self.spark, self.path, "_staging") as staging,
            create_scratch_dir(self.spark, "spool") as scratch,
        ):
            commit = Commit(number, staging, scratch)
            yield commit
            if commit.has_changes:
                if label:
                    commit.label(label)
                staging.rename(f"{self.path}/commit={number}")

    def _history(self, table: Table) -> Iterator[tuple[int, int, str]]:
        """Yield (commit number, first replaced commit, relative path) for each write to a table."""
        paths = self._folder.glob(f"commit=*/table={table.name}/mode=*")
        for path in sorted(paths, key=_parse_commit_number):
            number, (mode, _, since) = _parse_commit_number(path), path.rpartition("=")[
                2
            ].partition("-")
            yield number, int(since or 0) if mode == _REPLACE else number, path


def _parse_commit_number(relative_path: str) -> int:
    return int(relative_path.split("/")[0].removeprefix("commit="))
