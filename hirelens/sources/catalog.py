"""Expose the store to ``spark.sql`` as partitioned and bucketed tables in the session catalog.

Loads write rows without repartitioning. A :class:`CatalogTable` is a read-optimized copy inside the
store, updated incrementally from pending commits. Its metadata is stored alongside its data files,
so any session can register it without a metastore.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.folders import HadoopFolder
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.lists import collect_bounded_rows
from hirelens.schemas import SEARCH_FIELDS
from hirelens.sources.store import POSTINGS, PostingStore
from hirelens.sources.warehouse import Table

ROWS_PER_BUCKET = 1_000_000
ROWS_PER_FILE = 500_000
# Spark's default bucket limit.
MAX_BUCKETS = 100_000
# Rebuild a table once it has MAX_PARTS parts or needs MAX_GROWTH times its current bucket count.
MAX_PARTS, MAX_GROWTH = 32, 4

# A position can be any string, so its partition directory is named by its hash.
_PARTITION_COLUMN = "position_digest"
# The catalog rejects empty partition values, so each position is prefixed with this marker.
_MARKER = ":"


@dataclass(frozen=True)
class CatalogTable:
    """A table of all postings, partitioned by position.

    A query for one position scans only that partition. Files are roughly equal in size, so a large
    partition spans many files and is read in parallel.
    """

    store: PostingStore
    name: str = "postings"

    def update(self) -> None:
        """Apply the store's pending commits, rebuilding the table if the store was rewritten."""
        with self.store.commit() as commit:
            if (pending_commits := self._lacking()) == []:
                return
            partitions = self._folders()
            num_buckets = self._buckets(partitions[0].buckets if partitions else None)
            needs_new_layout = not partitions or num_buckets != partitions[0].buckets
            rebuild = (
                pending_commits is None
                or needs_new_layout
                or len(self._parts()) >= MAX_PARTS
            )
            df = self.store.read(POSTINGS, None if rebuild else pending_commits)
            df = df.withColumn(_PARTITION_COLUMN, F.sha2("position", 256))
            self._write(df, commit.folder(self._files, rebuild), num_buckets)
            metadata_df = df.select(
                "position", _PARTITION_COLUMN, F.lit(num_buckets).alias("buckets")
            ).distinct()
            write_metadata = commit.replace if rebuild else commit.append
            write_metadata(
                self._contents, metadata_df.withColumn("part", F.lit(commit.number))
            )

    def is_current(self) -> bool:
        """Return whether the table exists and is up to date with the store."""
        return bool(self._parts()) and self._lacking() == []

    def register(self) -> DataFrame:
        """Register the current snapshot as a temporary view called ``name``, and return it.

        Each snapshot is backed by its own external table, so an update never changes what a
        running query sees.
        """
        spark = self.store.spark
        partitions = self._folders()
        if partitions:
            source_df = spark.table(self._declared(partitions))
            position = F.substr("marked_position", F.lit(len(_MARKER) + 1))
            df = source_df.withColumn("position", position).select(
                _postings_schema().fieldNames()
            )
        else:
            df = self.store.read(POSTINGS, commits=[])
        df.createOrReplaceTempView(self.name)
        return df

    @property
    def _files(self) -> Table:
        return Table(f"catalog_{self.name}", POSTINGS.schema)

    @property
    def _contents(self) -> Table:
        schema = f"part int, position string, {_PARTITION_COLUMN} string, buckets int"
        return Table(f"catalog_{self.name}_contents", schema)

    def _parts(self) -> dict[int, str]:
        return self.store.folders(self._files)

    def _lacking(self) -> list[int] | None:
        return self.store.appended_since(POSTINGS, max(self._parts(), default=0))

    def _folders(self) -> list[Row]:
        return collect_bounded_rows(
            self.store.read(self._contents), "positions in the catalog"
        )

    def _buckets(self, current_buckets: int | None) -> int | None:
        return None

    def _write(self, df: DataFrame, path: str, num_buckets: int | None) -> None:
        sort_keys = [_PARTITION_COLUMN, "country", "id"]
        writer = (
            df.drop("position")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .write
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
            _PARTITION_COLUMN
        ).parquet(path)

    def _declared(self, partitions: Sequence[Row]) -> str:
        """Create an external table with the given partitions if needed, and return its name."""
        spark = self.store.spark
        part_paths = {
            number: HadoopFolder(spark, path).qualified
            for number, path in self._parts().items()
        }
        table = f"{self.name}_{sha256(repr(part_paths).encode()).hexdigest()[:16]}"
        columns_ddl = StructType(
            [field for field in _postings_schema() if field.name != "position"]
        ).toDDL()
        bucket_clause = (
            f"CLUSTERED BY (advert_key) INTO {partitions[0].buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet "
            "PARTITIONED BY (marked_position string, part int) "
            f"{bucket_clause if partitions[0].buckets else ''} LOCATION {_sql_string_literal(part_paths[min(part_paths)])}"
        )
        partition_specs = (
            f"PARTITION (marked_position = {_sql_string_literal(_MARKER + row.position)}, part = {row.part}) "
            f"LOCATION {_sql_string_literal(f'{part_paths[row.part]}/{_PARTITION_COLUMN}={row[_PARTITION_COLUMN]}')}"
            for row in partitions
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}")
        return table


@dataclass(frozen=True)
class AdvertTable(CatalogTable):
    """A table of dashboard postings, partitioned by position and bucketed by advert key.

    All postings of an advert share a bucket, so deduplicating reposts needs no shuffle. Each update
    keeps only its first posting per advert, position and country. This leaves selection results
    unchanged and prevents bucket skew from heavily reposted adverts.
    """

    name: str = "adverts"

    def _buckets(self, current_buckets: int | None) -> int:
        required_buckets = min(
            math.ceil(self.store.count() / ROWS_PER_BUCKET), MAX_BUCKETS
        )
        if current_buckets and required_buckets < MAX_GROWTH * current_buckets:
            return current_buckets
        return max(
            required_buckets,
            min(self.store.spark.sparkContext.defaultParallelism, MAX_BUCKETS),
        )

    def _write(self, df: DataFrame, path: str, num_buckets: int | None) -> None:
        deduped_df = deduplicate_adverts(df, *SEARCH_FIELDS, _PARTITION_COLUMN).drop(
            "position", "copies"
        )
        # Repartitioning and bucketing use the same hash, giving one file per position and bucket.
        writer = deduped_df.repartition(num_buckets, "advert_key").write.partitionBy(
            _PARTITION_COLUMN
        )
        writer = writer.bucketBy(num_buckets, "advert_key").sortBy("advert_key")
        # Bucketed writes require saveAsTable. Dropping the external table keeps its files.
        temp_table = f"hirelens_writing_{uuid4().hex}"
        writer.saveAsTable(
            temp_table, "parquet", path=HadoopFolder(df.sparkSession, path).qualified
        )
        df.sparkSession.sql(f"DROP TABLE {temp_table}")


def read_dashboard_postings(store: PostingStore) -> DataFrame:
    """Read the bucketed advert table if it is up to date, otherwise the store's postings."""
    advert_table = AdvertTable(store)
    return advert_table.register() if advert_table.is_current() else store.postings()


def _postings_schema() -> StructType:
    return StructType.fromDDL(POSTINGS.schema)


def _sql_string_literal(text: str) -> str:
    """Return a SQL string literal, escaping everything except ASCII letters and digits."""
    escaped = "".join(
        c if c.isascii() and c.isalnum() else rf"\U{ord(c):08x}" for c in text
    )
    return f"'{escaped}'"
