"""Read and write fetch logs as directories of ``.warc.gz`` files, the standard crawler format.

Spark cannot split gzip files, so this module divides them into byte ranges and each task locates
the records in its range. Tasks open the files through Arrow, which supports mounted file systems,
HDFS and the common object stores.
"""

import io
import math
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.folders import ManagedFolder
from hirelens.functions import warc
from hirelens.operators.ordering import with_running_total
from hirelens.schemas import strings

# Pickle the warc module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(warc)

_RECORD_SCHEMA = (
    "offset long, place long, file_start long, fetch_id long, crawl_id long, "
    f"{strings('file', 'url', 'fetched_at', 'html', 'damage')}"
)
_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class WebArchive:
    """The ``.warc.gz`` files at or under ``path``, read in splits of at most ``split_bytes``.

    Each record should be a separate gzip member, as is conventional, because members are
    decompressed whole. If a page is itself such an archive and was stored uncompressed, its
    contents can be mistaken for records.
    """

    spark: SparkSession
    path: str
    split_bytes: int = 64 << 20

    def write(self, fetches: DataFrame) -> None:
        """Write a fetch log atomically, one file per task. The target directory must not exist."""
        with ManagedFolder(self.spark, f"{self.path}/..", "_staging") as staging:
            staging.touch("_SUCCESS")
            staging_uri = staging.qualified

            def write_partition(batches):
                fs, path = warc.resolve_filesystem(staging_uri)
                # A retried task atomically replaces the previous attempt's file.
                attempt_path = f"{path}/_attempt-{uuid4().hex}"
                with fs.open_output_stream(attempt_path, None, _BUFFER_BYTES) as file:
                    for batch in batches:
                        for fetch in batch.to_pylist():
                            file.write(warc.encode_gzip_member(**fetch))
                fs.move(
                    attempt_path,
                    f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz",
                )
                yield from ()

            iso_timestamp = F.regexp_replace(
                F.col("fetched_at").cast("string"), " (.*)", "T$1Z"
            )
            df = fetches.select(
                "fetch_id", "crawl_id", "url", iso_timestamp.alias("fetched_at"), "html"
            )
            df.mapInArrow(write_partition, "none int").write.format("noop").mode(
                "append"
            ).save()
            staging.rename(self.path)

    def fetches(self, crawl_id: int = 0, skip_damage: bool = False) -> DataFrame:
        """Read the archive as a fetch log. ``html`` is null unless the response status was 200.

        Records written by other tools get the given ``crawl_id``, and their ``fetch_id`` is their
        byte position across all files sorted by name. Records that are not HTTP responses are
        ignored. Corrupt data (see :meth:`damage`) fails the query unless ``skip_damage`` is set.
        """
        is_valid = F.isnull("damage")
        if not skip_damage:
            error_message = F.format_string(
                "%s is damaged at byte %s: %s", "file", "offset", "damage"
            )
            is_valid = F.isnull(F.assert_true(is_valid, error_message))
        global_offset = F.col("file_start") + F.col("offset") + F.col("place")
        return (
            self._records()
            .where(is_valid)
            .select(
                F.coalesce("fetch_id", global_offset).alias("fetch_id"),
                F.coalesce("crawl_id", F.lit(crawl_id)).alias("crawl_id"),
                "url",
                F.col("fetched_at").try_cast("timestamp_ntz"),
                "html",
            )
        )

    def damage(self) -> DataFrame:
        """Return ``file``, ``offset`` and ``damage`` for each corrupt byte range or record."""
        return (
            self._records()
            .where(F.isnotnull("damage"))
            .select("file", "offset", "damage")
        )

    def _splits(self) -> DataFrame:
        """Return one row per file split, in partitions of about ``split_bytes`` or one per core."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
        )
        files = reader.format("binaryFile").load(self.path).select("path", "length")
        files = with_running_total(
            files.where(F.col("length") > 0), ["path"], "length", "file_end"
        )
        total_bytes = files.agg(F.max("file_end")).first()[0] or 1
        split_size = min(
            self.split_bytes,
            math.ceil(total_bytes / self.spark.sparkContext.defaultParallelism),
        )
        start_offsets = F.sequence(
            F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_size)
        )
        partition_id = F.floor(
            (F.col("file_start") + F.col("start")) / split_size
        ).cast("int")
        return (
            files.withColumn("file_start", F.col("file_end") - F.col("length"))
            .withColumn("start", F.explode(start_offsets))
            .withColumn("stop", F.least(F.col("start") + split_size, "length"))
            .repartitionById(math.ceil(total_bytes / split_size), partition_id)
        )

    def _records(self) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

        def read_split_records(split: dict):
            fs, path = warc.resolve_filesystem(split["path"])
            file_metadata = {"file": split["path"], "file_start": split["file_start"]}
            with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
                for record in warc.read_split(
                    file, split["start"], split["stop"], split["length"]
                ):
                    yield file_metadata | record

        def read_partition(batches):
            buffer, buffered_bytes = [], 0
            for split in (split for batch in batches for split in batch.to_pylist()):
                for record in read_split_records(split):
                    buffer.append(record)
                    buffered_bytes += len(record.get("html") or record["file"])
                    if buffered_bytes >= _BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

        return self._splits().mapInArrow(read_partition, _RECORD_SCHEMA)
