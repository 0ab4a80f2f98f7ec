"""Helpers for committing each micro-batch of a stream to a warehouse exactly once.

None of the jobs use an event-time watermark, because rows must be counted however late they arrive.
Jobs that can look up their state by date keep it in tables; the others keep a few dozen bytes per
key in Spark's state store.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hirelens.folders import HadoopFolder
from hirelens.schemas import INPUT_SCHEMAS
from hirelens.sources.warehouse import DataQualityError, Commit, Table, Warehouse

# Maximum total size of the input files in one micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_landing_stream(
    spark: SparkSession,
    table: str,
    landing_path: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a landing directory using an input table's schema."""
    reader = _file_stream_reader(spark, INPUT_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(landing_path)


def read_table_stream(warehouse: Warehouse, table: Table) -> DataFrame:
    """Stream the rows appended to a table. The table must exist."""
    return _file_stream_reader(warehouse.spark, table.schema).parquet(
        warehouse.append_pattern(table)
    )


def _file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one.
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def running_aggregate(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate over all rows seen so far. Each micro-batch emits the keys it updated.

    ``is_new`` marks keys not seen in any earlier micro-batch. Unlike a streaming
    ``dropDuplicates``, this partially aggregates hot keys within each task before the shuffle.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        with_batch_time(stream).groupBy(*keys).agg(is_new.alias("is_new"), *aggregates)
    )


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``, which identifies the micro-batch and is stable across replays."""
    return stream.withColumn("batch_time", F.current_timestamp())


def process_available(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, Commit], None],
) -> None:
    """Process all data that has arrived since the job last ran, then stop.

    ``process_batch`` writes a micro-batch's changes to a single commit labelled with the batch ID.
    If Spark replays a batch after a restart, the label prevents it from being applied twice. The
    checkpoint is stored inside the warehouse, because neither is usable without the other.
    """
    checkpoint = HadoopFolder(
        warehouse.spark, f"{warehouse.path}/_checkpoints/{job_name}"
    )
    if not checkpoint.glob("offsets") and warehouse.has_commit(f"{job_name}-*"):
        raise DataQualityError(
            f"{checkpoint.path} is gone, so new batches would pass for old ones"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        label = f"{job_name}-{batch_id}"
        if warehouse.has_commit(label):
            # The batch must still be consumed so that the state store is updated.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.commit(label) as commit:
            process_batch(commit.spool(batch), commit)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
