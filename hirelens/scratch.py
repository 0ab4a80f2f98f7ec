"""Working space that survives the loss of an executor: the folder in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hirelens.folders import ManagedFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share one machine and its memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hirelens-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Return a new scratch directory under the shared checkpoint directory."""
    return ManagedFolder(spark, get_shared_dir(spark), f"hirelens-{purpose}")


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, scratch_dir: ManagedFolder) -> DataFrame:
    """Materialize a DataFrame as Parquet in a scratch directory and read it back.

    This is more expensive than a checkpoint, but downstream steps benefit from column pruning and
    are planned with the actual table size instead of an estimate.
    """
    path = f"{scratch_dir.path}/{uuid4().hex}"
    rows.write.parquet(path)
    return scratch_dir.spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at query end instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
