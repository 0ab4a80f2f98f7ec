"""Corpus table readers and parameters shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_TOKENIZER = "byte_bpe_50k.json"
STORE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2
SEQUENCE_TOKENS = 4096
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_REPEAT_BYTES = 100
TOXICITY_THRESHOLD = 0.3
MIN_LANGUAGE_SCORE = 0.5
CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 4, 7
HELD_OUT_FOLD = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_spread(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for expensive per-row processing.

    A small table with few files is repartitioned to use all cores.
    """
    df = read_table(spark, data_dir, table)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(df.inputFiles()) < n_cores / 2 and df.rdd.getNumPartitions() <= n_cores
    )
    return df.repartition(n_cores) if is_small else df


def held_out(n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the fold excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
