"""Helpers for running Arrow functions in Spark tasks on text chunks of bounded size."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from hirelens.llm.arrays import slice_by_size

CHUNK_BYTES = 4 << 20

# Per-row overhead, so that chunks of empty texts are also bounded.
_ROW_BYTES = 16
_IMPORT_ROOT = str(Path(__file__).resolve().parents[2])
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORKER_DEFAULTS = {
    # Share one allocator so that Arrow and NumPy can reuse each other's freed memory.
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    # Spark already runs one task per core.
    "TOKENIZERS_PARALLELISM": "false",
}

Columns = dict[str, pa.Array | np.ndarray | list]


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and the full, sanitized ``text`` of each document."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def prepare_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size and other Python worker defaults, unless already configured.

    Also adds the library to ``PYTHONPATH`` for local workers. Remote workers must get it from
    ``--py-files`` or from their own installation.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, CHUNK_BYTES)
    environment = spark.sparkContext.environment
    environment.update(_WORKER_DEFAULTS | environment)
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _IMPORT_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _IMPORT_ROOT])


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns keyed by name."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(run, schema)


def arrow_call(
    function: Callable[..., pa.Array], data_type: str, *columns: Column | str
) -> Column:
    """Apply ``function`` to the given columns as an Arrow UDF."""
    prepare_workers(SparkSession.active())

    def run(*arrays: pa.Array) -> pa.Array:
        return function(*arrays)

    return F.arrow_udf(run, data_type)(*columns)


def map_text(
    function: Callable[[pa.Array], pa.Array],
    data_type: str,
    text: Column | str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow function to a sanitized text column in chunks, never splitting a text."""
    return arrow_call(
        partial(chunk_by_chunk, function, size=size), data_type, sanitize_text(text)
    )


def chunk_by_chunk(
    function: Callable[[pa.Array], pa.Array], texts: pa.Array, size: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``function`` to chunks of about ``size`` bytes and concatenate the results."""
    return pa.concat_arrays(
        [function(texts[part]) for part in _chunk_slices(texts, size)]
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks of about ``size`` bytes of ``text``. Longer texts are not split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for part in _chunk_slices(batch["text"], size // 8):
            buffer.append(batch[part])
            buffered_bytes += buffer[-1].nbytes + _ROW_BYTES * len(buffer[-1])
            if buffered_bytes >= size:
                chunk = pa.concat_batches(buffer)
                buffer = []
                buffered_bytes = 0
                yield chunk
    if buffer:
        yield pa.concat_batches(buffer)


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, chunk_bytes)


def _release_memory() -> None:
    """Return freed memory to the OS, as glibc would retain it in workers reused across tasks."""
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def ascii_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Tokenize each text on ASCII whitespace, lowercasing only A-Z."""
    return (text.lower().split() for text in as_bytes(texts))
