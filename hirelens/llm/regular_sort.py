"""Compute exact ranks using parallel sorting by regular sampling (Shi and Schaeffer, 1992).

Each task sorts its rows into a *run*. Evenly spaced samples from all runs determine the
*splitters*, which divide every run into one *segment* per partition. Each partition's segments are
shuffled to one task and merged, and local positions become global ranks by adding the row counts of
the preceding partitions. The algorithm is deterministic, and no partition exceeds about twice the
average size, regardless of input order or ties.
"""

import math
from collections import deque
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrays import sizes_to_offsets
from hirelens.llm.tasks import arrow_call, prepare_workers
from hirelens.llm.text_arrays import concat_text_bytes
from hirelens.scratch import checkpointed

ROWS_PER_PARTITION = 500_000

_KEY = "_sort_key"
_PLACE = "_sort_place"
_PART = "_sort_part"
# monotonically_increasing_id() puts the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def with_ranks(
    df: DataFrame,
    order_by: Sequence[Column],
    limit: int | None = None,
    part_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add a 1-based ``rank``, ordering by the given integer columns ascending with nulls last.

    Tied rows get consecutive ranks. Ranks above ``limit`` are null, and partitions entirely above
    it are not shuffled. Each task merges about ``part_rows`` rows. The input is read twice, so it
    should be materialised.
    """
    keyed = df.withColumn(_KEY, F.concat(*map(_encode_sort_key, order_by)))
    return _rank_by_key(
        keyed, limit, part_rows, df.sparkSession.sparkContext.defaultParallelism
    )


def _encode_sort_key(number: Column) -> Column:
    """Encode an integer as an order-preserving nine-byte key."""
    hex_digits = F.lpad(F.hex(number.cast("long").bitwiseXOR(-1 << 63)), 18, "0")
    return F.unhex(F.coalesce(hex_digits, F.lit("F" * 18)))


def _rank_by_key(
    keyed: DataFrame, limit: int | None, part_rows: int, min_partitions: int = 1
) -> DataFrame:
    n_rows = keyed.count()
    limit = n_rows if limit is None else limit
    n_partitions = max(math.ceil(n_rows / part_rows), min_partitions)
    runs = checkpointed(
        keyed.coalesce(n_partitions)
        .sortWithinPartitions(_KEY)
        .withColumn(_PLACE, F.monotonically_increasing_id())
    )
    # Append the row id to make keys unique, so a splitter can fall between tied rows.
    runs = runs.withColumn(_KEY, F.concat(_KEY, _encode_sort_key(F.col(_PLACE))))
    splitters = (
        _select_splitters(runs, n_rows, n_partitions, part_rows)
        if n_partitions > 1
        else []
    )

    partitioned = runs.withColumn(_PART, _partition_index(splitters))
    sizes = dict(partitioned.groupBy(_PART).count().collect()) if splitters else {}
    offsets = sizes_to_offsets(
        [sizes.get(partition, 0) for partition in range(len(splitters))]
    )
    n_needed = max(int(np.searchsorted(offsets, limit)), 1)
    is_needed = (
        F.lit(True)
        if n_needed > len(splitters)
        else F.col(_KEY) <= splitters[n_needed - 1]
    )

    merged = _merge_partitions(
        partitioned.filter(is_needed).repartitionById(n_needed, _PART), offsets
    )
    return (
        merged.withColumn("rank", F.when(F.col("rank") <= limit, F.col("rank")))
        .unionByName(runs.filter(~is_needed), allowMissingColumns=True)
        .drop(_KEY, _PLACE, _PART)
    )


def _select_splitters(
    runs: DataFrame, n_rows: int, n_partitions: int, part_rows: int
) -> list[bytes]:
    """Return the inclusive upper-bound key of every partition except the last.

    The sample size is the square of the partition count, so the samples are themselves sorted in
    as many partitions as needed.
    """
    stride = max(n_rows // n_partitions**2, 2)
    is_sample = F.col(_PLACE) % (1 << _ROW_BITS) % stride == stride // 2
    samples = runs.filter(is_sample).select(_KEY, F.col(_KEY).alias("sample"))
    spacing = max(math.ceil(n_rows / stride / n_partitions), 1)
    splitters = _rank_by_key(samples, None, part_rows).filter(
        F.col("rank") % spacing == 0
    )
    return sorted(bytes(row.sample) for row in splitters.collect())


def _partition_index(splitters: list[bytes]) -> Column:
    if not splitters:
        return F.lit(0)
    bounds = np.array(splitters)

    def assign_partitions(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, _to_byte_strings(keys)), pa.int32())

    return arrow_call(assign_partitions, "int", _KEY)


def _merge_partitions(df: DataFrame, offsets: np.ndarray) -> DataFrame:
    """Merge and rank one partition per task. ``offsets`` counts the rows in preceding partitions."""
    prepare_workers(df.sparkSession)

    def merge(batches):
        if batch_list := list(batches):
            rows = pa.concat_batches(batch_list)
            sort_indices = _merge_segments(
                _to_byte_strings(rows[_KEY]), rows[_PLACE].to_numpy()
            )
            ranks = offsets[rows[_PART][0].as_py()] + np.arange(1, len(rows) + 1)
            yield rows.take(sort_indices).append_column("rank", pa.array(ranks))

    return df.mapInArrow(merge, df.withColumn("rank", F.lit(None).cast("long")).schema)


def _merge_segments(keys: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Merge the sorted segments pairwise and return the indices that sort the rows by key."""
    run_order = np.argsort(row_ids, kind="stable")
    segments = deque(
        np.split(
            run_order, np.flatnonzero(np.diff(row_ids[run_order] >> _ROW_BITS)) + 1
        )
    )
    while len(segments) > 1:
        left = segments.popleft()
        right = segments.popleft()
        segments.append(
            np.insert(left, np.searchsorted(keys[left], keys[right]), right)
        )
    return segments[0]


def _to_byte_strings(keys: pa.Array) -> np.ndarray:
    data, offsets = concat_text_bytes(keys)
    return data.view(f"S{offsets[1]}")
