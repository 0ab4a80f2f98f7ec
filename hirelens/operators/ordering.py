"""Global row numbers and running totals without moving all rows to a single partition.

Rows are split into range partitions of roughly equal size. Each partition is processed
independently, and only one total per partition is collected to compute the offsets of later ones.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.literals import nested_literal
from hirelens.scratch import checkpointed

SLICE = "slice"
_LOCAL_INDEX = "_place"


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the shuffle partition id as ``slice``.

    Partition boundaries are sampled and vary between runs, so write or checkpoint the result
    before reusing it.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return ordered.withColumn(SLICE, F.spark_partition_id())


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
    only: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` must uniquely identify each row.

    If ``order_by`` is empty, rows are numbered in their current order, without a shuffle. If
    ``only`` is given, rows that fail that condition get null and leave no gap in the numbering.
    """
    partitioned = (
        range_partition(df, order_by)
        if order_by
        else df.withColumn(SLICE, F.spark_partition_id())
    )
    # Within a partition, these ids are consecutive over the rows for which they are evaluated.
    row_id = F.monotonically_increasing_id()
    partitioned = materialize(
        partitioned.withColumn(
            _LOCAL_INDEX, row_id if only is None else F.when(only, row_id)
        )
    )
    offset = _partition_offset(
        partitioned,
        total=F.count(_LOCAL_INDEX),
        start=F.zeroifnull(F.min(_LOCAL_INDEX)),
    )
    return partitioned.withColumn(output_col, F.col(_LOCAL_INDEX) + offset + 1).drop(
        SLICE, _LOCAL_INDEX
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer column, including the current row."""
    partitioned = checkpointed(range_partition(df, order_by))
    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = _partition_offset(partitioned, total=F.sum(value_col), start=F.lit(0))
    return partitioned.withColumn(
        output_col, F.sum(value_col).over(window) + offset
    ).drop(SLICE)


def _partition_offset(partitioned: DataFrame, total: Column, start: Column) -> Column:
    """Return the ``total`` of all preceding partitions minus the ``start`` of the row's own."""
    partition_stats = sorted(partitioned.groupBy(SLICE).agg(total, start).collect())
    offsets = [0] * (partition_stats[-1][SLICE] + 1 if partition_stats else 0)
    running_total = 0
    for partition_id, partition_total, partition_start in partition_stats:
        offsets[partition_id] = running_total - partition_start
        running_total += partition_total
    return F.get(nested_literal(offsets, "array<bigint>"), SLICE)
