"""Merge intervals produced by different tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` intervals for each key."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_count = F.count_if("after_gap").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        intervals.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("gaps", gap_count)
        .groupBy(*keys, "gaps")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("gaps")
    )
