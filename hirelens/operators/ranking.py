"""Select the top-k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark optimises this pattern by limiting each group to ``k`` rows per task before the shuffle
    (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never
    shuffled to a single task in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
