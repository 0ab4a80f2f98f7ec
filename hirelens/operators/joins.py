"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.scratch import checkpointed

MAX_BROADCAST_GROUPS = 1000

_KEY_HASH = "_key_hash"


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A table that was just aggregated by the join keys does not, because Spark reuses its
    partitioning. Adding a hash of the keys to the join forces a shuffle on each side and provides
    a numeric sort key. A lookup table that turns out to be small is still broadcast.
    """
    df, lookup = (
        side.withColumn(_KEY_HASH, F.xxhash64(*join_keys)) for side in (df, lookup)
    )
    return df.join(lookup, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def join_to_groups(
    df: DataFrame, groups: DataFrame, join_keys: list[str], size: str
) -> DataFrame:
    """Join each row to its group. ``size`` names the column that holds the group's row count.

    The ``MAX_BROADCAST_GROUPS`` largest groups are broadcast, so their rows are not shuffled. The
    remaining groups use a regular join, and none of them can hold more than 0.1% of the rows.
    ``df`` is scanned twice.
    """
    groups = checkpointed(groups)
    largest_groups = F.broadcast(
        groups.orderBy(F.desc(size), *join_keys).limit(MAX_BROADCAST_GROUPS)
    )
    remaining_rows = df.join(largest_groups, join_keys, "anti")
    return df.join(largest_groups, join_keys).unionByName(
        remaining_rows.join(groups, join_keys)
    )
