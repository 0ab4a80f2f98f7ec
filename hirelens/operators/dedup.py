"""Keeping one row per key.

These are aggregations and not windows: each task reduces its own rows before the shuffle, so a key
with very many copies sends one row per task. Each column has an aggregate of its own, so columns
that the caller does not use are never read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Column | str,
    pick: Callable[..., Column],
) -> DataFrame:
    values = [
        pick(name, order).alias(name) for name in rows.columns if name not in keys
    ]
    return rows.groupBy(*keys).agg(*values, F.count("*").alias("copies"))


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Per key the row that is lowest in ``order``, with the number of the key's rows as ``copies``.

    ``order`` must not be null, and rows of a key that tie in it must be copies of each other.
    """
    return _deduplicate_by_key(rows.drop("copies"), keys, order, F.min_by)


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Like :func:`first_per`, for the row that is highest in ``order``."""
    return _deduplicate_by_key(rows.drop("copies"), keys, order, F.max_by)


def deduplicate_adverts(postings: DataFrame, *within: str) -> DataFrame:
    """The first posting of each advert, counted separately within the given columns.

    A repost adds nothing: the advert keeps the id, date and skills of its first posting.
    """
    # With the key in front, its first bytes settle nearly every comparison of a sort.
    return keep_first_per_key(postings, ["advert_key", *within], "id")
