"""Count item co-occurrences in small itemsets, such as the skills of one advert.

Identical itemsets are aggregated first, so the cost scales with the number of distinct itemsets and
even a very frequent itemset is exploded only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_itemsets(
    df: DataFrame, items: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the rows (``n``) for each distinct ``items`` array. The arrays must be sorted."""
    return df.groupBy(*group_cols, items.alias("items")).agg(F.count("*").alias("n"))


def count_item_pairs(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows (``n``) containing each pair of items ``a`` and ``b``, where ``a`` < ``b``.

    Takes the output of :func:`count_itemsets`. ``n_a`` and ``n_b`` count the rows with each item.
    """
    # Pair each item with itself too, to get its individual count in the same pass.
    items_from_a = F.slice("items", F.col("place") + 1, F.size("items"))
    pair_counts = (
        itemsets.select(
            *group_cols, "n", "items", F.posexplode("items").alias("place", "a")
        )
        .select(*group_cols, "n", "a", F.explode(items_from_a).alias("b"))
        .groupBy(*group_cols, "a", "b")
        .agg(F.sum("n").alias("n"))
    )
    item_count = F.max(F.when(F.col("a") == F.col("b"), F.col("n")))
    return pair_counts.withColumns(
        {
            f"n_{item}": item_count.over(Window.partitionBy(*group_cols, item))
            for item in "ab"
        }
    ).filter(F.col("a") != F.col("b"))
