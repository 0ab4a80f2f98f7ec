"""Incrementally update daily advert counts as postings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.functions.keys import advert_key
from hirelens.operators.feed import run_date
from hirelens.schemas import SEARCH_FIELDS
from hirelens.sources.warehouse import Commit, Table, Warehouse
from hirelens.streaming.micro_batches import process_available, with_batch_time

DAILY_COUNTS = Table(
    "daily_counts",
    "position string, country string, run_date date, listed bigint, new_jobs bigint",
)


def update_daily_counts(feed: DataFrame, warehouse: Warehouse) -> None:
    """Count distinct adverts and first-seen adverts per search and run date.

    The state holds the dates each advert was seen and the micro-batches that reported them. Each
    batch's deltas are derived from it, even when a late row moves a first-seen date earlier.
    """
    advert_history = (
        with_batch_time(feed.filter(is_valid()))
        .groupBy(*SEARCH_FIELDS, advert_key())
        .agg(
            F.collect_set(F.struct(run_date().alias("day"), "batch_time")).alias("seen")
        )
    )
    previously_seen = F.filter(
        "seen", lambda entry: entry["batch_time"] != F.col("batch_time")
    )
    updated_adverts = with_batch_time(advert_history).select(
        *SEARCH_FIELDS,
        F.array_distinct("seen.day").alias("days"),
        previously_seen["day"].alias("old_days"),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        totals = (
            warehouse.read(DAILY_COUNTS)
            .unionByName(_compute_count_deltas(batch))
            .groupBy(*SEARCH_FIELDS, "run_date")
            .agg(F.sum("listed").alias("listed"), F.sum("new_jobs").alias("new_jobs"))
        )
        commit.replace(DAILY_COUNTS, totals)

    process_available(updated_adverts, warehouse, "daily-counts", process_batch)


def _compute_count_deltas(adverts: DataFrame) -> DataFrame:
    day = F.col("run_date")
    is_first_day = day == F.array_min("days")
    was_first_day = day.eqNullSafe(F.array_min("old_days"))
    return adverts.withColumn("run_date", F.explode("days")).select(
        *SEARCH_FIELDS,
        day,
        (~F.array_contains("old_days", day)).cast("bigint").alias("listed"),
        (is_first_day.cast("bigint") - was_first_day.cast("bigint")).alias("new_jobs"),
    )
