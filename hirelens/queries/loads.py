"""Crawl and feed loads, each writing to an isolated store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.operators.feed import deduplicate_arrivals, flag_late_arrivals
from hirelens.plans import crawl_loads, current_adverts, feed_loads, serving
from hirelens.queries.defaults import (
    create_empty_store,
    create_empty_warehouse,
    create_seeded_store,
)
from hirelens.schemas import POSTING_COLUMNS
from hirelens.sources.inputs import Inputs
from hirelens.sources.store import PostingStore


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all backfill crawls into an empty store and return its postings."""
    store = create_empty_store(spark)
    crawl_loads.load_backfill(Inputs(spark, data_dir), store)
    return store.postings().select(*POSTING_COLUMNS)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily crawls into a seeded store and return the appended postings."""
    postings_df = _run_daily_load(Inputs(spark, data_dir)).postings()
    return postings_df.filter(F.col("crawl_id").isNotNull()).select(*POSTING_COLUMNS)


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all daily crawls into a seeded store and return one audit row per crawl."""
    return _run_daily_load(Inputs(spark, data_dir)).read(crawl_loads.CRAWL_REPORT)


def load_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top technical skills, load the daily crawls and refresh the ranking."""
    inputs = Inputs(spark, data_dir)
    store = create_seeded_store(inputs)
    selections = inputs.selections()
    serving.refresh_top_skills(store, selections)
    crawl_loads.load_daily(inputs, store)
    serving.refresh_top_skills(store, selections)
    return store.read(serving.TOP_SKILLS)


def strict_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily feed batches, rejecting any with an invalid row, and return their statuses."""
    store = create_empty_store(spark)
    feed_loads.append_strictly(Inputs(spark, data_dir).read("raw_postings"), store)
    batches_df = store.read(feed_loads.BATCH_REPORT).drop("attempt")
    return batches_df.join(
        _count_rows_per_day(store, "stored_rows"), "run_date", "left"
    ).fillna(0)


def append_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a seeded store and return each arrival's posting ID or reject reason."""
    inputs = Inputs(spark, data_dir)
    store = create_seeded_store(inputs)
    feed_loads.append_with_quarantine(inputs.read("raw_postings"), store)
    return (
        store.postings()
        .filter(F.col("arrival_id").isNotNull())
        .unionByName(store.rejects(), allowMissingColumns=True)
        .select("arrival_id", "id", "date_posted", "reject_reason")
    )


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time rows, merge late-arriving rows and return daily counts before and after."""
    feed_df = flag_late_arrivals(Inputs(spark, data_dir).read("raw_postings"))
    store = create_empty_store(spark)
    feed_loads.merge_into_days(feed_df.filter(~F.col("late")), store)
    counts_before_df = _count_rows_per_day(store, "rows_before")
    feed_loads.merge_into_days(feed_df.filter("late"), store)
    counts_after_df = _count_rows_per_day(store, "rows_after")

    arrivals_df = feed_df.select(
        "arrival_id", "run_date", (F.col("late") & is_valid()).alias("merged")
    )
    return (
        deduplicate_arrivals(arrivals_df)
        .groupBy("run_date")
        .agg(F.count_if("merged").alias("late_rows"))
        .join(counts_before_df, "run_date", "left")
        .join(counts_after_df, "run_date", "left")
        .fillna(0)
        .withColumn("inserted", F.col("rows_after") - F.col("rows_before"))
        .select("run_date", "rows_before", "late_rows", "inserted", "rows_after")
    )


def upsert_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored adverts and return the latest version of each advert."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    current_adverts.bootstrap_from_store(inputs.read("stored_postings"), warehouse)
    current_adverts.merge_feed(inputs.read("raw_postings"), warehouse)
    adverts_df = warehouse.read(current_adverts.CURRENT_ADVERTS)
    return adverts_df.select(
        *current_adverts.KEY, *current_adverts.CONTENT_COLUMNS, "action"
    )


def _run_daily_load(inputs: Inputs) -> PostingStore:
    store = create_seeded_store(inputs)
    crawl_loads.load_daily(inputs, store)
    return store


def _count_rows_per_day(store: PostingStore, name: str) -> DataFrame:
    grouped_by_date = store.postings().groupBy(F.col("date_posted").alias("run_date"))
    return grouped_by_date.agg(F.count("*").alias(name))
