"""Streaming queries. Each replays a full log in two chunks, with a restart in between."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.queries.defaults import (
    FEED_AS_OF,
    create_empty_store,
    create_empty_warehouse,
)
from hirelens.schemas import ADVERT_FIELDS, POSTING_COLUMNS
from hirelens.sources.inputs import Inputs
from hirelens.streaming.card_details import CARD_DETAILS, match_card_details
from hirelens.streaming.daily_counts import DAILY_COUNTS, update_daily_counts
from hirelens.streaming.ingest import INGEST_REPORT, ingest
from hirelens.streaming.latest_jobs import latest_jobs, update_latest_jobs
from hirelens.streaming.listing_spells import listing_spells, update_listing_spells
from hirelens.streaming.new_adverts import ANNOUNCEMENTS, announce_new_adverts
from hirelens.streaming.replay import replay
from hirelens.streaming.top_skills import POSITION_TOP_SKILLS, update_top_skills

_FEED_TABLES = ["raw_postings"]


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally validate, deduplicate, tag and store the feed, and return the postings."""
    inputs = Inputs(spark, data_dir)
    store = create_empty_store(spark)
    vocabulary = inputs.vocabulary()
    replay(inputs, _FEED_TABLES, lambda feed: ingest(feed, store, vocabulary))
    return store.postings().select(*POSTING_COLUMNS)


def incremental_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the feed without tagging, and return the row count audit report."""
    store = create_empty_store(spark)
    replay(Inputs(spark, data_dir), _FEED_TABLES, lambda feed: ingest(feed, store))
    return store.read(INGEST_REPORT)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and new adverts per search and run date."""
    warehouse = create_empty_warehouse(spark)
    replay(
        Inputs(spark, data_dir),
        _FEED_TABLES,
        lambda feed: update_daily_counts(feed, warehouse),
    )
    return warehouse.read(DAILY_COUNTS)


def stream_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested technical skills for each configured position in the feed."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    vocabulary = inputs.vocabulary()
    replay(
        inputs,
        _FEED_TABLES,
        lambda feed: update_top_skills(feed, warehouse, vocabulary),
    )
    return warehouse.read(POSITION_TOP_SKILLS)


def stream_new_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incoming adverts that have never been stored."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    replay(
        inputs,
        _FEED_TABLES,
        lambda feed: announce_new_adverts(feed, warehouse, inputs.postings()),
    )
    return warehouse.read(ANNOUNCEMENTS).select(*ADVERT_FIELDS)


def stream_latest_jobs(
    spark: SparkSession, data_dir: str, as_of: date = FEED_AS_OF
) -> DataFrame:
    """Return the six latest matching adverts for each search in the feed."""
    warehouse = create_empty_warehouse(spark)
    replay(
        Inputs(spark, data_dir),
        _FEED_TABLES,
        lambda feed: update_latest_jobs(feed, warehouse, as_of),
    )
    return latest_jobs(warehouse)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the feed into listing periods for each advert URL."""
    warehouse = create_empty_warehouse(spark)
    replay(
        Inputs(spark, data_dir),
        _FEED_TABLES,
        lambda feed: update_listing_spells(feed, warehouse),
    )
    return listing_spells(warehouse)


def stream_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each job card to the descriptions fetched for it within one hour."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    log_tables = ["search_pages", "detail_pages"]
    replay(
        inputs,
        log_tables,
        lambda results, details: match_card_details(results, details, warehouse),
    )
    return warehouse.read(CARD_DETAILS)
