"""Queries over crawl frontiers, fetch logs and extracted content."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import collection, pages
from hirelens.schemas import FETCH_LOGS
from hirelens.scratch import create_scratch_dir
from hirelens.sources.inputs import Inputs


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and probed page count for each search in each crawl."""
    inputs = Inputs(spark, data_dir)
    crawls = inputs.read_spread("crawls")
    search_pages = inputs.read_spread("search_pages")
    return inputs.searches().page_counts(crawls, search_pages)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the results pages that each crawl must fetch."""
    inputs = Inputs(spark, data_dir)
    crawls = inputs.read_spread("crawls")
    search_pages = inputs.read_spread("search_pages")
    return inputs.searches().frontier(crawls, search_pages)


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of its frontier each crawl fetched."""
    inputs = Inputs(spark, data_dir)
    return inputs.searches().coverage(
        inputs.read("crawls"), inputs.read_spread("search_pages")
    )


def extract_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job cards from all stored results pages."""
    return pages.cards(Inputs(spark, data_dir).read_spread("search_pages"))


def extract_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the job descriptions from all stored detail pages."""
    return pages.descriptions(Inputs(spark, data_dir).read_spread("detail_pages"))


def assemble_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete, untagged postings for all crawls, with their search, page and card number."""
    inputs = Inputs(spark, data_dir)
    cards = _load_frontier_cards(inputs)
    detail_pages = inputs.read_spread("detail_pages")
    return collection.build_complete_postings(cards, detail_pages).select(
        "crawl_id",
        "country",
        "position",
        "page_no",
        "card_no",
        "job_title",
        "job_location",
        "company",
        "posted_label",
        "job_description",
        "job_url",
    )


def card_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropped cards by reason, per day and country."""
    inputs = Inputs(spark, data_dir)
    fetches = pages.detail_fetches(
        inputs.read_spread("detail_pages").drop("fetched_at")
    )
    return collection.count_drop_reasons(_load_frontier_cards(inputs), fetches)


def needless_detail_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched detail pages that no complete card links to."""
    inputs = Inputs(spark, data_dir)
    return collection.find_unused_fetches(
        _load_frontier_cards(inputs), inputs.read("detail_pages")
    )


def detail_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the advert URLs that should be refetched."""
    inputs = Inputs(spark, data_dir)
    return collection.find_urls_to_refetch(
        inputs.read_spread("search_pages"), inputs.read_spread("detail_pages")
    )


def description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each advert's description."""
    return collection.build_description_history(extract_descriptions(spark, data_dir))


def archived_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both fetch logs through web archives and return each fetch with its HTML hash."""
    inputs = Inputs(spark, data_dir).archived(
        create_scratch_dir(spark, "archives").path
    )
    search_pages, detail_pages = (
        inputs.read(log_name).withColumn("log", F.lit(log_name))
        for log_name in FETCH_LOGS
    )
    digest = F.sha2("html", 256).alias("html_sha256")
    group_cols = ["log", "fetch_id", "crawl_id", "url", "fetched_at", digest]
    return (
        search_pages.union(detail_pages)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("copies"))
    )


def _load_frontier_cards(inputs: Inputs) -> DataFrame:
    search_pages = inputs.read_spread("search_pages")
    return collection.extract_frontier_cards(
        inputs.searches(), inputs.read("crawls"), search_pages
    )
