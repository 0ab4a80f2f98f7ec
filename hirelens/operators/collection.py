"""Build postings from fetched pages, and report on dropped records and description changes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.board import DEFAULT_BOARD, Board
from hirelens.functions.keys import fingerprint
from hirelens.operators import pages
from hirelens.operators.bloom import BloomFilter
from hirelens.operators.joins import join_lookup
from hirelens.operators.metrics import run_with_metrics
from hirelens.operators.ordering import SLICE, range_partition
from hirelens.operators.searches import Searches
from hirelens.scratch import checkpointed

REQUIRED_FIELDS = [*pages.CARD_FIELDS, "job_description"]

# The order in which the crawler visits cards. Country and position break ties between ordinals.
CRAWL_ORDER = [
    "crawl_id",
    "country_ord",
    "position_ord",
    "page_no",
    "card_no",
    "country",
    "position",
]

_TEXT_ID = "text_id"


class SpooledCards(NamedTuple):
    """Complete ``cards`` whose descriptions are staged in a separate ``texts`` table.

    Each card holds a description id and an empty placeholder string, so cards can be validated,
    sorted and numbered without shuffling the descriptions.
    """

    cards: DataFrame
    texts: DataFrame

    def with_texts(self, cards: DataFrame) -> DataFrame:
        """Join descriptions back onto a subset of the cards. Adaptive execution handles skew."""
        return cards.drop("job_description").join(self.texts, _TEXT_ID).drop(_TEXT_ID)


def extract_frontier_cards(
    searches: Searches, crawls: DataFrame, search_pages: DataFrame
) -> DataFrame:
    """Extract all cards from the pages in each crawl's frontier, with their search metadata."""
    frontier_pages = searches.tried_pages(crawls, search_pages).filter("in_frontier")
    return pages.explode_cards(frontier_pages, searches.board).select(
        *CRAWL_ORDER, F.to_date("started_at").alias("run_date"), *pages.CARD_FIELDS
    )


def with_descriptions(cards: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Left-join descriptions onto cards by crawl and job URL."""
    return join_lookup(cards, descriptions, ["crawl_id", "job_url"], "left")


def build_complete_postings(
    cards: DataFrame, detail_pages: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Join cards to descriptions, dropping rows with a null required field. Empty strings are kept.

    A detail page is parsed, and its text shuffled, only if its crawl id and URL pass a Bloom filter
    built from the complete cards.
    """
    cards, bloom_filter = _filter_complete_cards(cards)
    candidate_pages = bloom_filter.passing(detail_pages, "crawl_id", "url")
    postings = with_descriptions(cards, pages.descriptions(candidate_pages, board))
    return postings.filter(F.isnotnull("job_description"))


def spool_descriptions(
    cards: DataFrame,
    detail_pages: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    board: Board = DEFAULT_BOARD,
) -> SpooledCards:
    """Build postings as in :func:`build_complete_postings`, but stage the descriptions separately.

    The tasks that parse the pages pass the descriptions to ``materialize``, which must write them to
    a table. Only their ids are used to select the latest fetch and to join with the cards.
    """
    cards, bloom_filter = _filter_complete_cards(cards)
    candidate_pages = bloom_filter.passing(
        detail_pages.drop("fetched_at"), "crawl_id", "url"
    )
    text_id = F.when(F.isnotnull("job_description"), F.monotonically_increasing_id())
    fetches = materialize(
        pages.detail_fetches(candidate_pages, board).withColumn(_TEXT_ID, text_id)
    )
    latest_ids = fetches.groupBy("crawl_id", "job_url").agg(
        pages.last_fetched_value(_TEXT_ID).alias(_TEXT_ID)
    )
    matched_cards = with_descriptions(cards, latest_ids).filter(F.isnotnull(_TEXT_ID))
    texts = fetches.select(_TEXT_ID, "job_description")
    return SpooledCards(matched_cards.withColumn("job_description", F.lit("")), texts)


def find_unused_fetches(cards: DataFrame, detail_pages: DataFrame) -> DataFrame:
    """Return detail fetches that match no complete card in the same crawl. Loads skip these."""
    cards, bloom_filter = _filter_complete_cards(cards)
    fetches = detail_pages.select("crawl_id", "url", "fetch_id")
    join_keys = ["crawl_id", "url"]
    card_urls = cards.select("crawl_id", F.col("job_url").alias("url")).distinct()
    false_positives = join_lookup(
        bloom_filter.passing(fetches, *join_keys), card_urls, join_keys, "anti"
    )
    return (
        bloom_filter.failing(fetches, *join_keys)
        .unionByName(false_positives)
        .distinct()
    )


def _filter_complete_cards(cards: DataFrame) -> tuple[DataFrame, BloomFilter]:
    cards, metrics = run_with_metrics(
        cards.dropna(subset=pages.CARD_FIELDS), checkpointed, n=F.count("*")
    )
    return cards, BloomFilter.of(cards.select("crawl_id", "job_url"), metrics["n"])


def count_drop_reasons(cards: DataFrame, detail_fetches: DataFrame) -> DataFrame:
    """Count kept cards, and dropped cards by first missing field, per run date and country.

    A spike in one field's share indicates that the job board has changed its layout.
    """
    # Only the presence of a description matters, so blank the text to avoid shuffling it.
    placeholder = F.when(F.isnotnull("job_description"), "")
    descriptions = pages.get_latest_descriptions(
        detail_fetches.withColumn("job_description", placeholder)
    )
    outcome = F.coalesce(
        *[F.when(F.isnull(name), name) for name in REQUIRED_FIELDS], F.lit("kept")
    )
    total_cards = F.sum("cards").over(Window.partitionBy("run_date", "country"))
    return (
        with_descriptions(cards, descriptions)
        .groupBy("run_date", "country", outcome.alias("outcome"))
        .agg(F.count("*").alias("cards"))
        .withColumn("share", F.col("cards") / total_cards)
    )


def find_urls_to_refetch(
    search_pages: DataFrame, detail_pages: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Return the card URLs for which no crawl ended with a description, along with the reason."""
    card_urls = (
        pages.cards(search_pages, board)
        .groupBy("job_url")
        .agg(F.count("*").alias("cards"))
        .filter(F.col("job_url").isNotNull())
    )
    fetch_outcomes = (
        pages.detail_fetches(detail_pages.drop("fetched_at"), board)
        .withColumn("described", F.col("job_description").isNotNull())
        .drop("job_description")
        .distinct()
        .groupBy("job_url", "crawl_id")
        .agg(
            F.count("*").alias("attempts"),
            pages.last_fetched_value("described").alias("described"),
        )
        .groupBy("job_url")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.bool_or("described").alias("described"),
        )
    )
    reason = (
        F.when(F.isnull("attempts"), "never_fetched")
        .when(F.isnull("described"), "fetch_failed")
        .when(~F.col("described"), "no_description")
    )
    return (
        card_urls.join(fetch_outcomes, "job_url", "left")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "job_url", "cards", F.zeroifnull("attempts").alias("attempts"), "reason"
        )
    )


def build_description_history(descriptions: DataFrame) -> DataFrame:
    """Build each advert's version history, with one row per run of crawls with identical text.

    A URL that appears in every crawl is split across several range partitions. Runs are detected
    within each partition, then merged across boundaries using one summary row per partition.
    """
    non_null_descriptions = descriptions.filter(F.col("job_description").isNotNull())
    partitioned = checkpointed(
        range_partition(non_null_descriptions, ["job_url", "crawl_id"])
    )

    crawl_window = Window.partitionBy("job_url", SLICE).orderBy("crawl_id")
    runs = (
        partitioned.withColumn("text_key", fingerprint("job_description"))
        .withColumn(
            "edited",
            ~F.lag("text_key").over(crawl_window).eqNullSafe(F.col("text_key")),
        )
        .withColumn("run", F.count_if("edited").over(crawl_window))
        .groupBy("job_url", SLICE, "run", "text_key")
        .agg(
            F.min("crawl_id").alias("first_crawl_id"),
            F.max("crawl_id").alias("last_crawl_id"),
            F.count("*").alias("crawls"),
        )
    )
    version_no = F.col("versions_before") + F.col("run")
    versions = (
        runs.join(_compute_version_offsets(runs), ["job_url", SLICE])
        .groupBy("job_url", version_no.cast("int").alias("version_no"))
        .agg(
            F.min("first_crawl_id").alias("first_crawl_id"),
            F.max("last_crawl_id").alias("last_crawl_id"),
            F.sum("crawls").alias("crawls"),
            F.bool_or(version_no == F.col("versions")).alias("is_current"),
        )
    )
    text_lookup = partitioned.withColumnRenamed("crawl_id", "first_crawl_id")
    return versions.join(text_lookup, ["job_url", "first_crawl_id"]).select(
        "job_url",
        "version_no",
        "job_description",
        "first_crawl_id",
        "last_crawl_id",
        "crawls",
        "is_current",
    )


def _compute_version_offsets(runs: DataFrame) -> DataFrame:
    """Compute the run-to-version offset per URL and partition, and each URL's total ``versions``."""
    slice_window = Window.partitionBy("job_url").orderBy(SLICE)
    continues_previous_run = (
        F.lag("last_text").over(slice_window).eqNullSafe(F.col("first_text"))
    )
    return (
        runs.groupBy("job_url", SLICE)
        .agg(
            F.min_by("text_key", "run").alias("first_text"),
            F.max_by("text_key", "run").alias("last_text"),
            F.max("run").alias("runs"),
        )
        .withColumn("begun", F.col("runs") - continues_previous_run.cast("int"))
        .select(
            "job_url",
            SLICE,
            (F.sum("begun").over(slice_window) - F.col("runs")).alias(
                "versions_before"
            ),
            F.sum("begun").over(Window.partitionBy("job_url")).alias("versions"),
        )
    )
