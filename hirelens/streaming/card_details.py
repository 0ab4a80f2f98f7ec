"""Incrementally join job cards to their detail pages as both are fetched."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.board import DEFAULT_BOARD, Board
from hirelens.operators import pages
from hirelens.operators.lists import collect_distinct_dates
from hirelens.sources.warehouse import Commit, Table, Warehouse
from hirelens.streaming.micro_batches import process_available

MAX_WAIT = timedelta(minutes=60)

FETCHED_CARDS = Table(
    "fetched_cards",
    "search_fetch_id bigint, card_no int, crawl_id bigint, job_url string, job_title string, "
    "company string, fetched_at timestamp_ntz, day date",
    sort_by=("day",),
)
FETCHED_DETAILS = Table(
    "fetched_details",
    "detail_fetch_id bigint, crawl_id bigint, job_url string, job_description string, "
    "fetched_at timestamp_ntz, day date",
    sort_by=("day",),
)
CARD_DETAILS = Table(
    "card_details",
    "search_fetch_id bigint, card_no int, detail_fetch_id bigint, job_url string, "
    "job_title string, company string, job_description string",
)


def match_card_details(
    search_pages: DataFrame,
    detail_pages: DataFrame,
    warehouse: Warehouse,
    max_wait: timedelta = MAX_WAIT,
    board: Board = DEFAULT_BOARD,
) -> None:
    """Join each card to every description fetched up to ``max_wait`` later in the same crawl.

    Matches are appended to ``CARD_DETAILS``. Either side may arrive first or arbitrarily late. A
    stream-stream join would have to keep every description in state indefinitely, so both sides
    are buffered in tables instead, and each micro-batch reads only the dates near its own rows.
    """
    cards = pages.explode_cards(pages.parse_search_fetches(search_pages, board), board)
    details = pages.detail_fetches(detail_pages, board)
    fetches = (
        cards.withColumnRenamed("fetch_id", "search_fetch_id")
        .drop("url", "job_location", "posted_label")
        .unionByName(details.withColumnRenamed("fetch_id", "detail_fetch_id"), True)
        .filter(F.col("job_url").isNotNull())
        .withColumn("day", F.to_date("fetched_at"))
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        date_filter = F.col("day").isin(
            _expand_dates(collect_distinct_dates(batch, "day"), max_wait)
        )

        def append_new_rows(
            table: Table, key: list[str], required_column: str
        ) -> tuple[DataFrame, DataFrame]:
            existing = warehouse.read(table).filter(date_filter)
            incoming = (
                batch.filter(F.col(required_column).isNotNull())
                .select(existing.columns)
                .dropDuplicates(key)
            )
            commit.append(table, incoming.join(existing, key, "anti"))
            return existing, commit.written(table)

        existing_cards, new_cards = append_new_rows(
            FETCHED_CARDS, ["search_fetch_id", "card_no"], "card_no"
        )
        existing_details, new_details = append_new_rows(
            FETCHED_DETAILS, ["detail_fetch_id"], "job_description"
        )
        matches = _join_cards_to_details(
            new_cards, existing_details.union(new_details), max_wait
        ).union(_join_cards_to_details(existing_cards, new_details, max_wait))
        commit.append(CARD_DETAILS, matches)

    process_available(fetches, warehouse, "card-details", process_batch)


def _expand_dates(days: list[date], margin: timedelta) -> list[date]:
    margin_days = margin.days + 1
    return sorted(
        {
            day + timedelta(offset)
            for day in days
            for offset in range(-margin_days, margin_days + 1)
        }
    )


def _join_cards_to_details(
    cards: DataFrame, details: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Range-join using time buckets, so a frequently fetched URL only pairs with nearby fetches."""
    bucket_seconds = int(max_wait.total_seconds()) + 1

    def to_time_bucket(timestamp: Column) -> Column:
        epoch_seconds = F.timestamp_diff(
            "SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp
        )
        return F.floor(epoch_seconds / bucket_seconds)

    shown_at = F.col("shown_at")
    fetched_at = F.col("fetched_at")
    buckets = F.sequence(to_time_bucket(shown_at), to_time_bucket(shown_at + max_wait))
    return (
        cards.drop("day")
        .withColumnRenamed("fetched_at", "shown_at")
        .withColumn("slot", F.explode(buckets))
        .join(
            details.withColumn("slot", to_time_bucket(fetched_at)),
            ["crawl_id", "job_url", "slot"],
        )
        .filter(fetched_at.between(shown_at, shown_at + max_wait))
    )
