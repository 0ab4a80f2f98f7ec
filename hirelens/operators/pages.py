"""Extract job cards, page counts and descriptions from the page fetch logs.

Each page is parsed in the task that scans it, so only the extracted fields are shuffled.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

import hirelens.board
from hirelens.board import DEFAULT_BOARD, Board
from hirelens.functions import markup
from hirelens.schemas import strings

# Pickle these two modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(hirelens.board)

CARD_FIELDS = ("job_title", "job_location", "company", "posted_label", "job_url")

_CARD_SCHEMA = strings("job_title", "job_location", "company", "posted_label", "link")
_ORIGIN_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+"
# Flush results to Spark after this much HTML, as Python objects use many times more memory.
_MAX_BATCH_CHARS = 1 << 20


def _parse_pages(
    fetches: DataFrame, parse_page: Callable[[markup.HtmlPage], Any], content_ddl: str
) -> DataFrame:
    """Replace ``html`` with a ``fetched`` flag and the result of ``parse_page`` as ``content``."""
    fetches = fetches.withColumn("fetched", F.col("html").isNotNull())
    content_field = StructField("content", DataType.fromDDL(content_ddl))
    arrow_type = to_arrow_type(content_field.dataType)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed, char_count = [], 0
            for stop, page in enumerate(batch.column("html"), start=1):
                html = page.as_py()
                parsed.append(
                    None if html is None else parse_page(markup.HtmlPage(html))
                )
                char_count += len(html or "")
                if char_count >= _MAX_BATCH_CHARS or stop == len(batch):
                    chunk = batch[stop - len(parsed) : stop].drop_columns("html")
                    yield chunk.append_column("content", pa.array(parsed, arrow_type))
                    parsed, char_count = [], 0

    return fetches.mapInArrow(
        parse_batches, StructType([*fetches.drop("html").schema, content_field])
    )


def parse_search_fetches(
    search_pages: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Parse each results page fetch into its ``cards`` and the ``last_page`` in its pagination."""
    text_paths = (
        board.card_title,
        board.card_location,
        board.card_company,
        board.card_age,
    )

    def parse_card(page: markup.HtmlPage, card: int) -> tuple[str | None, ...]:
        texts = (page.text(page.find(path, card)) for path in text_paths)
        return *texts, page.attribute(page.find(board.card_link, card), "href")

    def parse_page(page: markup.HtmlPage) -> tuple[list, str | None]:
        pagination = page.find(board.pagination)
        items = [] if pagination is None else list(page.find_all("li", pagination))
        last_item = page.text(items[-1]).strip() if items else None
        return [parse_card(page, card) for card in page.find_all(board.card)], last_item

    last_item = F.col("content.last_item")
    last_page = F.when(last_item.rlike(r"\A[0-9]+\z"), last_item.try_cast("int"))
    paging_status = F.when(last_item.isNull(), "absent").when(
        last_page.isNull(), "unreadable"
    )
    return (
        _parse_pages(
            search_pages,
            parse_page,
            f"cards array<struct<{_CARD_SCHEMA}>>, last_item string",
        )
        .withColumns(
            {"cards": F.col("content.cards"), "last_page": F.zeroifnull(last_page)}
        )
        .withColumn("paging", paging_status.otherwise("read"))
        .drop("content")
    )


def detail_fetches(detail_pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Return each detail page fetch with its ``job_url`` and nullable ``job_description``."""
    return (
        _parse_pages(
            detail_pages, lambda page: page.text(page.find(board.description)), "string"
        )
        .withColumn("job_description", F.replace("content", F.lit("\n"), F.lit(" ")))
        .withColumnRenamed("url", "job_url")
        .drop("content")
    )


def last_fetched_value(value: Column | str) -> Column:
    """Aggregate to the value from the latest successful fetch, or null if none succeeded."""
    return F.max_by(value, F.when(F.col("fetched"), F.col("fetch_id")))


def get_latest_results_pages(
    search_pages: DataFrame, board: Board = DEFAULT_BOARD
) -> DataFrame:
    """Return one row per crawl and attempted URL, with data from its latest successful fetch."""
    return (
        parse_search_fetches(search_pages.drop("fetched_at"), board)
        .groupBy("crawl_id", "url")
        .agg(
            last_fetched_value("cards").alias("cards"),
            last_fetched_value(F.array_size("cards")).alias("card_count"),
            last_fetched_value("last_page").alias("last_page"),
            last_fetched_value("paging").alias("paging"),
        )
    )


def explode_cards(pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Explode pages into one row per card, numbered by ``card_no``. Missing fields are null."""
    origin = F.nullif(F.regexp_extract("url", _ORIGIN_PATTERN, 0), F.lit(""))
    return pages.select("*", F.posexplode("cards").alias("place", "card")).select(
        *pages.drop("cards").columns,
        (F.col("place") + 1).alias("card_no"),
        "card.job_title",
        "card.job_location",
        "card.company",
        F.replace("card.posted_label", F.lit(board.age_caption)).alias("posted_label"),
        F.concat(origin, "card.link").alias("job_url"),
    )


def cards(search_pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Return all cards, complete or not, from the latest successful fetch per crawl and URL."""
    pages = get_latest_results_pages(search_pages, board).select(
        "crawl_id", "url", "cards"
    )
    return explode_cards(pages, board)


def descriptions(detail_pages: DataFrame, board: Board = DEFAULT_BOARD) -> DataFrame:
    """Return the description from the latest successful fetch per crawl and detail URL, or null."""
    return get_latest_descriptions(
        detail_fetches(detail_pages.drop("fetched_at"), board)
    )


def get_latest_descriptions(fetches: DataFrame) -> DataFrame:
    """Reduce :func:`detail_fetches` to the latest ``job_description`` per crawl and URL."""
    latest_description = last_fetched_value("job_description").alias("job_description")
    return fetches.groupBy("crawl_id", "job_url").agg(latest_description)
