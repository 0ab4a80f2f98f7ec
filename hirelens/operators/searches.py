"""Define the searches a crawl runs and match them to their results pages."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.board import DEFAULT_BOARD, Board
from hirelens.functions.literals import nested_literal, create_literal_df
from hirelens.operators.joins import join_lookup
from hirelens.operators.lists import collect_bounded_rows
from hirelens.operators.pages import get_latest_results_pages
from hirelens.schemas import DAILY

MAX_BROADCAST_SEARCHES = 100_000
PAGES_PER_RUN = 1 << 16

_COUNTRIES_TYPE = (
    "array<struct<country string, country_ord bigint, host_prefix string>>"
)
_POSITIONS_TYPE = "array<struct<position string, position_ord bigint>>"


def _with_scope(crawls: DataFrame) -> DataFrame:
    return crawls.withColumn("last_day_only", F.col("kind") == DAILY)


@dataclass(frozen=True)
class Searches:
    """The set of searches, one for each combination of listed position and country.

    A search's crawl *frontier* is its first page plus the further pages its probe page reports.
    """

    countries: list[dict]
    positions: list[dict]
    board: Board

    @classmethod
    def listed(
        cls, countries: DataFrame, positions: DataFrame, board: Board = DEFAULT_BOARD
    ) -> Self:
        """Build the searches from the country and position reference lists."""
        return cls(
            [row.asDict() for row in collect_bounded_rows(countries, "countries")],
            [row.asDict() for row in collect_bounded_rows(positions, "positions")],
            board,
        )

    def __len__(self) -> int:
        return len(self.countries) * len(self.positions)

    def page_counts(self, crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
        """Return each crawl's searches with their base URL (``address``) and ``last_page``.

        ``last_page`` is 0 unless ``status`` is 'read'. The other statuses are 'absent' (no count on
        the probe page), 'unreadable' (not a valid int) and 'no_probe' (probe page not fetched).
        """
        probe_suffix = f"{self.board.offset_parameter}{self.board.probe_offset}"
        probe_pages = get_latest_results_pages(
            search_pages.filter(F.col("url").endswith(probe_suffix)), self.board
        )
        return (
            self._expand(_with_scope(crawls))
            .withColumn("url", F.concat("address", F.lit(probe_suffix)))
            .join(probe_pages, ["crawl_id", "url"], "left")
            .withColumn("last_page", F.zeroifnull("last_page"))
            .withColumn("status", F.coalesce("paging", F.lit("no_probe")))
            .select("crawl_id", "country", "position", "address", "last_page", "status")
        )

    def frontier(self, crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
        """Return every results page each crawl must visit, whether or not it was fetched."""
        # A page count can be any int, so generate page numbers in chunks to bound the array size.
        first_page = F.col("first_page")
        last_page = F.col("last_page")
        return (
            self.page_counts(crawls, search_pages)
            .withColumn(
                "first_page",
                F.explode(F.sequence(F.lit(0), last_page, F.lit(PAGES_PER_RUN))),
            )
            .withColumn(
                "run_end",
                first_page + F.least(last_page - first_page, F.lit(PAGES_PER_RUN - 1)),
            )
            .withColumn("page_no", F.explode(F.sequence(first_page, "run_end")))
            .withColumn("url", self._page_url())
            .select("crawl_id", "country", "position", "page_no", "last_page", "url")
        )

    def tried_pages(self, crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
        """Return the pages each crawl attempted for its searches, with an ``in_frontier`` flag.

        The search and page number are parsed from each URL instead of enumerating the frontier, so
        the cost scales with the pages fetched rather than the pages planned.
        """
        board = self.board
        offset_pattern = rf"\Q{board.offset_parameter}\E([0-9]+)\z"
        offset = F.zeroifnull(
            F.regexp_extract("url", offset_pattern, 1).try_cast("int")
        )
        # Window partitions stay small: the board serves at most a few dozen pages per search.
        search_window = Window.partitionBy("crawl_id", "address")
        probe_last_page = F.max(F.when(F.col("is_probe"), F.col("last_page"))).over(
            search_window
        )
        pages = (
            get_latest_results_pages(search_pages, board)
            .withColumn("address", F.regexp_replace("url", offset_pattern, ""))
            .withColumn("page_no", (offset / board.cards_per_page).cast("int"))
            .withColumn("is_probe", offset == board.probe_offset)
            .filter(F.col("url") == self._page_url())
            .withColumn("last_page", F.zeroifnull(probe_last_page))
            .withColumn("in_frontier", F.col("page_no") <= F.col("last_page"))
        )
        crawl_pages = join_lookup(pages, _with_scope(crawls), ["crawl_id"])
        return crawl_pages.join(
            self._grid(crawls.sparkSession), ["last_day_only", "address"]
        )

    def coverage(self, crawls: DataFrame, search_pages: DataFrame) -> DataFrame:
        """Count each crawl's frontier pages that were planned, attempted, fetched and had cards."""
        in_frontier = F.col("in_frontier")
        card_count = F.col("card_count")
        metrics = {
            "planned": F.sum(F.when(F.col("is_probe"), F.col("last_page"))),
            "attempted": F.count_if(in_frontier),
            "fetched": F.count_if(in_frontier & card_count.isNotNull()),
            "with_cards": F.count_if(in_frontier & (card_count > 0)),
            "cards": F.sum(F.when(in_frontier, card_count)),
        }
        totals = (
            self.tried_pages(crawls, search_pages)
            .groupBy("crawl_id")
            .agg(*[metric.alias(name) for name, metric in metrics.items()])
        )
        # Every search has a first page in addition to the pages its probe reports.
        return (
            crawls.join(totals, "crawl_id", "left")
            .select("crawl_id", *[F.zeroifnull(name).alias(name) for name in metrics])
            .withColumn("planned", len(self) + F.col("planned"))
        )

    def _grid(self, spark: SparkSession) -> DataFrame:
        """Return every search with its base URL for both backfill and daily crawls."""
        scopes = [{"last_day_only": False}, {"last_day_only": True}]
        grid = self._expand(create_literal_df(spark, scopes, "last_day_only boolean"))
        return (
            F.broadcast(grid)
            if len(self) <= MAX_BROADCAST_SEARCHES
            else grid.hint("merge")
        )

    def _expand(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per search, adding the base URL as ``address``."""
        base_url = F.concat(
            F.format_string(
                self.board.search_address, "host_prefix", F.lower("position")
            ),
            F.when(F.col("last_day_only"), self.board.last_day_filter).otherwise(""),
        )
        return (
            df.select("*", F.inline(nested_literal(self.countries, _COUNTRIES_TYPE)))
            .select("*", F.inline(nested_literal(self.positions, _POSITIONS_TYPE)))
            .withColumn("address", base_url)
        )

    def _page_url(self) -> Column:
        offset = F.col("page_no").cast("bigint") * self.board.cards_per_page
        paginated_url = F.concat(
            "address", F.lit(self.board.offset_parameter), offset.cast("string")
        )
        return F.when(F.col("page_no") > 0, paginated_url).otherwise(F.col("address"))
