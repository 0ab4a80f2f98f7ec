"""Loading crawled pages into the store.

A load's postings, rejects and report rows are one commit, and a crawl that has a report row is not
loaded again. So a load can be repeated, also after a stop midway, without storing anything twice.

Cards are deduplicated, checked and numbered without their descriptions, which are shuffled once.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.board import DEFAULT_BOARD, Board
from hirelens.operators import collection, pages
from hirelens.operators.collection import CRAWL_ORDER
from hirelens.operators.dedup import keep_first_per_key
from hirelens.operators.feed import with_posting_dates
from hirelens.operators.metrics import run_with_metrics
from hirelens.operators.ordering import with_running_total
from hirelens.plans.batches import StoredBatch, store_batch
from hirelens.schemas import BACKFILL, DAILY, TEXT_FIELDS
from hirelens.sources.inputs import Inputs
from hirelens.sources.store import PostingStore
from hirelens.sources.warehouse import Commit, Table, check_row_count

# Up to this many crawls, a row for each is broadcast or summed in one task.
MAX_BROADCAST_CRAWLS = 1_000_000

CRAWL_REPORT = Table(
    "crawl_report",
    "crawl_id bigint, run_date date, collected bigint, duplicates bigint, rejected bigint, "
    "added bigint, rows_before bigint, rows_after bigint",
)


def load_backfill(
    inputs: Inputs,
    store: PostingStore,
    crawls: DataFrame | None = None,
    board: Board = DEFAULT_BOARD,
) -> None:
    """Load the backfill crawls among ``crawls`` (by default all that are not loaded yet).

    Postings are dated from their age labels, and a card that is shown twice is stored twice. One
    invalid posting fails the whole load.
    """
    _load_crawls(
        inputs, store, crawls, board, BACKFILL, _with_date_from_label, strict=True
    )


def load_daily(
    inputs: Inputs,
    store: PostingStore,
    crawls: DataFrame | None = None,
    board: Board = DEFAULT_BOARD,
) -> None:
    """Load the daily crawls among ``crawls`` (by default all that are not loaded yet).

    Postings get their crawl's date. Repeats are dropped within a crawl only, so a repost on another
    day is stored again. Invalid postings go to the rejects.
    """
    _load_crawls(
        inputs, store, crawls, board, DAILY, _deduplicate_with_run_date, strict=False
    )


def _with_date_from_label(cards: DataFrame) -> DataFrame:
    return with_posting_dates(cards, F.col("run_date")).withColumn("copies", F.lit(1))


def _deduplicate_with_run_date(cards: DataFrame) -> DataFrame:
    # Within a crawl a link has one description, so repeats are found before that is attached.
    same_posting = [
        "crawl_id",
        *(name for name in TEXT_FIELDS if name != "job_description"),
    ]
    firsts = keep_first_per_key(cards, same_posting, F.struct(*CRAWL_ORDER))
    return firsts.withColumn("date_posted", F.col("run_date"))


def _load_crawls(
    inputs: Inputs,
    store: PostingStore,
    crawls: DataFrame | None,
    board: Board,
    kind: str,
    to_batch: Callable[[DataFrame], DataFrame],
    strict: bool,
) -> None:
    wanted = (inputs.read("crawls") if crawls is None else crawls).filter(
        F.col("kind") == kind
    )
    with store.commit() as commit:
        pending = wanted.join(store.read(CRAWL_REPORT), "crawl_id", "anti")
        extent = pending.agg(F.count("*"), F.min("crawl_id"), F.max("crawl_id"))
        n_crawls, first, last = extent.first()
        if not n_crawls:
            return
        search_pages, detail_pages = (
            _filter_fetches_for_crawls(
                inputs.read_spread(log), pending, n_crawls, first, last
            )
            for log in ("search_pages", "detail_pages")
        )
        cards = collection.extract_frontier_cards(
            inputs.searches(board), pending, search_pages
        )
        cards = to_batch(cards.dropna(subset=pages.CARD_FIELDS))
        batch = collection.spool_descriptions(cards, detail_pages, commit.spool, board)
        vocabulary = inputs.vocabulary(kind)
        stored = store_batch(
            store,
            commit,
            batch.cards,
            CRAWL_ORDER,
            vocabulary,
            strict,
            batch.with_texts,
        )
        _write_crawl_report(store, commit, pending, n_crawls, stored)


def _filter_fetches_for_crawls(
    log: DataFrame, crawls: DataFrame, n: int, first: int, last: int
) -> DataFrame:
    """The fetches that ``n`` crawls with ids from ``first`` to ``last`` may need."""
    # The range reaches the scan, so the pages of crawls that were loaded long ago are skipped.
    log = log.filter(F.col("crawl_id").between(first, last))
    if n > MAX_BROADCAST_CRAWLS:
        # Other crawls' pages then drop out after they have been read, and are not shuffled whole.
        return log
    return log.join(F.broadcast(crawls.select("crawl_id")), "crawl_id", "semi")


def _write_crawl_report(
    store: PostingStore,
    commit: Commit,
    crawls: DataFrame,
    n_crawls: int,
    stored: StoredBatch,
) -> None:
    """Write a report row for each crawl and check the report against the rows really stored.

    Both sides of the check are observed on their writes, so it starts no job of its own.
    """
    counts = stored.rows.groupBy("crawl_id").agg(
        F.sum("copies").alias("collected"),
        (F.sum("copies") - F.count("*")).alias("duplicates"),
        F.count("reject_reason").alias("rejected"),
        F.count_if(F.isnull("reject_reason")).alias("added"),
    )
    per_crawl = (
        crawls.select("crawl_id", F.to_date("started_at").alias("run_date"))
        .join(counts, "crawl_id", "left")
        .fillna(0)
    )
    if n_crawls > MAX_BROADCAST_CRAWLS:
        totals = with_running_total(per_crawl, ["crawl_id"], "added", "so_far")
    else:
        totals = per_crawl.withColumn(
            "so_far", F.sum("added").over(Window.orderBy("crawl_id"))
        )
    held = store.count()
    report = totals.withColumn("rows_after", held + F.col("so_far"))
    report = report.withColumn("rows_before", F.col("rows_after") - F.col("added"))
    _, reported = run_with_metrics(
        report, partial(commit.append, CRAWL_REPORT), size=F.max("rows_after")
    )
    check_row_count("rows in the store", held + stored.added, reported["size"])
