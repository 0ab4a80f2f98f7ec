"""Incrementally update the latest matching adverts for each search as postings arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.functions.keys import advert_key
from hirelens.operators.feed import with_run_date_as_posted
from hirelens.operators.panels import LATEST_CARDS, title_contains_position
from hirelens.operators.ranking import top_k
from hirelens.schemas import SEARCH_FIELDS
from hirelens.sources.warehouse import Commit, Table, Warehouse
from hirelens.streaming.micro_batches import process_available

_SEARCH_KEY_COLUMNS = list(SEARCH_FIELDS)
_ADVERT_KEY_COLUMNS = [*SEARCH_FIELDS, "advert_key"]
_CARD_COLUMNS = [
    "arrival_id",
    "job_title",
    "company",
    "job_location",
    "job_url",
    "date_posted",
]
_SCHEMA = (
    "position string, country string, advert_key binary, arrival_id bigint, job_title string, "
    "company string, job_location string, job_url string, date_posted date"
)

FIRST_ARRIVALS = Table("first_arrivals", _SCHEMA, key=tuple(_ADVERT_KEY_COLUMNS))
LATEST_JOBS = Table("latest_jobs", f"{_SCHEMA}, rank int")


def update_latest_jobs(
    feed: DataFrame, warehouse: Warehouse, as_of: date = date.max, k: int = LATEST_CARDS
) -> None:
    """Maintain the ``k`` latest adverts per search dated on or before ``as_of``.

    An advert is dated by its first arrival, so a repost never makes it newer. The new ranking is
    usually derived from the previous ranking and the micro-batch. A search's other adverts are read
    as replacement candidates only when a late row backdates a ranked advert. ``as_of`` and ``k``
    must therefore stay constant for a given warehouse.
    """
    matching_postings = feed.filter(is_valid() & title_contains_position())
    adverts = (
        with_run_date_as_posted(matching_postings)
        .groupBy(*SEARCH_FIELDS, advert_key().alias("advert_key"))
        .agg(F.min_by(F.struct(*_CARD_COLUMNS), "arrival_id").alias("card"))
        .select(*_ADVERT_KEY_COLUMNS, "card.*")
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        ranked = warehouse.read(LATEST_JOBS).drop("rank")
        updated_dates = batch.select(
            *_ADVERT_KEY_COLUMNS, F.col("date_posted").alias("now_dated")
        )
        backdated = ranked.join(updated_dates, _ADVERT_KEY_COLUMNS).filter(
            F.col("now_dated") != F.col("date_posted")
        )
        if not backdated.isEmpty():
            replacements = warehouse.read(FIRST_ARRIVALS).join(
                backdated.select(_SEARCH_KEY_COLUMNS), _SEARCH_KEY_COLUMNS, "semi"
            )
            ranked = ranked.union(replacements.select(ranked.columns)).distinct()
        merged = ranked.join(batch, _ADVERT_KEY_COLUMNS, "anti").unionByName(batch)
        candidates = merged.filter(F.col("date_posted") <= as_of)
        newest_first = [F.desc("date_posted"), "arrival_id"]
        commit.replace(
            LATEST_JOBS, top_k(candidates, _SEARCH_KEY_COLUMNS, newest_first, k)
        )
        commit.append(FIRST_ARRIVALS, batch)

    process_available(adverts, warehouse, "latest-jobs", process_batch)


def latest_jobs(warehouse: Warehouse) -> DataFrame:
    """Return the current ranking of latest adverts for each search."""
    return warehouse.read(LATEST_JOBS).select(*SEARCH_FIELDS, "rank", *_CARD_COLUMNS)
