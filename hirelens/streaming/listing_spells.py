"""Incrementally update listing spells, the periods during which each job URL stays listed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.feed import run_date
from hirelens.operators.lists import collect_distinct_dates
from hirelens.sources.warehouse import Commit, Table, Warehouse
from hirelens.streaming.micro_batches import process_available

MAX_GAP_DAYS = 3

_SPELL_KEY_COLUMNS = ["job_url", "last_day"]

# Tracks processed arrivals so that redelivered rows are not counted twice.
COUNTED_ARRIVALS = Table(
    "counted_arrivals", "arrival_id bigint, day date", partition_by=("day",)
)
# A spell merged into a longer one is superseded by a tombstone row with null ``days``.
LISTING_SPELLS = Table(
    "listing_spells",
    "job_url string, last_day date, days array<date>, sightings bigint",
    sort_by=("last_day", "job_url"),
    key=tuple(_SPELL_KEY_COLUMNS),
)


def update_listing_spells(
    feed: DataFrame, warehouse: Warehouse, max_gap_days: int = MAX_GAP_DAYS
) -> None:
    """Sessionize each URL's run dates into spells with gaps of at most ``max_gap_days``.

    The stream is stateless. Each micro-batch reads only the arrival IDs for its own dates and the
    spells that ended recently enough to merge with its rows, and upserts only the spells for its
    own URLs. A late row can merge two spells into one.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        days = collect_distinct_dates(batch, "day")
        if not days:
            return
        counted_arrivals = warehouse.read(COUNTED_ARRIVALS).filter(
            F.col("day").isin(days)
        )
        new_arrivals = commit.spool(
            batch.distinct().join(counted_arrivals, "arrival_id", "anti")
        )
        commit.append(
            COUNTED_ARRIVALS, new_arrivals.drop("job_url").hint("rebalance", "day")
        )
        daily_counts = new_arrivals.groupBy("job_url", "day").agg(
            F.count("*").alias("sightings")
        )
        is_recent = F.col("last_day") >= days[0] - timedelta(max_gap_days)
        existing_spells = (
            _read_current_spells(warehouse)
            .filter(is_recent)
            .join(daily_counts, "job_url", "semi")
        )
        spells = _sessionize_days(
            _explode_spells(existing_spells).unionByName(daily_counts), max_gap_days
        )
        commit.append(
            LISTING_SPELLS,
            spells.join(
                existing_spells.select(_SPELL_KEY_COLUMNS), _SPELL_KEY_COLUMNS, "full"
            ),
        )

    postings_with_url = feed.filter(F.col("job_url").isNotNull())
    arrivals = postings_with_url.select(
        "arrival_id", "job_url", run_date().alias("day")
    )
    process_available(arrivals, warehouse, "listing-spells", process_batch)


def listing_spells(warehouse: Warehouse) -> DataFrame:
    """Return one row per spell, including spells that are still open."""
    return _read_current_spells(warehouse).select(
        "job_url",
        F.array_min("days").alias("first_day"),
        "last_day",
        F.size("days").alias("days_seen"),
        "sightings",
    )


def _read_current_spells(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(LISTING_SPELLS).filter(F.col("days").isNotNull())


def _explode_spells(spells: DataFrame) -> DataFrame:
    """Explode spells to one row per day. Spells never split, so the last day holds the count."""
    sightings = F.when(F.col("day") == F.col("last_day"), F.col("sightings")).otherwise(
        0
    )
    exploded = spells.withColumn("day", F.explode("days"))
    return exploded.select("job_url", "day", sightings.alias("sightings"))


def _sessionize_days(daily_counts: DataFrame, max_gap_days: int) -> DataFrame:
    # Window partitions stay small: at most two rows per URL and day, however often it was seen.
    url_window = Window.partitionBy("job_url").orderBy("day")
    return (
        daily_counts.withColumn("gap", F.datediff("day", F.lag("day").over(url_window)))
        .withColumn("spell", F.count_if(F.col("gap") > max_gap_days).over(url_window))
        .groupBy("job_url", "spell")
        .agg(
            F.max("day").alias("last_day"),
            F.collect_set("day").alias("days"),
            F.sum("sightings").alias("sightings"),
        )
    )
