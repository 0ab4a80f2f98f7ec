"""Clean the postings feed, which can contain invalid, duplicate or late-arriving rows."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.functions.dates import age_in_days
from hirelens.functions.keys import posting_key
from hirelens.functions.literals import create_literal_df
from hirelens.operators.bloom import BloomFilter
from hirelens.operators.dedup import keep_first_per_key
from hirelens.operators.metrics import run_with_metrics
from hirelens.scratch import checkpointed

# Up to this row count, a full shuffle is cheaper than the extra jobs needed to avoid it.
MAX_SHUFFLED_ROWS = 1_000_000


def run_date() -> Column:
    """Return the date a row was collected, regardless of when it arrived."""
    return F.to_date("run_ts")


def with_run_date_as_posted(feed: DataFrame) -> DataFrame:
    """Set ``date_posted`` to the run date, as a daily search only finds the last day's adverts."""
    return feed.withColumn("date_posted", run_date())


def deduplicate_arrivals(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``arrival_id``. Redelivered rows are exact copies, so any one can be kept."""
    return feed.dropDuplicates(["arrival_id"])


def filter_arrivals(
    batch: DataFrame, row_count: int, wanted_ids: DataFrame
) -> DataFrame:
    """Filter a stored batch of ``row_count`` rows to one row per arrival in ``wanted_ids``.

    Most rows are wanted and were delivered once. For a large batch, a Bloom filter is built from
    the unwanted or duplicated ids, and only the rows that match it are shuffled.
    """
    if row_count <= MAX_SHUFFLED_ROWS:
        return deduplicate_arrivals(batch).join(wanted_ids, "arrival_id", "semi")
    wanted_flags = wanted_ids.select("arrival_id", F.lit(True).alias("wanted"))
    arrival_counts = (
        batch.groupBy("arrival_id").count().join(wanted_flags, "arrival_id", "left")
    )
    ids_to_check = arrival_counts.filter(F.isnull("wanted") | (F.col("count") > 1))
    ids_to_check, metrics = run_with_metrics(ids_to_check, checkpointed, n=F.count("*"))
    bloom_filter = BloomFilter.of(ids_to_check.select("arrival_id"), metrics["n"])
    return (
        deduplicate_arrivals(bloom_filter.passing(batch, "arrival_id"))
        .join(ids_to_check.filter(F.isnull("wanted")), "arrival_id", "anti")
        .unionByName(bloom_filter.failing(batch, "arrival_id"))
    )


def with_posting_dates(rows: DataFrame, collected_on: Column) -> DataFrame:
    """Parse the age label into ``age_days`` and derive ``date_posted`` from it."""
    with_age = rows.withColumn("age_days", age_in_days(F.col("posted_label")))
    return with_age.withColumn(
        "date_posted", F.date_sub(collected_on, F.col("age_days"))
    )


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Return the first arrival of each posting per run date, with its number of ``copies``."""
    keyed = feed.withColumns({"run_date": run_date(), "posting_key": posting_key()})
    return keep_first_per_key(
        deduplicate_arrivals(keyed), ["posting_key", "run_date"], "arrival_id"
    )


def with_daily_key_and_validity(feed: DataFrame) -> DataFrame:
    """Add ``date_posted``, ``posting_key`` and ``valid``, which determine a row's outcome."""
    return with_run_date_as_posted(feed).withColumns(
        {"posting_key": posting_key(), "valid": is_valid()}
    )


def with_outcomes(batch: DataFrame, previous_outcomes: DataFrame) -> DataFrame:
    """Drop redeliveries and set each arrival's ``outcome`` to 'added', 'rejected' or 'duplicate'.

    ``batch`` must come from :func:`with_daily_key_and_validity`. ``previous_outcomes`` is this
    function's output for earlier batches of the same dates.
    """
    dedup_keys = ["date_posted", "posting_key"]
    new_arrivals = deduplicate_arrivals(
        batch.select("arrival_id", *dedup_keys, "valid")
    ).join(previous_outcomes, "arrival_id", "anti")
    first_arrival_flags = (
        new_arrivals.groupBy(*dedup_keys)
        .agg(F.min("arrival_id").alias("arrival_id"))
        .join(
            previous_outcomes.filter(F.col("outcome") != "duplicate"),
            dedup_keys,
            "anti",
        )
        .select("arrival_id", F.lit(True).alias("is_first"))
    )
    outcome = (
        F.when(F.isnull("is_first"), "duplicate")
        .when(F.col("valid"), "added")
        .otherwise("rejected")
    )
    return new_arrivals.join(first_arrival_flags, "arrival_id", "left").withColumn(
        "outcome", outcome
    )


def flag_late_arrivals(feed: DataFrame) -> DataFrame:
    """Add ``run_date`` and flag rows as ``late`` if they arrived after a row from a later date."""
    with_run_date = feed.withColumn("run_date", run_date())
    # One row per calendar day, so the result is small enough to collect and broadcast.
    first_ids_by_day = sorted(
        with_run_date.groupBy("run_date").agg(F.min("arrival_id")).collect(),
        reverse=True,
    )
    cutoff_ids = accumulate((first_id for _, first_id in first_ids_by_day[:-1]), min)
    cutoff_rows = [
        {"run_date": day.isoformat(), "closed_by": cutoff_id}
        for (day, _), cutoff_id in zip(first_ids_by_day[1:], cutoff_ids, strict=True)
    ]
    cutoffs = create_literal_df(
        feed.sparkSession, cutoff_rows, "run_date date, closed_by bigint"
    )
    return (
        with_run_date.join(F.broadcast(cutoffs), "run_date", "left")
        .withColumn(
            "late", F.coalesce(F.col("arrival_id") > F.col("closed_by"), F.lit(False))
        )
        .drop("closed_by")
    )
