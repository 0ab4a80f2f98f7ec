"""Run the daily load as a restartable streaming job over the incoming feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.feed import (
    with_daily_key_and_validity,
    filter_arrivals,
    with_outcomes,
)
from hirelens.operators.tagging import Vocabulary
from hirelens.plans.batches import store_batch
from hirelens.sources.store import PostingStore
from hirelens.sources.warehouse import Commit, Table
from hirelens.streaming.micro_batches import process_available

# The job's deduplication state: each arrival's outcome ('added', 'rejected' or 'duplicate').
ARRIVALS = Table(
    "arrivals",
    "arrival_id bigint, posting_key binary, outcome string, date_posted date",
    partition_by=("date_posted",),
)
INGEST_REPORT = Table(
    "ingest_report",
    "run_date date, collected bigint, duplicates bigint, rejected bigint, added bigint, "
    "rows_before bigint, rows_after bigint",
)


def ingest(
    feed: DataFrame, store: PostingStore, vocabulary: Vocabulary | None = None
) -> None:
    """Validate, deduplicate, tag and store incoming postings, and update the daily audit report.

    A posting is stored once per run date, however late or often it arrives. Each micro-batch reads
    only the arrivals for its own dates, so its cost does not grow with the size of the store.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # Safe to collect: one row per calendar day.
        counts_by_date = dict(batch.groupBy("date_posted").count().collect())
        prior_arrivals = store.read(ARRIVALS).filter(
            F.col("date_posted").isin(sorted(counts_by_date))
        )
        # Rebalancing writes one file for a date with a few late rows and splits large partitions.
        commit.append(
            ARRIVALS,
            with_outcomes(batch, prior_arrivals).hint("rebalance", "date_posted"),
        )
        arrivals = commit.written(ARRIVALS)
        first_arrivals = arrivals.filter(F.col("outcome") != "duplicate")
        deduplicated = filter_arrivals(
            batch, sum(counts_by_date.values()), first_arrivals
        )
        store_batch(store, commit, deduplicated, order=[], vocabulary=vocabulary)
        commit.replace(
            INGEST_REPORT, _merge_ingest_report(store.read(INGEST_REPORT), arrivals)
        )

    process_available(with_daily_key_and_validity(feed), store, "ingest", process_batch)


def _merge_ingest_report(report: DataFrame, arrivals: DataFrame) -> DataFrame:
    outcomes = {"duplicates": "duplicate", "rejected": "rejected", "added": "added"}
    deltas = arrivals.select(
        F.col("date_posted").alias("run_date"),
        F.lit(1).alias("collected"),
        *[
            (F.col("outcome") == value).cast("int").alias(name)
            for name, value in outcomes.items()
        ],
    )
    daily_counts = (
        report.select(*deltas.columns)
        .union(deltas)
        .groupBy("run_date")
        .agg(*[F.sum(name).alias(name) for name in ("collected", *outcomes)])
    )
    # The unpartitioned window is safe: one row per calendar day.
    totals = daily_counts.withColumn(
        "rows_after", F.sum("added").over(Window.orderBy("run_date"))
    )
    return totals.withColumn("rows_before", F.col("rows_after") - F.col("added"))
