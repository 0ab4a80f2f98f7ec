"""Maintain a table of the latest version of each advert by upserting from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.functions.keys import advert_key
from hirelens.operators.dedup import keep_last_per_key
from hirelens.schemas import strings
from hirelens.sources.warehouse import Table, Warehouse

KEY = ("position", "country", "job_url")
CONTENT_COLUMNS = ("job_title", "job_location", "company", "job_description")

# ``action`` is the change type relative to the bootstrapped row, whose advert key is ``start_key``.
# ``version`` identifies the source feed row.
CURRENT_ADVERTS = Table(
    "current_adverts",
    f"{strings(*KEY, *CONTENT_COLUMNS, 'action')}, start_key binary, "
    "version struct<run_ts timestamp_ntz, arrival_id bigint>",
    key=KEY,
)


def bootstrap_from_store(postings: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the table with the latest stored row per key, unless it already exists."""
    with warehouse.commit() as commit:
        if not warehouse.commits(CURRENT_ADVERTS):
            latest = keep_last_per_key(
                postings.select("id", *KEY, *CONTENT_COLUMNS), KEY, "id"
            )
            metadata_cols = {
                "action": F.lit("not_seen"),
                "start_key": advert_key(),
                "version": F.lit(None),
            }
            commit.replace(CURRENT_ADVERTS, latest.withColumns(metadata_cols))


def merge_feed(feed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert adverts from the valid feed rows. Rows are never deleted.

    The most recently collected row takes precedence, including across merges, so late-arriving
    data never overwrites newer data. The result is the same however the feed is batched or
    replayed.
    """
    versions = feed.filter(is_valid()).select(
        *KEY, *CONTENT_COLUMNS, F.struct("run_ts", "arrival_id").alias("version")
    )
    action = (
        F.when(F.isnull("start_key"), "inserted")
        .when(F.col("start_key") == advert_key(), "unchanged")
        .otherwise("updated")
    )
    with warehouse.commit() as commit:
        existing = warehouse.read(CURRENT_ADVERTS).select(
            *KEY, "start_key", F.col("version").alias("held_version")
        )
        changes = (
            keep_last_per_key(versions, KEY, "version")
            .join(existing, list(KEY), "left")
            .filter(
                F.isnull("held_version") | (F.col("version") > F.col("held_version"))
            )
            .withColumn("action", action)
        )
        commit.append(CURRENT_ADVERTS, changes)
        if commit.written(CURRENT_ADVERTS).isEmpty():
            commit.abandon()
