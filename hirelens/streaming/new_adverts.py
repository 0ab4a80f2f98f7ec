"""Announce adverts that have never been seen before.

Spark's state store holds the key of every known advert, so each micro-batch shuffles and looks up
only its own keys. A second stream loads each stored posting's key into the state once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.functions.keys import advert_key
from hirelens.functions.literals import create_literal_df
from hirelens.schemas import ADVERT_FIELDS, strings
from hirelens.sources.store import POSTINGS, PostingStore
from hirelens.sources.warehouse import Commit, Table, Warehouse
from hirelens.streaming.micro_batches import (
    read_table_stream,
    process_available,
    running_aggregate,
)

KNOWN_ADVERTS = Table("known_adverts", "advert_key binary")
# High-water mark: the last commit of a live store that has been synced to KNOWN_ADVERTS.
STORE_WATERMARK = Table("known_up_to", "store_commit bigint")
ANNOUNCEMENTS = Table("announcements", f"{strings(*ADVERT_FIELDS)}, advert_key binary")


def announce_new_adverts(
    feed: DataFrame, warehouse: Warehouse, stored_postings: PostingStore | DataFrame
) -> None:
    """Announce each incoming advert exactly once, unless it is already in ``stored_postings``.

    A ``PostingStore`` is read incrementally: each run loads the commits made since the previous
    run. A DataFrame is assumed to be static and is read only on the first run.
    """
    _sync_known_adverts(stored_postings, warehouse)
    adverts = feed.filter(is_valid()).select(
        *ADVERT_FIELDS, advert_key().alias("advert_key")
    )
    all_keys = adverts.select("advert_key", F.lit(False).alias("is_stored")).union(
        read_table_stream(warehouse, KNOWN_ADVERTS).withColumn("is_stored", F.lit(True))
    )
    key_state = running_aggregate(
        all_keys, ["advert_key"], F.bool_or("is_stored").alias("is_stored")
    )
    new_keys = key_state.filter(F.col("is_new") & ~F.col("is_stored")).select(
        "advert_key", "is_new"
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        unique_adverts = batch.filter(F.isnull("is_new")).dropDuplicates(["advert_key"])
        commit.append(
            ANNOUNCEMENTS,
            unique_adverts.join(batch.filter("is_new"), "advert_key", "semi"),
        )

    # Union the advert text in after the aggregation to keep it out of the state store.
    keys_and_adverts = new_keys.unionByName(adverts, allowMissingColumns=True)
    process_available(keys_and_adverts, warehouse, "new-adverts", process_batch)


def _sync_known_adverts(source: PostingStore | DataFrame, warehouse: Warehouse) -> None:
    with warehouse.commit() as commit:
        is_initialized = bool(warehouse.commits(KNOWN_ADVERTS))
        if isinstance(source, PostingStore):
            (last_synced,) = warehouse.read(STORE_WATERMARK).first() or [0]
            new_commits = [
                number for number in source.commits(POSTINGS) if number > last_synced
            ]
            if is_initialized and not new_commits:
                return
            watermark_rows = [{"store_commit": max(new_commits, default=last_synced)}]
            commit.replace(
                STORE_WATERMARK,
                create_literal_df(source.spark, watermark_rows, STORE_WATERMARK.schema),
            )
            source = source.read(POSTINGS, new_commits)
        elif is_initialized:
            return
        commit.append(KNOWN_ADVERTS, source.select("advert_key"))
