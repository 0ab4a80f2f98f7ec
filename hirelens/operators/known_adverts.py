"""Look up stored adverts, with shuffles that scale with the input rather than the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.keys import advert_key
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.feed import deduplicate_arrivals
from hirelens.operators.joins import join_lookup
from hirelens.schemas import SEARCH_FIELDS
from hirelens.scratch import checkpointed

NEW = "new"
OTHER_SEARCH = "other_search"
REPOST = "repost"

_ADVERT_SEARCH_KEYS = ["advert_key", *SEARCH_FIELDS]


def with_history(df: DataFrame, stored_postings: DataFrame) -> DataFrame:
    """Enrich each row with the stored history of its ``advert_key``.

    ``first_id`` and ``first_posted`` come from the advert's first posting, ``searches`` counts the
    searches that have stored it, and ``first_id_in_search`` is its first id for the row's own
    position and country. ``status`` is 'repost' if that id exists, 'other_search' if only other
    searches have the advert, and 'new' otherwise.

    The store is scanned once, reading only the key and four narrow columns. If it is bucketed by
    advert, only rows matching the lookup keys are shuffled. Each key is looked up once, however
    many input rows share it. ``df`` is scanned twice.
    """
    lookup_keys = df.select("advert_key").distinct()
    matched = stored_postings.select(*_ADVERT_SEARCH_KEYS, "id", "date_posted").join(
        lookup_keys, "advert_key", "semi"
    )
    first_postings = checkpointed(deduplicate_adverts(matched, *SEARCH_FIELDS))
    by_advert = first_postings.groupBy("advert_key").agg(
        F.min("id").alias("first_id"),
        F.min_by("date_posted", "id").alias("first_posted"),
        F.count("*").alias("searches"),
    )
    by_search = first_postings.select(
        *_ADVERT_SEARCH_KEYS, F.col("id").alias("first_id_in_search")
    )
    status = (
        F.when(F.isnotnull("first_id_in_search"), REPOST)
        .when(F.isnotnull("first_id"), OTHER_SEARCH)
        .otherwise(NEW)
    )
    enriched = join_lookup(
        join_lookup(df, by_advert, ["advert_key"], "left"),
        by_search,
        _ADVERT_SEARCH_KEYS,
        "left",
    )
    return enriched.withColumns(
        {"searches": F.zeroifnull("searches"), "status": status}
    )


def get_arrival_history(feed: DataFrame, stored_postings: DataFrame) -> DataFrame:
    """Return the :func:`with_history` columns per ``arrival_id``, without shuffling advert text."""
    keyed = feed.withColumn("advert_key", advert_key()).select(
        "arrival_id", *_ADVERT_SEARCH_KEYS
    )
    return with_history(
        checkpointed(deduplicate_arrivals(keyed)), stored_postings
    ).drop(*_ADVERT_SEARCH_KEYS)
