"""Parse the region and work mode from a job card's location text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.joins import join_lookup
from hirelens.schemas import SEARCH_FIELDS
from hirelens.scratch import checkpointed


def normalize_location(location: Column | str) -> Column:
    """Remove a suffix such as "+2 locations" and trim surrounding spaces."""
    return F.trim(F.regexp_replace(location, r"\+[0-9]+ locations\z", ""))


def work_mode(location: Column) -> Column:
    """Classify a location as 'remote', 'hybrid' or 'on_site', or 'unknown' if it is empty."""
    return (
        F.when(location == "Remote", "remote")
        .when(location.startswith("Hybrid in "), "hybrid")
        .when(location == "", "unknown")
        .otherwise("on_site")
    )


def region(location: Column) -> Column:
    """Return the text after the last ", " ("ON" in "Lakeside, ON"), or an empty string."""
    return F.when(
        location.contains(", "), F.substring_index(location, ", ", -1)
    ).otherwise("")


def compute_regional_demand(postings: DataFrame) -> DataFrame:
    """Count each search's adverts as ``jobs``, with their ``share``, by region and work mode."""
    location = F.col("place")
    counts = checkpointed(
        deduplicate_adverts(postings, *SEARCH_FIELDS)
        .withColumn("place", normalize_location("job_location"))
        .groupBy(
            *SEARCH_FIELDS,
            region(location).alias("region"),
            work_mode(location).alias("work_mode")
        )
        .agg(F.count("*").alias("jobs"))
    )
    totals = counts.groupBy(*SEARCH_FIELDS).agg(F.sum("jobs").alias("total"))
    share = (F.col("jobs") / F.col("total")).alias("share")
    return join_lookup(counts, totals, SEARCH_FIELDS).select(*counts.columns, share)
