"""Group reposts of the same vacancy, even when its URL or text has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.keys import fingerprint
from hirelens.operators.components import connected_components
from hirelens.operators.joins import join_to_groups
from hirelens.scratch import checkpointed


def group_reposts(postings: DataFrame) -> DataFrame:
    """Label each posting with its vacancy's lowest posting id, row count and URL count.

    Two postings are linked if they share a URL, or the same title, location, company and non-empty
    description. A vacancy is a connected component of the resulting graph.
    """
    content_hash = F.when(
        F.col("job_description") != "",
        fingerprint("job_title", "job_location", "company", "job_description"),
    )
    hashed_postings = checkpointed(
        postings.select("id", "job_url", content_hash.alias("wording"))
    )
    components = connected_components(_build_url_edges(hashed_postings)).toDF(
        "job_url", "vacancy"
    )
    url_stats = checkpointed(
        hashed_postings.groupBy("job_url")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("postings"))
        .join(components, "job_url", "left")
        .withColumn("vacancy", F.coalesce("vacancy", "job_url"))
    )
    vacancies = url_stats.groupBy("vacancy").agg(
        F.min("first_id").alias("group_id"),
        F.sum("postings").alias("group_rows"),
        F.count("*").alias("group_urls"),
    )
    url_stats = join_to_groups(url_stats, vacancies, ["vacancy"], "group_urls")
    grouped = join_to_groups(hashed_postings, url_stats, ["job_url"], "postings")
    return grouped.select("id", "group_id", "group_rows", "group_urls")


def _build_url_edges(hashed_postings: DataFrame) -> DataFrame:
    """Link URLs sharing a content hash to the lowest one, forming a star instead of all pairs."""
    hash_url_pairs = (
        hashed_postings.filter(F.col("wording").isNotNull())
        .select("wording", "job_url")
        .distinct()
    )
    hubs = (
        hash_url_pairs.groupBy("wording")
        .agg(F.min("job_url").alias("a"), F.count("*").alias("addresses"))
        .filter(F.col("addresses") > 1)
    )
    return (
        join_to_groups(hash_url_pairs, hubs, ["wording"], "addresses")
        .select("a", F.col("job_url").alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
