"""Date resolution, tagging, deduplication and monitoring queries for the raw postings feed."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import employer_names, estimates, feed, known_adverts
from hirelens.queries.defaults import create_seeded_store
from hirelens.schemas import SKILL_FIELDS
from hirelens.sources.catalog import AdvertTable
from hirelens.sources.inputs import Inputs


def resolve_posted_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each arrival's relative age label to a posting date."""
    dated_df = feed.with_posting_dates(
        Inputs(spark, data_dir).read("raw_postings"), feed.run_date()
    )
    return feed.deduplicate_arrivals(
        dated_df.select("arrival_id", "age_days", "date_posted")
    )


def tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each arrival with the technical and soft skills mentioned in its description."""
    return _tag_arrivals(Inputs(spark, data_dir))


def tag_specific_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each arrival with skills, excluding those that only match within a longer skill."""
    return _tag_arrivals(Inputs(spark, data_dir, longest=True))


def tag_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each arrival with the stored employers mentioned in its description."""
    inputs = Inputs(spark, data_dir)
    arrivals_df = inputs.read_spread("raw_postings")
    stored_df = inputs.read("stored_postings")
    tagged_df = employer_names.with_mentioned_employers(arrivals_df, stored_df)
    return feed.deduplicate_arrivals(tagged_df.select("arrival_id", "employers"))


def dedup_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings within each run date, keeping the first arrival."""
    deduplicated_df = feed.first_arrivals(Inputs(spark, data_dir).read("raw_postings"))
    return deduplicated_df.select("arrival_id", "run_date", "posted_label", "copies")


def arrival_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up whether and when each arrival's advert first appeared in the bucketed table."""
    inputs = Inputs(spark, data_dir)
    advert_table = AdvertTable(create_seeded_store(inputs))
    advert_table.update()
    return known_adverts.get_arrival_history(
        inputs.read("raw_postings"), advert_table.register()
    )


def approx_description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate description length quantiles per run date."""
    return estimates.estimate_description_length_quantiles(
        Inputs(spark, data_dir).read("raw_postings")
    )


def _tag_arrivals(inputs: Inputs) -> DataFrame:
    vocabulary = inputs.vocabulary()
    tagged_df = vocabulary.tag(inputs.read_spread("raw_postings"))
    return feed.deduplicate_arrivals(
        tagged_df.select(
            "arrival_id", vocabulary.family().alias("family"), *SKILL_FIELDS
        )
    )
