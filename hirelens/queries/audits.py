"""Data quality audits for stored dates, stored skills and the tagging rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import audits
from hirelens.queries.defaults import AS_OF
from hirelens.schemas import BACKFILL, DAILY
from hirelens.sources.inputs import Inputs


def vocabulary_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tagging results between the backfill and daily vocabularies."""
    inputs = Inputs(spark, data_dir)
    postings = inputs.read_spread("stored_postings")
    return audits.diff_vocabulary_versions(
        postings, inputs.vocabulary(BACKFILL), inputs.vocabulary(DAILY)
    )


def skill_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the false positives and false negatives of substring matching per term."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_term_matches(
        inputs.read_spread("stored_postings"), inputs.vocabulary()
    )


def nested_skill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each term matches only as a substring of a longer term."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_nested_terms(
        inputs.read_spread("stored_postings"), inputs.vocabulary()
    )


def skill_host_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longer words that contain each term, to identify terms that need padding."""
    inputs = Inputs(spark, data_dir)
    return audits.find_containing_words(
        inputs.read_spread("stored_postings"), inputs.vocabulary()
    )


def legacy_skill_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skills that the legacy parser drops from or wrongly adds to the stored lists."""
    return audits.audit_legacy_skill_loss(
        Inputs(spark, data_dir).read("stored_postings")
    )


def stored_date_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report stored dates that are missing, unparseable, month-first or outside the chart range."""
    return audits.audit_dates(Inputs(spark, data_dir).read("stored_postings"), as_of)
