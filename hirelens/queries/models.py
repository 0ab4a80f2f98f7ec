"""Queries backed by machine learning models trained on the stored postings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hirelens.models.classifier import predict_positions
from hirelens.models.clusters import cluster_by_skills
from hirelens.models.forecast import forecast_volume
from hirelens.models.suggestions import suggest_terms
from hirelens.models.topics import compute_topic_distribution
from hirelens.operators.selections import filter_listed_positions
from hirelens.queries.defaults import FIRST_DAILY_LOAD, HELD_OUT_FROM
from hirelens.sources.inputs import Inputs


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the position of each held-out advert from its description."""
    inputs = Inputs(spark, data_dir)
    postings_df = filter_listed_positions(inputs.postings(), inputs.read("positions"))
    return predict_positions(postings_df, HELD_OUT_FROM)


def skill_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each advert to the nearest of 12 skill profile clusters."""
    return cluster_by_skills(Inputs(spark, data_dir).postings())


def posting_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two weeks of forecast and actual advert counts per position and country."""
    inputs = Inputs(spark, data_dir)
    selections = inputs.selections().without_all_countries()
    last_training_day = HELD_OUT_FROM - timedelta(days=1)
    return forecast_volume(
        inputs.postings(), selections, FIRST_DAILY_LOAD, last_training_day
    )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from the descriptions and return each position's topic distribution."""
    inputs = Inputs(spark, data_dir)
    return compute_topic_distribution(inputs.postings(), inputs.read("stop_words"))


def skill_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest out-of-vocabulary words that appear in similar contexts to known skills."""
    inputs = Inputs(spark, data_dir)
    return suggest_terms(
        inputs.postings(), inputs.read("skill_terms"), inputs.read("stop_words")
    )
