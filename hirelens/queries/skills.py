"""Reports on skill demand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import similarity, skill_sets
from hirelens.operators import skill_demand as demand
from hirelens.operators.panels import COLLECTION_START
from hirelens.queries.defaults import AS_OF
from hirelens.sources.inputs import Inputs


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute skill demand per selection and compare it with the all-countries baseline."""
    inputs = Inputs(spark, data_dir)
    return demand.compute_skill_demand(inputs.selections().adverts(inputs.postings()))


def skill_trend_weekly(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute weekly demand for each technical skill per position."""
    return demand.compute_weekly_trend(
        Inputs(spark, data_dir).postings(), COLLECTION_START, as_of
    )


def rising_skills(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return each position's top five technical skills by share growth in the last four weeks."""
    return demand.find_rising_skills(Inputs(spark, data_dir).postings(), as_of)


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurring skill pairs per position."""
    return skill_sets.count_skill_pairs(Inputs(spark, data_dir).postings())


def skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of technical skills with at least 1% support across adverts."""
    return skill_sets.mine_frequent_skill_sets(Inputs(spark, data_dir).postings())


def skill_learning_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ten skills for each listed position by incremental advert coverage."""
    inputs = Inputs(spark, data_dir)
    return skill_sets.rank_skills_by_coverage(
        inputs.postings(), inputs.read("positions")
    )


def similar_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each advert's top five matches by skill similarity within its position and country."""
    return similarity.find_similar_adverts(Inputs(spark, data_dir).postings())
