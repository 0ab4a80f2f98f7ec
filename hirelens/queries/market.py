"""Reports on positions, companies and advert lifetimes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import (
    employer_names,
    employers,
    market,
    regions,
    reposts,
    terms,
)
from hirelens.operators.panels import get_chart_date_range
from hirelens.operators.text_form import from_text_form
from hirelens.plans import bi_dataset
from hirelens.queries.defaults import AS_OF, create_empty_warehouse
from hirelens.sources.inputs import Inputs


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings, adverts and companies over a cube of position, country and month."""
    return market.build_market_cube(Inputs(spark, data_dir).postings())


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's posting volume, market coverage, top position and top skill."""
    return market.build_company_profiles(Inputs(spark, data_dir).postings())


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its canonical employer name."""
    return employers.resolve_company_aliases(Inputs(spark, data_dir).postings())


def employer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions of each company in its own and other companies' job descriptions."""
    stored_df = Inputs(spark, data_dir).read_spread("stored_postings")
    return employer_names.count_employer_mentions(from_text_form(stored_df))


def regional_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's jobs by region and work mode, such as remote or hybrid."""
    return regions.compute_regional_demand(Inputs(spark, data_dir).postings())


def advert_lifetimes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute how often and for how long each advert was listed."""
    return market.compute_advert_lifetimes(
        Inputs(spark, data_dir).postings(), *get_chart_date_range(as_of)
    )


def position_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared advert counts and Jaccard similarity between positions."""
    return market.compute_position_overlap(Inputs(spark, data_dir).postings())


def daily_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return gap-filled daily counts per selection with a 7-day rolling mean and running total."""
    inputs = Inputs(spark, data_dir)
    return market.compute_daily_trend(
        inputs.postings(), inputs.selections(), *get_chart_date_range(as_of)
    )


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive words for each position."""
    inputs = Inputs(spark, data_dir)
    return terms.distinctive_terms(inputs.postings(), inputs.read("stop_words"))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared group ID to postings of the same vacancy."""
    return reposts.group_reposts(Inputs(spark, data_dir).postings())


def bi_report_dataset(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the BI star schema and return its facts joined to their dimensions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    bi_dataset.publish_bi_dataset(
        inputs.postings(), inputs.read("salaries"), as_of, warehouse
    )
    return bi_dataset.build_advert_view(warehouse)
