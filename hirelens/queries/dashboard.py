"""Dashboard queries: single panels for all selections, and all panels for one or all selections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hirelens.functions.skill_lists import or_empty
from hirelens.operators import estimates, panels, terms
from hirelens.operators.dashboard import dashboard_panels
from hirelens.operators.selections import (
    ALL_COUNTRIES,
    SELECTION,
    Selections,
    filter_listed_positions,
)
from hirelens.plans import feed_loads, serving
from hirelens.plans.dashboard_updates import update_dashboard
from hirelens.queries.defaults import (
    AS_OF,
    COUNTRY,
    FEED_AS_OF,
    POSITION,
    REQUESTS,
    create_empty_warehouse,
    create_seeded_store,
)
from hirelens.schemas import POSTING_COLUMNS, SKILL_FIELDS
from hirelens.sources.catalog import AdvertTable
from hirelens.sources.inputs import Inputs
from hirelens.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    position: str = POSITION,
    country: str = COUNTRY,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build all panels for one position and country, which need not be in the configured lists."""
    inputs = Inputs(spark, data_dir)
    selection = Selections.of(position, country)
    salaries = inputs.read("salaries")
    stop_words = inputs.read("stop_words")
    panels_df = dashboard_panels(
        inputs.postings(), selection, salaries, stop_words, as_of
    )
    return panels_df.drop(*SELECTION)


def dashboard_publish_all(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish all panels for all selections and return the serving table."""
    return _publish_to_new_warehouse(spark, data_dir, as_of).read(serving.DASHBOARD)


def dashboard_update(
    spark: SparkSession, data_dir: str, before: date = AS_OF, after: date = FEED_AS_OF
) -> DataFrame:
    """Publish the dashboard, load the feed, update incrementally and return the serving table."""
    inputs = Inputs(spark, data_dir)
    target = create_empty_warehouse(spark)
    store = create_seeded_store(inputs)
    reference_data = (
        inputs.selections(),
        inputs.read("salaries"),
        inputs.read("stop_words"),
    )
    update_dashboard(store, *reference_data, before, target)
    feed_loads.append_with_quarantine(
        inputs.read("raw_postings"), store, inputs.vocabulary()
    )
    update_dashboard(store, *reference_data, after, target)
    return target.read(serving.DASHBOARD)


def serve_selection(
    spark: SparkSession,
    data_dir: str,
    requests: Sequence[tuple[str, str]] = REQUESTS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish the dashboard, then answer each (position, country) using only the serving table."""
    return serving.answer_requests(
        _publish_to_new_warehouse(spark, data_dir, as_of), requests
    )


def selection_postings(
    spark: SparkSession, data_dir: str, position: str = POSITION, country: str = COUNTRY
) -> DataFrame:
    """Return a position's adverts for one country and for all countries, labeled by ``scope``."""
    selections = Selections.of(position, country, ALL_COUNTRIES)
    return (
        selections.adverts(Inputs(spark, data_dir).postings())
        .withColumnsRenamed({"country": "scope", "stored_country": "country"})
        .withColumns({name: or_empty(name) for name in SKILL_FIELDS})
        .select("scope", *POSTING_COLUMNS)
    )


def bucketed_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's adverts, using a copy bucketed by advert to avoid a shuffle."""
    inputs = Inputs(spark, data_dir)
    table = AdvertTable(create_seeded_store(inputs))
    table.update()
    output_cols = "id", "job_title", "company", "date_posted", "technical_skills"
    return (
        inputs.selections().adverts(table.register()).select(*SELECTION, *output_cols)
    )


def selection_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job count and salary figure for each selection."""
    inputs = Inputs(spark, data_dir)
    selections = inputs.selections()
    adverts = selections.adverts(inputs.postings())
    return panels.build_headlines(
        adverts, selections.grid(spark), inputs.read("salaries")
    )


def top_technical_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested technical skills for each selection."""
    return panels.get_top_skills(_load_adverts(spark, data_dir), "technical_skills")


def top_soft_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested soft skills for each selection."""
    return panels.get_top_skills(_load_adverts(spark, data_dir), "soft_skills")


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by advert count for each selection."""
    return panels.get_top_values(_load_adverts(spark, data_dir), "company")


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by advert count for each selection, with their shares."""
    return panels.get_top_value_shares(_load_adverts(spark, data_dir), "job_location")


def daily_job_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count adverts by posting date for each selection."""
    return panels.count_by_day(
        _load_adverts(spark, data_dir), *panels.get_chart_date_range(as_of)
    )


def latest_job_cards(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the six latest adverts whose title contains the position, for each selection."""
    inputs = Inputs(spark, data_dir)
    # All postings of an advert share its title, so this filter, unlike the date filter, can be
    # applied before deduplication.
    matching = inputs.postings().filter(panels.title_contains_position())
    return panels.get_latest_cards(inputs.selections().adverts(matching), as_of)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies in each selection's descriptions."""
    return terms.term_counts(*_load_descriptions_and_stop_words(spark, data_dir))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly associated bigrams in each selection's descriptions."""
    return terms.collocations(*_load_descriptions_and_stop_words(spark, data_dir))


def word_cloud_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 weighted words and phrases for each selection's word cloud."""
    return terms.cloud_terms(*_load_descriptions_and_stop_words(spark, data_dir))


def approx_selection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct advert, company and location counts for each selection."""
    inputs = Inputs(spark, data_dir)
    return estimates.estimate_selection_counts(inputs.postings(), inputs.selections())


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent words for each configured position, as a word cloud preview."""
    inputs = Inputs(spark, data_dir)
    postings = filter_listed_positions(inputs.postings(), inputs.read("positions"))
    return estimates.find_frequent_words(postings, inputs.read("stop_words"))


def _publish_to_new_warehouse(
    spark: SparkSession, data_dir: str, as_of: date
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    target = create_empty_warehouse(spark)
    reference_data = (
        inputs.selections(),
        inputs.read("salaries"),
        inputs.read("stop_words"),
    )
    serving.publish_dashboard(inputs.postings(), *reference_data, as_of, target)
    return target


def _load_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.selections().adverts(inputs.postings())


def _load_descriptions_and_stop_words(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    return inputs.selections().descriptions(inputs.postings()), inputs.read(
        "stop_words"
    )
