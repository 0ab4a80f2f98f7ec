"""Star schema over the posting store for BI tools.

The fact table has one row per advert and search, so its row counts match the dashboard's
per-country job counts; across all countries, count distinct ``advert`` instead. A bridge table
links skills to the fact table. Surrogate keys are hashes of the natural keys, so they are stable
across publishes and the fact table needs no dimension lookups.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skill_lists import explode_skill_lists
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.panels import get_chart_date_range, lookup_salaries
from hirelens.schemas import SEARCH_FIELDS
from hirelens.sources.warehouse import Commit, Table, Warehouse, check_row_count

ADVERTS = Table(
    "fact_adverts",
    "id bigint, advert string, search_key bigint, company_key bigint, location_key bigint, "
    "day date, job_title string, job_url string, postings bigint",
)
ADVERT_SKILLS = Table("bridge_advert_skills", "id bigint, skill_key bigint")
SEARCHES = Table(
    "dim_search",
    "search_key bigint, position string, country string, salary string, salary_url string",
)
COMPANIES = Table("dim_company", "company_key bigint, company string")
LOCATIONS = Table("dim_location", "location_key bigint, job_location string")
SKILLS = Table("dim_skill", "skill_key bigint, kind string, skill string")
DAYS = Table(
    "dim_day",
    "day date, weekday string, week date, month string, in_chart_range boolean",
)

# Natural key columns for each surrogate key.
_KEYS = {
    "search_key": SEARCH_FIELDS,
    "company_key": ("company",),
    "location_key": ("job_location",),
    "skill_key": ("kind", "skill"),
}


def publish_bi_dataset(
    postings: DataFrame, salaries: DataFrame, as_of: date, target: Warehouse
) -> None:
    """Atomically overwrite all tables in the star schema.

    All parseable dates are kept; ``day`` is null only if the date is missing or unparseable. The
    date dimension flags the days within the dashboard's chart range for ``as_of``.
    """
    with target.commit() as commit:
        adverts = commit.spool(
            deduplicate_adverts(postings, *SEARCH_FIELDS).drop("job_description")
        )
        skills = adverts.select(
            "id", explode_skill_lists().alias("kind", "labels")
        ).select("id", "kind", F.explode(F.array_distinct("labels")).alias("skill"))
        facts = adverts.withColumnsRenamed({"date_posted": "day", "copies": "postings"})
        commit.replace(
            ADVERTS,
            _with_surrogate_keys(facts).withColumn("advert", F.hex("advert_key")),
        )
        commit.replace(ADVERT_SKILLS, _with_surrogate_keys(skills))

        searches = lookup_salaries(adverts.select(*SEARCH_FIELDS).distinct(), salaries)
        _publish_dimension(commit, SEARCHES, searches)
        _publish_dimension(commit, COMPANIES, adverts.select("company").distinct())
        _publish_dimension(commit, LOCATIONS, adverts.select("job_location").distinct())
        _publish_dimension(commit, SKILLS, skills.select("kind", "skill").distinct())
        commit.replace(DAYS, _build_date_dimension(facts, as_of))


def build_advert_view(dataset: Warehouse) -> DataFrame:
    """Join the published fact table to all its dimensions for a report's detail page."""

    def concat_skills(kind: str) -> Column:
        labels = F.collect_list(F.when(F.col("kind") == kind, F.col("skill")))
        return F.array_join(F.sort_array(labels), ", ").alias(f"{kind}_skills")

    skills = (
        dataset.read(ADVERT_SKILLS)
        .join(dataset.read(SKILLS), "skill_key")
        .groupBy("id")
        .agg(concat_skills("technical"), concat_skills("soft"))
    )
    return (
        dataset.read(ADVERTS)
        .join(dataset.read(SEARCHES), "search_key")
        .join(dataset.read(COMPANIES), "company_key")
        .join(dataset.read(LOCATIONS), "location_key")
        .join(dataset.read(DAYS), "day", "left")
        .join(skills, "id", "left")
        .fillna("", ["technical_skills", "soft_skills"])
        .drop("advert", *_KEYS)
    )


def _with_surrogate_keys(df: DataFrame) -> DataFrame:
    applicable_keys = {
        key: cols for key, cols in _KEYS.items() if set(cols) <= set(df.columns)
    }
    return df.withColumns(
        {key: F.xxhash64(*cols) for key, cols in applicable_keys.items()}
    )


def _publish_dimension(commit: Commit, table: Table, dimension: DataFrame) -> None:
    commit.replace(table, _with_surrogate_keys(dimension))
    written = commit.written(table)
    key_count, row_count = written.agg(
        F.count_distinct(written.columns[0]), F.count("*")
    ).first()
    check_row_count(f"different keys in {table.name}", key_count, row_count)


def _build_date_dimension(facts: DataFrame, as_of: date) -> DataFrame:
    """Generate one row per day for every year present in the fact table."""
    years = facts.select(F.trunc("day", "year").alias("first")).distinct()
    year_end = F.make_date(F.year("first"), F.lit(12), F.lit(31))
    offsets = years.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.datediff(year_end, "first")))
    )
    days = offsets.select(F.date_add("first", "offset").alias("day"))
    return days.withColumns(
        {
            "weekday": F.date_format("day", "EEEE"),
            "week": F.trunc("day", "week"),
            "month": F.date_format("day", "yyyy-MM"),
            "in_chart_range": F.col("day").between(*get_chart_date_range(as_of)),
        }
    )
