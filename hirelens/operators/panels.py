"""Queries for the dashboard panels.

Each query takes the adverts of any number of selections (see ``Selections.adverts``) and computes
the results for all of them at once.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skill_lists import or_empty
from hirelens.operators.ranking import top_k
from hirelens.operators.selections import ALL_COUNTRIES, SELECTION
from hirelens.schemas import SKILL_FIELDS

# The date collection began. Earlier dates are either estimated from age labels or incorrect.
COLLECTION_START = date(2022, 6, 15)
TOP_ENTRIES = 10
LATEST_CARDS = 6


def get_chart_date_range(
    as_of: date, start_date: date = COLLECTION_START
) -> tuple[date, date]:
    """Return a chart's inclusive date range, allowing for countries a day ahead of ``as_of``."""
    return start_date, as_of + timedelta(days=1)


def count_jobs(adverts: DataFrame) -> DataFrame:
    """Count adverts per selection as ``jobs``. Selections without adverts are omitted."""
    return adverts.groupBy(*SELECTION).agg(F.count("*").alias("jobs"))


def deduplicate_salaries(salaries: DataFrame) -> DataFrame:
    """Keep one row per search, choosing the salary text that sorts first.

    The list is maintained manually and may contain several rows for a search.
    """
    order_by = [F.asc_nulls_last("salary"), F.asc_nulls_last("url")]
    return top_k(salaries, SELECTION, order_by, 1).drop("rank")


def lookup_salaries(grid: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return the salary text and source URL for each selection, or nulls if there is no match.

    The all-countries selection has no combined salary, so it gets empty strings.
    """
    is_all_countries = F.col("country") == ALL_COUNTRIES
    return grid.join(deduplicate_salaries(salaries), SELECTION, "left").select(
        *SELECTION,
        F.when(is_all_countries, "").otherwise(F.col("salary")).alias("salary"),
        F.when(is_all_countries, "").otherwise(F.col("url")).alias("salary_url"),
    )


def build_headlines(
    adverts: DataFrame, grid: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Return the job count and salary for every selection in ``grid``, including empty ones."""
    return (
        lookup_salaries(grid, salaries)
        .join(count_jobs(adverts), SELECTION, "left")
        .select(*SELECTION, F.zeroifnull("jobs").alias("jobs"), "salary", "salary_url")
    )


def count_skills(adverts: DataFrame, skills_col: str) -> DataFrame:
    """Count each skill per selection, with the id and array position of its first occurrence."""
    return (
        adverts.select(
            *SELECTION, "id", skills_col, F.explode(skills_col).alias("skill")
        )
        .groupBy(*SELECTION, "skill")
        .agg(
            F.count("*").alias("jobs"),
            F.min("id").alias("first_id"),
            F.min_by(F.array_position(skills_col, F.col("skill")), "id").alias(
                "first_place"
            ),
        )
    )


def merge_skill_counts(
    existing_counts: DataFrame, new_counts: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Merge two :func:`count_skills` results, summing counts and keeping the first occurrence."""
    columns = [*group_keys, "skill", "jobs", "first_id", "first_place"]
    return (
        existing_counts.select(*columns)
        .union(new_counts.select(*columns))
        .groupBy(*group_keys, "skill")
        .agg(
            F.sum("jobs").alias("jobs"),
            F.min("first_id").alias("first_id"),
            F.min_by("first_place", "first_id").alias("first_place"),
        )
    )


def rank_skills(
    counts: DataFrame, group_keys: list[str], k: int = TOP_ENTRIES
) -> DataFrame:
    """Return the top ``k`` :func:`count_skills` rows per group, with ties in first-seen order."""
    return top_k(counts, group_keys, [F.desc("jobs"), "first_id", "first_place"], k)


def get_top_skills(
    adverts: DataFrame, skills_col: str, k: int = TOP_ENTRIES
) -> DataFrame:
    """Return the ``k`` most requested ``technical_skills`` or ``soft_skills`` per selection."""
    ranked = rank_skills(count_skills(adverts, skills_col), SELECTION, k)
    return ranked.select(*SELECTION, "rank", "skill", "jobs")


def count_by_value(adverts: DataFrame, column: str) -> DataFrame:
    """Return the advert count and lowest id per exact value of a column, such as the company."""
    return adverts.groupBy(*SELECTION, column).agg(
        F.count("*").alias("jobs"), F.min("id").alias("first_id")
    )


def get_top_values(adverts: DataFrame, column: str, k: int = TOP_ENTRIES) -> DataFrame:
    """Return the top ``k`` values of a column by advert count, with ties in first-seen order."""
    ranked = top_k(
        count_by_value(adverts, column), SELECTION, [F.desc("jobs"), "first_id"], k
    )
    return ranked.select(*SELECTION, "rank", column, "jobs")


def get_top_value_shares(
    adverts: DataFrame, column: str, k: int = TOP_ENTRIES
) -> DataFrame:
    """Return :func:`get_top_values` with each value's share of all adverts and of the top ``k``."""
    # The selection total is computed in the same pass and ranks first, so it survives the top-k.
    counts = adverts.groupingSets(
        [SELECTION, [*SELECTION, column]], *SELECTION, column
    ).agg(
        (F.grouping(column) == 0).alias("is_value"),
        F.count("*").alias("jobs"),
        F.min("id").alias("first_id"),
    )
    jobs = F.col("jobs")
    selection_window = Window.partitionBy(*SELECTION)
    return (
        top_k(counts, SELECTION, ["is_value", jobs.desc(), "first_id"], k + 1)
        .withColumn("share_of_all", jobs / F.max(jobs).over(selection_window))
        .filter("is_value")
        .select(
            *SELECTION, (F.col("rank") - 1).alias("rank"), column, jobs, "share_of_all"
        )
        .withColumn("share_of_top", jobs / F.sum(jobs).over(selection_window))
    )


def count_by_day(adverts: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count adverts per posting date within a date range. Days without adverts are omitted."""
    return (
        adverts.filter(F.col("date_posted").between(start_date, end_date))
        .groupBy(*SELECTION, "date_posted")
        .agg(F.count("*").alias("jobs"))
    )


def title_contains_position() -> Column:
    """Check if the job title contains the position (case-sensitive). Only matches get a card."""
    return F.col("job_title").contains(F.col("position"))


def get_latest_cards(
    adverts: DataFrame, as_of: date, k: int = LATEST_CARDS
) -> DataFrame:
    """Return the latest matching adverts up to ``as_of``, with date and skills as display text."""
    matching = adverts.filter(
        title_contains_position() & (F.col("date_posted") <= as_of)
    )
    latest = top_k(matching, SELECTION, [F.desc("date_posted"), "id"], k)
    return latest.select(
        *SELECTION,
        "rank",
        "id",
        "job_title",
        "job_url",
        "company",
        "job_location",
        F.col("date_posted").cast("string").alias("posted"),
        F.array_join(F.concat(*map(or_empty, SKILL_FIELDS)), ", ").alias("skills"),
    )
