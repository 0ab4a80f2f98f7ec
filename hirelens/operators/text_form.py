"""Convert postings between typed columns and the string-only formats stored in databases."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import format_stored_date, parse_stored_date
from hirelens.functions.keys import advert_key
from hirelens.functions.skill_lists import format_list_text, parse_list_text
from hirelens.schemas import SKILL_FIELDS


def from_text_form(
    raw_postings: DataFrame, parse_list: Callable[[Column], Column] = parse_list_text
) -> DataFrame:
    """Parse the date and skill arrays from strings and add ``advert_key``."""
    skills = {name: parse_list(F.col(name)) for name in SKILL_FIELDS}
    date_posted = parse_stored_date(F.col("date_posted"))
    return raw_postings.withColumns(
        {"date_posted": date_posted, **skills, "advert_key": advert_key()}
    )


def to_text_form(
    postings: DataFrame, format_list: Callable[[Column], Column] = format_list_text
) -> DataFrame:
    """Format the date and skill arrays as strings."""
    skills = {name: format_list(F.col(name)) for name in SKILL_FIELDS}
    return postings.withColumns(
        {"date_posted": format_stored_date(F.col("date_posted")), **skills}
    )
