"""Helpers for the job board's relative dates ("3 days ago") and the text store's date strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The board caps the displayed age at "30+ days ago".
MAX_AGE_DAYS = 30

_STORED_DATE_FORMAT = "dd/MM/yyyy"
_STORED_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"
_ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"


def _parse_date(text: Column, iso_replacement: str) -> Column:
    iso_date = F.regexp_replace(text, _STORED_DATE, iso_replacement)
    return F.when(text.rlike(_STORED_DATE), iso_date.try_cast("date"))


def parse_day_first_date(text: Column) -> Column:
    """Parse a day/month/year string, returning null if it is not a valid date."""
    return _parse_date(text, "$3-$2-$1")


def parse_month_first_date(text: Column) -> Column:
    """Parse a month/day/year string, returning null if it is not a valid date."""
    return _parse_date(text, "$3-$1-$2")


def parse_stored_date(text: Column) -> Column:
    """Parse a stored date as day-first, falling back to month-first and then to null."""
    return F.coalesce(parse_day_first_date(text), parse_month_first_date(text))


def format_stored_date(date_col: Column) -> Column:
    """Format a date in the text store's day-first format."""
    return F.date_format(date_col, _STORED_DATE_FORMAT)


def age_in_days(label: Column) -> Column:
    """Parse the age in days from a job card's label, in any of the board's languages.

    All digits are concatenated into one number and units are ignored. A label without digits, such
    as "Today" or "Just posted", yields 0.
    """
    digits = F.regexp_replace(
        F.translate(label, _ARABIC_INDIC_DIGITS, "0123456789"), "[^0-9]", ""
    )
    # Cast to double so that long digit strings do not overflow.
    days = F.coalesce(digits.try_cast("double"), F.lit(0.0))
    return F.least(days, F.lit(MAX_AGE_DAYS)).cast("int")
