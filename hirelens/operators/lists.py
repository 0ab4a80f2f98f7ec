"""Collect small datasets to the driver for use as literals in a query plan."""

from datetime import date

from pyspark.sql import DataFrame, Row

MAX_LIST_ROWS = 50_000


def collect_bounded_rows(df: DataFrame, list_name: str) -> list[Row]:
    """Collect a manually maintained reference list that does not grow with the postings.

    The row limit guards against passing the wrong table.
    """
    rows = df.limit(MAX_LIST_ROWS + 1).collect()
    if len(rows) > MAX_LIST_ROWS:
        raise ValueError(f"The list of {list_name} has more than {MAX_LIST_ROWS} rows")
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list[str]:
    """Return the distinct values in a reference list column, sorted by code point."""
    return sorted(
        {
            value
            for (value,) in collect_bounded_rows(df.select(column), f"{column} values")
        }
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a column. Collects at most one row per calendar day."""
    return sorted(day for (day,) in df.select(column).distinct().collect())
