"""Helpers for embedding small Python values as literals in a query plan."""

import json
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a column that the optimizer folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame that, unlike ``createDataFrame``, needs no Python on executors."""
    rows_array = nested_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode an inclusive date range into one row per calendar day."""
    if end_date < start_date:
        raise ValueError(
            f"The period from {start_date} to {end_date} ends before it starts"
        )
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
