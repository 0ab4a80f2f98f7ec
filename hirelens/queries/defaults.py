"""Default parameters and scratch storage for the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from hirelens.plans.maintenance import migrate_store
from hirelens.scratch import create_scratch_dir
from hirelens.sources.inputs import Inputs
from hirelens.sources.store import PostingStore
from hirelens.sources.warehouse import Warehouse

# Default dashboard selection and report as-of dates.
POSITION = "Data Analyst"
COUNTRY = "Canada"
AS_OF = date(2022, 8, 28)
FEED_AS_OF = date(2022, 9, 28)
# Sample dashboard requests. The last matches no listed position because its case differs.
REQUESTS = (
    (POSITION, COUNTRY),
    ("Backend Developer", "All Countries"),
    ("Clinical Engineer", "Jordan"),
    ("data analyst", COUNTRY),
)
# Requests whose values the database must treat as literals, including trailing spaces and quotes.
DATABASE_REQUESTS = (
    *REQUESTS[:2],
    ("Data Analyst ", "All Countries"),
    (POSITION, "Canada' OR 'a'='a"),
)

# Training data starts at the first daily load; the two weeks up to AS_OF are the holdout set.
FIRST_DAILY_LOAD = date(2022, 6, 17)
HELD_OUT_FROM = date(2022, 8, 15)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse").path)


def create_empty_store(spark: SparkSession) -> PostingStore:
    """Create an empty posting store in the shared scratch directory."""
    return PostingStore(spark, create_scratch_dir(spark, "store").path)


def create_seeded_store(inputs: Inputs) -> PostingStore:
    """Create a posting store seeded with the rows of the text store."""
    store = create_empty_store(inputs.spark)
    migrate_store(inputs.read_spread("stored_postings"), store)
    return store
