"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "varchar": "string",
    "varchar[]": "array<string>",
    "integer": "int",
    "hugeint": "bigint",
    "timestamp": "timestamp_ntz",
}


def run_typed_sql(query: str, data_dir: str) -> tuple[dict[str, str], list[dict]]:
    """Run a DuckDB query and return its column types, as Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(name := str(dtype).lower(), name) for dtype in result.types
        ]
        rows = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
        return dict(zip(result.columns, types)), rows


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over a directory of Parquet tables and return its rows."""
    return run_typed_sql(query, data_dir)[1]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _row_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def assert_same_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that columns and rows match in any order, comparing floats to nine digits."""
    if expected:
        assert set(df.columns) == set(expected[0])
    expected = sorted(
        ({c: row[c] for c in df.columns} for row in expected), key=_row_sort_key
    )
    actual = sorted(collect_dicts(df), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        for column, value in expected_row.items():
            if isinstance(value, float) and isinstance(actual_row[column], float):
                assert math.isclose(actual_row[column], value, abs_tol=1e-12), (
                    actual_row,
                    expected_row,
                )
            else:
                assert actual_row[column] == value, (actual_row, expected_row)
    assert len(actual) == len(expected)


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], None]) -> int:
    """Run a job and return the number of shuffle bytes its tasks wrote."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before
