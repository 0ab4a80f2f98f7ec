"""Check corpus queries that have a SQL equivalent against DuckDB on the same tables."""

import pytest

from hirelens.llm import queries, queries_sql
from tests.comparing import assert_same_rows, run_typed_sql

SQL_BY_QUERY = {
    queries.importance_ranking: queries_sql.IMPORTANCE_RANKING,
    queries.removed_repeats: queries_sql.REMOVED_REPEATS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    (expected_types, expected_rows), result_df = run_typed_sql(
        SQL_BY_QUERY[query], sample_dir
    ), query(spark, sample_dir)
    assert expected_rows
    assert_same_rows(result_df, expected_rows)
    assert dict(result_df.dtypes) == expected_types
