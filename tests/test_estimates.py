"""Test that approximate counts stay within their stated error bounds."""

from hirelens.operators.estimates import estimate_selection_counts
from hirelens.operators.selections import Selections
from hirelens.queries import feed


def test_large_distinct_counts_are_within_five_percent(spark):
    postings_df = spark.range(600_000).selectExpr(
        "'p' AS position",
        "'c' AS country",
        "binary(string(id)) AS advert_key",
        "string(id div 10) AS company",
        "'' AS job_location",
    )
    (row,) = estimate_selection_counts(postings_df, Selections.of("p", "c")).collect()
    assert abs(row.adverts - 600_000) <= 30_000
    assert abs(row.companies - 60_000) <= 3_000
    assert row.locations == 1
