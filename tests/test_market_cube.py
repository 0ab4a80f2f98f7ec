"""Test that the cube matches ``DataFrame.cube`` without replicating adverts per grouping level."""

import random
import re

from pyspark.sql import functions as F

from hirelens.operators.market import build_market_cube
from tests.comparing import collect_sorted_tuples, get_executed_plan
from tests.tables import make_stored_posting


def test_matches_builtin_cube_and_expands_only_preaggregated_totals(make_inputs):
    rng = random.Random(3)
    rows = [
        make_stored_posting(
            posting_id,
            advert,
            company=f"Company {advert % 40}" if advert % 40 else "",
            position=rng.choice(["Data Analyst", "Test Engineer", "(all)"]),
            country=rng.choice(["Canada", "Spain", ""]),
            date_posted=rng.choice(["01/07/2022", "01/08/2022", None]),
        )
        for posting_id, advert in enumerate(rng.choices(range(100), k=400))
    ]
    postings_df = make_inputs(stored_postings=rows).postings()
    month = F.coalesce(F.date_format("date_posted", "yyyy-MM"), F.lit("unknown"))
    expected_df = (
        postings_df.withColumn("month", month)
        .cube("position", "country", "month")
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("postings"),
            F.count_distinct("advert_key").alias("adverts"),
            F.count_distinct("company").alias("companies"),
        )
        .fillna("(all)")
    )
    cube_df = build_market_cube(postings_df)
    assert collect_sorted_tuples(cube_df) == collect_sorted_tuples(
        expected_df, *cube_df.columns
    )
    grouping_keys = re.findall(
        r"Aggregate\(keys?=\[(.*?)\]", re.sub(r"#\d+", "", get_executed_plan(cube_df))
    )
    assert {key for key in grouping_keys if "level" in key} == {
        "level, position, country, month"
    }
