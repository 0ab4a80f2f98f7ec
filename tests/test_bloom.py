"""Test that the Bloom filter has no false negatives, few false positives and a bounded size."""

from pyspark.sql import functions as F

from hirelens.operators.bloom import BloomFilter
from tests.comparing import collect_sorted_tuples


def test_no_false_negatives_and_low_false_positive_rate(spark):
    df = spark.range(200_000).withColumn("link", F.concat(F.lit("job-"), "id"))
    bloom_filter = BloomFilter.of(df.filter("id % 10 = 0"), 20_000)
    matched_df = bloom_filter.passing(df, "id", "link")
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert (
        matched_df.columns == df.columns
        and true_positives == 20_000
        and false_positives < 180_000 / 300
    )
    assert bloom_filter.failing(df, "id", "link").count() == 180_000 - false_positives


def test_saturated_filter_respects_max_blocks_without_false_negatives(spark):
    bloom_filter = BloomFilter.of(spark.range(50_000), 50_000, max_blocks=4)
    assert bloom_filter.blocks.count() == 4
    assert bloom_filter.failing(spark.range(50_000), "id").isEmpty()


def test_handles_null_keys_narrower_types_and_empty_key_set(spark):
    df = spark.sql("SELECT * FROM VALUES (NULL), (1), (2) AS t(id)")
    keys_df = df.filter("id IS DISTINCT FROM 2").select(F.col("id").cast("long"))
    assert collect_sorted_tuples(BloomFilter.of(keys_df, 2).passing(df, "id")) == [
        (1,),
        (None,),
    ]
    assert BloomFilter.of(keys_df.limit(0), 0).failing(df, "id").count() == 3
