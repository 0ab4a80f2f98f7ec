"""Fast approximate statistics with known error bounds, for when a full refresh is too slow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.words import lower_case_words
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.feed import deduplicate_arrivals, run_date
from hirelens.operators.joins import join_lookup
from hirelens.operators.selections import SELECTION, Selections
from hirelens.operators.terms import stop_word_list

# 2**14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_SKETCH_PRECISION = 14
# A quantile's rank error is at most the day's row count divided by this value.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def estimate_selection_counts(postings: DataFrame, selections: Selections) -> DataFrame:
    """Count postings exactly and estimate distinct adverts, companies and locations per selection.

    Only HyperLogLog sketches are shuffled: a few kilobytes per task and selection.
    """
    distinct_cols = {
        "adverts": "advert_key",
        "companies": "company",
        "locations": "job_location",
    }
    # Hash the values first, because the sketch ignores empty strings.
    estimates = [
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(column), _SKETCH_PRECISION)
        ).alias(name)
        for name, column in distinct_cols.items()
    ]
    counts = (
        selections.postings(postings)
        .groupBy(*SELECTION)
        .agg(F.count("*").alias("postings"), *estimates)
    )
    return (
        selections.grid(postings.sparkSession).join(counts, SELECTION, "left").fillna(0)
    )


def find_frequent_words(
    postings: DataFrame, stop_words: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the words that make up at least ``min_share`` of a position's word count.

    This is a fast word cloud preview that skips the handling of countries, spelling variants,
    plurals and phrases. Counts are exact: each task already partially aggregates its words, so a
    sketch would save very little.
    """
    counts = (
        deduplicate_adverts(postings, "position")
        .select(
            "position", F.explode(lower_case_words("job_description")).alias("word")
        )
        .filter(~F.col("word").isin(stop_word_list(stop_words)))
        .groupBy("position", "word")
        .agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("position").agg(F.sum("n").alias("total_words"))
    return join_lookup(counts, totals, ["position"]).filter(
        F.col("n") >= min_share * F.col("total_words")
    )


def estimate_description_length_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate description length quantiles per run date. Drift signals truncated or bloated text."""
    length = F.col("length")
    lengths = feed.filter(F.col("job_description").isNotNull()).select(
        "arrival_id",
        run_date().alias("run_date"),
        F.length("job_description").alias("length"),
    )
    quantiles = F.percentile_approx(
        length, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        deduplicate_arrivals(lengths)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("postings"),
            F.count_if(length == 0).alias("empty_postings"),
            F.max(length).alias("longest"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
