"""Scalability tests for jobs running on large and skewed data."""

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hirelens.operators import lists
from hirelens.operators.collection import build_description_history
from hirelens.operators.components import connected_components
from hirelens.operators.joins import join_to_groups, join_lookup
from hirelens.operators.ordering import with_row_numbers, with_running_total
from hirelens.operators.panels import get_top_skills
from hirelens.queries import audits, crawls, dashboard, feed, market, skills
from tests.comparing import collect_sorted_tuples, get_executed_plan
from tests.tables import make_crawl, make_fetch, pagination, search_url

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(autouse=True)
def whole_plans(settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "query",
    [
        dashboard.top_technical_skills,
        dashboard.top_companies,
        dashboard.top_locations,
        dashboard.latest_job_cards,
        dashboard.term_counts,
        dashboard.approx_frequent_words,
        market.market_cube,
        market.position_overlap,
        skills.skill_demand,
        skills.skill_trend_weekly,
        skills.rising_skills,
        audits.vocabulary_version_diff,
        crawls.assemble_postings,
        crawls.crawl_frontier,
        crawls.crawl_coverage,
        crawls.detail_refetch_list,
    ],
    ids=lambda query: query.__name__,
)
def test_large_tables_are_scanned_once_without_cross_joins(spark, data_root, query):
    plan = get_executed_plan(query(spark, str(data_root / "sf0.001")))
    scanned_tables = re.findall(r"FileScan .*/(\w+_(?:postings|pages))\.parquet", plan)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_crawl_frontier_expands_max_page_count_without_oversized_array(make_inputs):
    probes = [
        make_fetch(
            n, 1, search_url(host=host) + "&start=1000", pagination(2**31 - 1 + n)
        )
        for n, host in enumerate(["ca", "es"])
    ]
    inputs = make_inputs(crawls=[make_crawl(1)], search_pages=probes)
    page_counts = crawls.page_count(inputs.spark, inputs.folder).filter(
        "position = 'Data Analyst'"
    )
    assert collect_sorted_tuples(page_counts, "status", "last_page") == [
        ("read", 2**31 - 1),
        ("unreadable", 0),
    ]
    frontier_stats = crawls.crawl_frontier(inputs.spark, inputs.folder).agg(
        F.count("*"), F.max("page_no")
    )
    assert frontier_stats.first() == (2**31 + 3, 2**31 - 1)


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(dashboard.top_companies(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_tagging_uses_no_joins_or_python_udfs(spark, sample_dir):
    assert not re.search(
        "Join|EvalPython|Arrow", get_executed_plan(feed.tag_skills(spark, sample_dir))
    )


def test_lookup_against_aggregate_uses_skew_join(spark, settings):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(90_000).withColumn(
        "key", F.greatest(F.col("id"), F.lit(30_000))
    )
    joined = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined)
    assert joined.count() == 90_000


def test_join_to_groups_avoids_partition_skew_without_aqe(spark, settings):
    settings({**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000, numPartitions=9).withColumn(
        "key", F.greatest("id", F.lit(4500))
    )
    joined = join_to_groups(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count"
    )
    assert collect_sorted_tuples(joined, "id", "count") == [
        (n, 1 if n > 4500 else 4501) for n in range(9000)
    ]
    assert (
        max(n for _, n in joined.groupBy(F.spark_partition_id()).count().collect())
        <= 1000
    )


def test_row_numbers_and_running_totals_span_partitions(spark, settings):
    settings(NO_PARTITION_COALESCING)
    keys = random.Random(1).sample(range(-(2**40), 2**40), 3000)
    df = spark.createDataFrame(
        [(key, abs(key) // 2**36) for key in keys], "key long, n long"
    )
    sorted_rows = collect_sorted_tuples(df)
    numbered = with_row_numbers(df, ["key"], "number")
    assert numbered.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(numbered) == [
        (*row, number) for number, row in enumerate(sorted_rows, 1)
    ]
    totals = [
        row[-1]
        for row in collect_sorted_tuples(with_running_total(df, ["key"], "n", "total"))
    ]
    assert totals == list(accumulate(n for _, n in sorted_rows))


@pytest.mark.parametrize("mode", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_conditional_row_numbers_are_consecutive_and_preserve_partitions(
    spark, settings, mode
):
    whole_stage_enabled = str(mode == "CODEGEN_ONLY")
    settings(
        {
            "spark.sql.codegen.factoryMode": mode,
            "spark.sql.codegen.wholeStage": whole_stage_enabled,
        }
    )
    df = spark.range(400, numPartitions=4)
    numbered = with_row_numbers(
        df, [], "number", only=F.expr("id >= 100 AND id % 3 = 0")
    )
    expected_numbers = {key: number for number, key in enumerate(range(102, 400, 3), 1)}
    assert collect_sorted_tuples(numbered) == [
        (key, expected_numbers.get(key)) for key in range(400)
    ]
    assert numbered.rdd.getNumPartitions() == 4


def test_description_history_for_one_url_can_span_partitions(spark, settings):
    settings(NO_PARTITION_COALESCING)
    runs = [("a", 1), ("b", 700), ("a", 2), ("b", 1), ("c", 300), ("a", 150)]
    texts = [text for text, length in runs for _ in range(length)]
    descriptions = spark.createDataFrame(
        [(crawl_id, "hot", text) for crawl_id, text in enumerate(texts)],
        "crawl_id long, job_url string, job_description string",
    )
    history = build_description_history(descriptions)
    assert collect_sorted_tuples(
        history, "version_no", "job_description", "crawls", "is_current"
    ) == [
        (version_no, *run, version_no == len(runs))
        for version_no, run in enumerate(runs, 1)
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = spark.range(50_000).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(60_001, 90_000).selectExpr("60000L AS a", "id AS b")
    labels = connected_components(chain.union(star))
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_tuples(component_stats.drop("component")) == [
        (0, 50_000, 50_001),
        (60_000, 89_999, 30_000),
    ]


def test_collect_distinct_values_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="more than"):
        lists.collect_distinct_values(spark.range(lists.MAX_LIST_ROWS + 1), "id")
