"""Check importance weights, scores and ranks against a pure-Python reference implementation."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hirelens.llm import queries
from hirelens.llm.corpus import read_table
from hirelens.llm.regular_sort import with_ranks
from hirelens.llm.resampling import SampleSpec, ImportanceWeights, kl_divergence
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text: str | None) -> list[int]:
    words = extract_words(text)
    ngrams = (
        words[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % 10_000 for ngram in ngrams]


def reference_ranking(
    rows: list[tuple], targets: list[str], percent: int = 5, min_words: int = 20
):
    features = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(
        bucket for doc_buckets in features for bucket in doc_buckets
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[b] + 1) * source_total / ((source_counts[b] + 1) * target_total)
        for b in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    results, eligible = [], []
    for (doc_id, text), buckets in zip(rows, features):
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append([doc_id, len(buckets), weight, score, None])
        if len(extract_words(text)) >= min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return Counter(map(tuple, results))


def test_sample_ranking_matches_reference(spark, sample_dir, sample_rows):
    targets = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    ranking_df = queries.importance_ranking(spark, sample_dir)
    assert ranking_df.dtypes == [(name, "bigint") for name in COLUMNS]
    assert Counter(collect_sorted_tuples(ranking_df)) == reference_ranking(
        sample_rows, targets
    )


@pytest.mark.parametrize(
    "targets", [[], [None, "", "The SAME_text, ÉCOLE", generate_text(1, 50)]]
)
def test_edge_case_rows_and_targets_match_reference(spark, awkward_docs, targets):
    weights = ImportanceWeights.fit(
        awkward_docs, make_documents_df(spark, list(enumerate(targets)))
    )
    ranking_df = weights.ranking(awkward_docs, SampleSpec(0.7, min_words=2))
    assert Counter(collect_sorted_tuples(ranking_df, *COLUMNS)) == reference_ranking(
        EDGE_CASE_DOCS, targets, 70, 2
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [
        (doc_id, "all alike")
        for doc_id in random.Random(1).sample(range(-999, 999), 1500)
    ]
    docs = make_documents_df(spark, rows)
    ranking_df = ImportanceWeights.fit(docs, docs).ranking(
        docs, SampleSpec(0.58, min_words=0)
    )
    assert Counter(collect_sorted_tuples(ranking_df, *COLUMNS)) == reference_ranking(
        rows, ["all alike"] * 1500, 58, 0
    )
    assert len(set(collect_sorted_tuples(ranking_df.filter("rank > 0"), "score"))) < 870


def test_resample_favours_target_and_preserves_columns(spark):
    rows = [
        (n, generate_text(n, 60).replace("w", "z" if n % 10 == 0 else "w"))
        for n in range(200)
    ]
    docs = make_documents_df(spark, rows)
    target_df = make_documents_df(spark, rows[:100:10])
    sampled_df = ImportanceWeights.fit(docs, target_df).resample(docs, SampleSpec(0.1))
    assert collect_sorted_tuples(sampled_df) == collect_sorted_tuples(
        docs.filter("doc_id % 10 = 0")
    )


def test_kl_divergence_matches_reference(spark, awkward_docs, no_docs):
    def estimate_distribution(texts: list) -> list[float]:
        counts = Counter(bucket for text in texts for bucket in hash_ngrams(text))
        total = counts.total() + 10_000
        return [(counts[bucket] + 1) / total for bucket in range(10_000)]

    target_probs = estimate_distribution([generate_text(2, 900)])
    source_probs = estimate_distribution([text for _, text in EDGE_CASE_DOCS])
    expected = sum(p * math.log(p / q) for p, q in zip(target_probs, source_probs))
    target_df = make_documents_df(spark, [(1, generate_text(2, 900))])
    assert kl_divergence(awkward_docs, target_df) == pytest.approx(expected)
    assert kl_divergence(target_df, target_df) == kl_divergence(no_docs, no_docs) == 0


@pytest.mark.parametrize(
    "key", ["id", "-id", "if(id % 3 = 0, 7, hash(id))", "nullif(id % 2, 0)"]
)
def test_ranks_are_exact_and_partitions_balanced_regardless_of_order_and_ties(
    spark, key
):
    df = spark.range(6000, numPartitions=5).withColumn("key", F.expr(key))
    ranked = (
        with_ranks(df, [F.col("key")])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    ranked.sort(key=lambda row: row.rank)
    assert [row.rank for row in ranked] == list(range(1, 6001))
    assert [(row.key,) for row in ranked] == collect_sorted_tuples(df, "key")
    partition_sizes = Counter(row.task for row in ranked)
    assert (
        max(partition_sizes.values())
        <= 2 * 6000 / spark.sparkContext.defaultParallelism
    )


def test_ranks_are_exact_when_sort_samples_exceed_one_partition(spark):
    df = spark.range(400, numPartitions=3).withColumn("key", F.hash("id"))
    ranked_df = with_ranks(df, [F.col("key")], limit=77, part_rows=20)
    assert [rank for _, rank in collect_sorted_tuples(ranked_df, "key", "rank")] == [
        *range(1, 78)
    ] + [None] * 323


def test_empty_input_returns_no_rows(no_docs, awkward_docs):
    assert ImportanceWeights.fit(no_docs, awkward_docs).ranking(no_docs).collect() == []
