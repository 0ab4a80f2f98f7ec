"""Check histogram statistics against values computed directly from per-document token counts."""

import math
from fractions import Fraction

import pytest

from hirelens.llm import queries
from hirelens.llm.corpus import STORE_TOKENIZER
from hirelens.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from hirelens.llm.tokenizing import tokenizer_file
from tests.comparing import collect_sorted_tuples, assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, plain_ids


def sorted_token_counts(rows: list[tuple]) -> list[int]:
    return sorted(len(plain_ids(STORE_TOKENIZER, text)) for _, text in rows)


def reference_histogram(lengths: list[int]) -> list[dict]:
    return [
        {
            "n_tokens": limit,
            "documents": lengths.count(limit),
            "documents_at_least": sum(n >= limit for n in lengths),
            "tokens_at_least": sum(n for n in lengths if n >= limit),
            "truncated_tokens": sum(min(n, limit) for n in lengths),
            "share_at_most": sum(n <= limit for n in lengths) / len(lengths),
            "total_documents": len(lengths),
            "total_tokens": sum(lengths),
        }
        for limit in set(lengths)
    ]


@pytest.fixture(scope="module")
def histogram(awkward_docs):
    return length_histogram(awkward_docs, tokenizer_file(STORE_TOKENIZER))


def test_sample_histogram_matches_reference(spark, sample_dir, sample_rows):
    result_df = queries.token_length_histogram(spark, sample_dir)
    assert_same_rows(result_df, reference_histogram(sorted_token_counts(sample_rows)))


def test_edge_case_histogram_matches_reference(histogram):
    assert_same_rows(
        histogram, reference_histogram(sorted_token_counts(EDGE_CASE_DOCS))
    )


def test_quantiles_are_exact(histogram):
    lengths = sorted_token_counts(EDGE_CASE_DOCS)
    probabilities = [0.0, 0.1, 0.5, 0.9, 1.0]
    ranks = [max(math.ceil(Fraction(str(p)) * len(lengths)), 1) for p in probabilities]
    expected = [(p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)]
    assert collect_sorted_tuples(length_quantiles(histogram, probabilities)) == expected


def test_truncated_totals_for_limits_at_between_and_above_observed_lengths(histogram):
    lengths = sorted_token_counts(EDGE_CASE_DOCS)
    limits = sorted({0, 1, 7, 2048, lengths[-1], 10**9})
    excess_by_limit = {
        limit: [n - limit for n in lengths if n > limit] for limit in limits
    }
    expected = [
        (limit, sum(lengths) - sum(excess), sum(excess), len(excess))
        for limit, excess in excess_by_limit.items()
    ]
    assert collect_sorted_tuples(truncated_totals(histogram, limits)) == expected


def test_empty_corpus_has_null_quantiles_and_zero_totals(no_docs):
    histogram = length_histogram(no_docs, tokenizer_file(STORE_TOKENIZER))
    assert histogram.count() == 0
    assert collect_sorted_tuples(length_quantiles(histogram, [0.5])) == [(0.5, None)]
    assert collect_sorted_tuples(truncated_totals(histogram, [8])) == [(8, 0, 0, 0)]
