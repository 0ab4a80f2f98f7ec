"""Tests that filtering documents by key gives the same result with and without a broadcast."""

import re

import random
from base64 import b64encode

import pytest

from hirelens.llm import filtering
from hirelens.llm.filtering import only, text_hash, without
from tests.comparing import (
    collect_sorted_tuples,
    measure_shuffle_bytes,
    get_executed_plan,
)


@pytest.mark.parametrize("max_broadcast_keys", [100, 0])
def test_keeps_or_drops_exactly_the_matching_rows(
    awkward_docs, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(filtering, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    predicate = "text IS NULL OR text IN ('one id', 'a whole row that is repeated')"
    keys = awkward_docs.filter(predicate).select("doc_id", text_hash())
    assert collect_sorted_tuples(only(awkward_docs, keys)) == collect_sorted_tuples(
        awkward_docs.filter(predicate)
    )
    unmatched_df = without(awkward_docs, keys)
    assert collect_sorted_tuples(unmatched_df) == collect_sorted_tuples(
        awkward_docs.filter(f"NOT ({predicate})")
    )
    assert unmatched_df.columns == awkward_docs.columns
    assert bool(re.search("_bloom_block", get_executed_plan(unmatched_df))) == (
        max_broadcast_keys == 0
    )


@pytest.mark.parametrize(
    ("choose", "n_chosen"), [(filtering.without, 98), (filtering.only, 2)]
)
def test_shuffles_only_matching_texts(spark, monkeypatch, settings, choose, n_chosen):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(filtering, "MAX_BROADCAST_KEYS", 0)
    # Use random data so that shuffle compression cannot shrink it.
    rows = [
        (n, b64encode(random.Random(n).randbytes(7500)).decode()) for n in range(100)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result_rows = []
    keys = docs.filter("doc_id < 2").select("doc_id", filtering.text_hash())
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: result_rows.extend(choose(docs, keys.union(keys)).collect())
    )
    assert len(result_rows) == n_chosen and shuffle_bytes < 5 * len(rows[0][1])
