"""Check substring deduplication against a reference that tracks every seen substring in a set."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import queries, suffix_dedup
from hirelens.llm.filtering import text_hash
from hirelens.llm.multikey_sort import multikey_order
from hirelens.llm.suffix_dedup import BucketConfig, remove_repeats
from hirelens.llm.suffix_parcels import ParcelCodec
from hirelens.llm.suffixes import SuffixLayout, as_keys
from hirelens.llm.tasks import select_ids_and_texts
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text


def reference_dedup(rows: list[tuple], length: int = 100) -> list[tuple]:
    """Return (doc_id, size in bytes, removed spans, retained bytes) for each row."""

    def sort_key(row: tuple) -> tuple:
        digest = int.from_bytes(xxhash.xxh64_digest(row[1], 42), signed=True)
        return row[0] is None, row[0], digest

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results[doc_id, text] = doc_id, len(text), spans, retained_bytes
    return sorted(map(results.get, rows), key=repr)


def run_dedup(spark, rows: list[tuple], *options) -> list[tuple]:
    results = remove_repeats(make_documents_df(spark, rows), *options).collect()
    return sorted(
        ((r.doc_id, r.n_bytes, [*map(tuple, r.spans)], r.kept) for r in results),
        key=repr,
    )


def generate_overlapping_docs(seed: int, n_texts: int) -> list[tuple]:
    """Generate documents mixing shared substrings near the length threshold, repeats and NUL bytes."""
    rng = random.Random(seed)
    texts = [generate_text(seed, 300)]
    for i in range(n_texts):
        fragments = [
            generate_text(i, 10),
            rng.choice(["\0", "é", "ab", "x"]) * rng.randrange(120),
        ]
        for source in rng.choices(texts, k=4):
            start = rng.randrange(len(source))
            fragments.append(
                source[start : start + rng.choice([30, 99, 100, 101, 170, 400])]
            )
        texts.append("".join(rng.sample(fragments, len(fragments))))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**63, 2**64 - 1]), min_size=3, max_size=3)
    )
)
def test_multikey_quicksort_sorts_by_bytes(rows):
    strings = np.array(rows, ">u8").reshape(-1, 3).view("V24").ravel()
    assert [rows[n] for n in multikey_order(strings)] == sorted(rows)


def test_each_substring_maps_to_one_suffix_regardless_of_batching():
    texts = ["short", generate_text(1, 30_000), "", "x" * 300, generate_text(2, 40)]
    batch = pa.record_batch({"doc_id": range(5), "text_hash": [0] * 5, "text": texts})
    layout = SuffixLayout(100)
    batch_bytes = b"".join(part.tobytes() for part in layout.suffixes(batch))
    per_row_bytes = (
        part.tobytes() for n in range(5) for part in layout.suffixes(batch[n : n + 1])
    )
    assert batch_bytes == b"".join(per_row_bytes)
    suffixes = np.frombuffer(batch_bytes, layout.record)
    n_substrings = sum(max(len(text) - 99, 0) for text in texts)
    assert (suffixes["farthest"] - suffixes["nearest"] + 1).sum() == n_substrings
    assert len(suffixes) < n_substrings / 30


@pytest.mark.parametrize(
    ("length", "buckets"),
    [
        (100, BucketConfig()),
        (100, BucketConfig(100, 12)),
        (100, BucketConfig(40, 1)),
        (23, BucketConfig(3000)),
        (1, BucketConfig(9000)),
    ],
    ids=str,
)
def test_deduplicates_shared_substrings_across_bucket_configs(spark, length, buckets):
    rows = generate_overlapping_docs(length, 120)
    assert run_dedup(spark, rows, length, buckets) == reference_dedup(rows, length)


def test_deduplicates_passage_in_every_document_without_bucket_skew(spark):
    passage = generate_text(0, 30)[:130]
    buckets = BucketConfig(256)
    layout = SuffixLayout(100)
    rows = [
        (n, passage if n % 2 else f"{generate_text(n, 3)}{passage}{n}")
        for n in range(1500)
    ]
    assert run_dedup(spark, rows, 100, buckets) == reference_dedup(rows)

    texts_df = select_ids_and_texts(make_documents_df(spark, rows)).select(
        "*", text_hash()
    )
    splitters = layout.from_bytes(
        suffix_dedup._sample_splitters(texts_df, layout, buckets).outer
    )
    (suffixes,) = suffix_dedup._suffix_batches(texts_df.toArrow().to_batches(), layout)
    assert (
        np.bincount(np.searchsorted(as_keys(splitters), as_keys(suffixes))).max()
        < 2 * 256
    )


def test_collects_only_outer_splitters_to_driver(spark):
    texts_df = select_ids_and_texts(
        make_documents_df(spark, generate_overlapping_docs(1, 120))
    ).select("*", text_hash())
    splitters = suffix_dedup._sample_splitters(
        texts_df, SuffixLayout(100), BucketConfig(10, 4)
    )
    assert len(splitters.outer) == 5 and splitters.inner.count() > 100


def test_small_parcels_round_trip_and_compress_better_with_dictionary():
    layout = SuffixLayout(100)
    batch = pa.record_batch(
        {"doc_id": [1], "text_hash": [0], "text": [generate_text(1, 200_000)]}
    )
    (suffixes,) = suffix_dedup._suffix_batches([batch], layout)
    sample = [row.tobytes() for row in suffixes[:4000]]
    held_out = suffixes[4000:]
    splitters = layout.from_bytes(sorted(sample))
    compressed_sizes = []
    for codec in (ParcelCodec.trained(sample[:10]), ParcelCodec.trained(sample)):
        parcels = codec.parcels(held_out, splitters).values()
        decoded = layout.from_bytes(codec.unpacked(parcels))
        assert np.array_equal(np.sort(as_keys(decoded)), np.sort(as_keys(held_out)))
        compressed_sizes.append(sum(map(len, parcels)))
    assert compressed_sizes[1] < 0.9 * compressed_sizes[0]


@pytest.mark.parametrize(
    "buckets", [BucketConfig(4000), BucketConfig(4000, 3)], ids=str
)
def test_edge_case_rows_match_reference(spark, buckets):
    text = generate_text(5, 80)
    extra_rows = [
        (20, text),
        (20, text),
        (20, f"a {text}"),
        (None, text),
        (-(2**63), text[:150]),
    ]
    rows = [*EDGE_CASE_DOCS, *extra_rows]
    assert run_dedup(spark, rows, 100, buckets) == reference_dedup(rows)


def test_partial_utf8_character_is_retained_in_bytes_but_dropped_from_text(spark):
    shared_prefix = generate_text(3, 40)[:120]
    result_df = remove_repeats(
        make_documents_df(
            spark, [(1, f"{shared_prefix}é!"), (None, f"{shared_prefix}è?")]
        )
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept", "text")[1] == (
        None,
        "è?".encode()[1:],
        "?",
    )


def test_sample_dedup_matches_reference(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_dedup(sample_rows)
    ]
    assert collect_sorted_tuples(queries.removed_repeats(spark, sample_dir)) == sorted(
        expected
    )
    assert any(row[2] for row in expected)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).collect() == []
