"""Tests that sequence packing keeps each token exactly once and follows first-fit decreasing."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from hirelens.llm import queries
from hirelens.llm.corpus import PACKING_TOKENIZER
from hirelens.llm.packing import first_fit, pack_documents
from hirelens.llm.tokenizing import tokenizer_file
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    checksum,
    plain_ids,
    generate_text,
)


def run_packing(docs, **options):
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), 2, **options)


def reference_chunks(rows: list[tuple], capacity: int) -> Counter:
    encoded = [
        (doc_id, [*plain_ids(PACKING_TOKENIZER, text), 2]) for doc_id, text in rows
    ]
    return Counter(
        (doc_id, start, len(ids), checksum(ids[start : start + capacity]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )


@given(st.lists(st.integers(1, 20), min_size=1))
def test_first_fit_matches_linear_scan(lengths):
    free_space, expected = [20] * len(lengths), []
    for length in lengths:
        expected.append(
            next(bin_id for bin_id, free in enumerate(free_space) if free >= length)
        )
        free_space[expected[-1]] -= length
    assert first_fit(lengths, 20) == expected


def test_packs_entire_sample_with_little_padding(spark, sample_dir, sample_rows):
    pieces = queries.packed_sequence_pieces(spark, sample_dir).collect()
    actual = Counter((p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces)
    assert actual == reference_chunks(sample_rows, 4096)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, size = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets and size <= 4096
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(sequences)


def test_packs_edge_cases_across_many_groups(awkward_docs):
    sequences = run_packing(
        awkward_docs, capacity=100, pad_id=9, group_bytes=50_000
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    actual = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert ids[row.n_tokens :] == [9] * padding
        for p in row.pieces:
            actual[
                p.doc_id, p.start, p.doc_tokens, checksum(ids[p.offset :][: p.length])
            ] += 1
    assert actual == reference_chunks(EDGE_CASE_DOCS, 100)


def test_packing_duplicate_texts_is_balanced_and_order_independent(spark):
    rows = [(n, generate_text(n % 2, 40)) for n in range(1500)]
    forward_df = run_packing(make_documents_df(spark, rows), group_bytes=80_000)
    reversed_df = run_packing(
        make_documents_df(spark, rows[::-1], partitions=1), group_bytes=80_000
    )
    sequences = collect_sorted_tuples(forward_df, "sequence_id", "pieces")
    assert sequences == collect_sorted_tuples(reversed_df, "sequence_id", "pieces")
    group_sizes = Counter(
        sequence_id >> 32 for sequence_id, pieces in sequences for _ in pieces
    )
    assert len(group_sizes) > 3 and max(group_sizes.values()) < 1.4 * min(
        group_sizes.values()
    )


def test_identical_rows_do_not_skew_group_sizes(spark):
    docs = make_documents_df(spark, [(7, generate_text(1, 40))] * 1500)
    sequences = run_packing(docs, group_bytes=80_000).collect()
    group_sizes = Counter(
        row.sequence_id >> 32 for row in sequences for _ in row.pieces
    )
    assert len(group_sizes) > 3 and max(group_sizes.values()) < 1.4 * min(
        group_sizes.values()
    )


def test_handles_empty_corpus(no_docs):
    assert run_packing(no_docs).count() == 0
