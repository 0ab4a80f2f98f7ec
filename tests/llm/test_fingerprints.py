"""Tests that fingerprints depend only on the paragraph multiset and update exactly after edits."""

from collections import Counter

import pytest

from hirelens.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text

PARAGRAPHS = [" ".join(generate_text(seed, 30).split()) for seed in range(20_000)]


def join_paragraphs(start: int, stop: int) -> str:
    return "\n".join(PARAGRAPHS[start:stop])


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\r\na\n\n",
        "a\nb\nb",
        "a\na\nb",
        "ab",
        "a b",
        "A\nb",
        "a",
        "a\na",
    ]
    texts += ["junk\n" * 2**16, "junk\n" * 2**17]
    texts += [text for _, text in EDGE_CASE_DOCS] + [
        join_paragraphs(0, 20_000),
        "\n".join(PARAGRAPHS[::-1]),
    ]
    fingerprints = dict(
        fingerprint_documents(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    )
    multisets = [
        Counter(filter(None, (text or "").encode().splitlines())) for text in texts
    ]
    for i in fingerprints:
        for j in fingerprints:
            assert (fingerprints[i] == fingerprints[j]) == (
                multisets[i] == multisets[j]
            )


def test_fingerprints_all_edge_cases_with_zeros_for_empty_texts(awkward_docs, no_docs):
    actual = fingerprint_documents(awkward_docs).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert {row.doc_id for row in actual if not any(row.fingerprint)} == {1, 2, None}
    assert fingerprint_documents(no_docs).collect() == []


def test_incremental_update_matches_recomputed_fingerprint(spark):
    edits = [
        (
            join_paragraphs(0, 9000),
            join_paragraphs(0, 8500),
            join_paragraphs(9000, 9100),
            join_paragraphs(8500, 9100),
        ),
        ("a\na\nb", "a", None, "b\na"),
        (None, None, "new", "new"),
        ("gone", "gone", "", None),
    ]
    edits_df = spark.createDataFrame(
        edits, "old string, deleted string, inserted string, new string"
    )
    is_equal = update_fingerprint(
        fingerprint("old"), "deleted", "inserted"
    ) == fingerprint("new")
    assert collect_sorted_tuples(edits_df.select(is_equal.alias("same"))) == [
        (True,)
    ] * len(edits)


def test_similarity_estimates_text_overlap_at_any_length(spark):
    pairs = [
        (
            shared / size,
            join_paragraphs(0, size),
            join_paragraphs(size - shared, 2 * size - shared),
        )
        for size in (8, 8000)
        for shared in range(0, size + 1, size // 4)
    ]
    exact_cases = [(1.0, None, ""), (0.0, "", "text")]
    pairs_df = spark.createDataFrame(
        pairs + exact_cases, "share double, a string, b string"
    )
    results = pairs_df.select(
        "share", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    assert all(
        estimate == pytest.approx(overlap, abs=0.22) for overlap, estimate in results
    )
    assert all(overlap == estimate for overlap, estimate in results[-3:])


@pytest.mark.parametrize("n_words", [40, 50_000])
def test_similarity_estimates_overlap_within_edited_paragraph(spark, n_words):
    original, unrelated = (
        " ".join(generate_text(seed, n_words).split()) for seed in (1, 2)
    )
    quarter = len(original) // 4
    edits = [
        (0.75, original[:-quarter] + unrelated[:quarter]),
        (0.75, unrelated[:quarter] + original[quarter:]),
        (0.5, original[:quarter] + unrelated[: 2 * quarter] + original[-quarter:]),
        (0.0, unrelated),
    ]
    pairs_df = spark.createDataFrame(
        [(*e, original) for e in edits], "share double, a string, b string"
    )
    results = pairs_df.select(
        "share", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    ).collect()
    assert all(
        estimate == pytest.approx(overlap, abs=0.22) for overlap, estimate in results
    )
