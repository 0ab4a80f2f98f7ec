"""Tests that removing loops or duplicate passages changes only the affected texts."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from hirelens.llm.periodic_runs import without_loops
from hirelens.llm.suffix_dedup import without_repeats
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text
from tests.llm.test_periodic_runs import generate_nested_loops, reference_runs


def make_corpus_df(spark, rows: list[tuple]):
    conflicting_columns = {
        name: F.lit("extra") for name in ("row", "runs", "spans", "a.b")
    }
    return make_documents_df(spark, rows).withColumns(conflicting_columns)


def assert_same_corpus(actual_df, expected_df) -> None:
    assert actual_df.dtypes == expected_df.dtypes
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def reference_remove_loops(text: str | None) -> str | None:
    if text is None:
        return None
    runs = reference_runs(text.encode().split())
    drop_indices = {
        n
        for start, period, length in runs
        for n in range(start + period, start + length)
    }
    tokens = re.findall(r"\s*\S+|\s+", text, re.ASCII)
    return "".join(token for n, token in enumerate(tokens) if n not in drop_indices)


def test_removes_loops_and_preserves_whitespace(spark):
    rng = random.Random(2)
    loops = (generate_nested_loops(rng, n % 4) for n in range(80))
    texts = [
        "".join(word + rng.choice([" ", "\n", "\t \r\n"]) for word in words)
        for words in loops
    ]
    looped_text = "  Título\n\n" + "la lá\n" * 5 + "\nEnd "
    rows = [
        *EDGE_CASE_DOCS,
        *enumerate(texts, start=100),
        (20, looped_text),
        (20, looped_text),
        (None, looped_text),
    ]
    expected = [(doc_id, reference_remove_loops(text)) for doc_id, text in rows]
    assert expected[-1] == (None, "  Título\n\nla lá\n\nEnd ")
    assert_same_corpus(
        without_loops(make_corpus_df(spark, rows)), make_corpus_df(spark, expected)
    )


def test_removes_duplicate_passages_and_preserves_other_rows(spark):
    passage = generate_text(7, 60)
    clean_rows = [*EDGE_CASE_DOCS[:-1], (20, f"First:{passage}.")]
    duplicate_rows = [
        (21, f"Again\n{passage}\nand on"),
        (21, f"Again\n{passage}\nand on"),
        (None, passage),
    ]
    actual_df = without_repeats(make_corpus_df(spark, clean_rows + duplicate_rows))
    expected = [
        *clean_rows,
        (21, "Again\n\nand on"),
        (21, "Again\n\nand on"),
        (None, ""),
    ]
    assert_same_corpus(actual_df, make_corpus_df(spark, expected))


def test_handles_empty_corpus(no_docs):
    for clean in (without_loops, without_repeats):
        assert_same_corpus(clean(no_docs), no_docs)
