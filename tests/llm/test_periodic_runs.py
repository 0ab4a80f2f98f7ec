"""Check run detection and collapsing against a brute-force search over all periods and positions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import periodic_runs
from hirelens.llm.periodic_runs import RunRule, collapse_runs, find_runs, z_function
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, generate_text


def reference_runs(
    words: list, rule: RunRule = RunRule()
) -> list[tuple[int, int, int]]:
    """Return the (start, period, length) of every periodic run."""
    word_ids = np.array([*map({word: n for n, word in enumerate(words)}.get, words)])
    periods = {}
    for period in range(1, len(words) // rule.min_exponent + 1):
        edges = np.flatnonzero(
            np.diff(np.pad(word_ids[:-period] == word_ids[period:], 1))
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(rule.min_length, rule.min_exponent * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        (start, period, length) for (start, length), period in periods.items()
    )


def reference_collapse(words: list[bytes], runs: list[tuple]) -> str:
    dropped = {
        n
        for start, period, length in runs
        for n in range(start + period, start + length)
    }
    return b" ".join(word for n, word in enumerate(words) if n not in dropped).decode()


def generate_nested_loops(rng: random.Random, depth: int) -> list[str]:
    """Generate nested repetitions over a three-word vocabulary, each truncated at random."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = generate_nested_loops(rng, depth - 1) + rng.choices(
        "abc", k=rng.randint(0, 2)
    )
    return (pattern * 6)[
        : rng.randint(len(pattern), 6 * len(pattern))
    ] + generate_nested_loops(rng, depth - 1)


def assert_collapse_matches_reference(
    spark, rows: list[tuple], rule: RunRule = RunRule()
) -> int:
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = reference_runs(words, rule)
        expected.append((doc_id, runs, reference_collapse(words, runs)))
    actual = collapse_runs(make_documents_df(spark, rows), rule).collect()
    actual = [(row.doc_id, [*map(tuple, row.runs)], row.text) for row in actual]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return sum(len(runs) for _, runs, _ in expected)


def test_z_function_returns_prefix_match_lengths():
    assert z_function(list("aabxaabaa"), 9) == [9, 1, 0, 0, 3, 1, 0, 2, 1]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(40, 3)], ids=str)
def test_collapses_nested_and_overlapping_runs(spark, rule):
    rng = random.Random(1)
    texts = [generate_nested_loops(rng, n % 5) for n in range(250)]
    texts += [rng.choices("ab", k=n) for n in range(150)]
    assert (
        assert_collapse_matches_reference(
            spark, list(enumerate(map(" ".join, texts))), rule
        )
        > 200
    )


def test_min_run_length_boundary_across_periods(spark):
    rows = []
    for period in [*range(1, 35), 63, 64, 65, 1023, 1024]:
        run_words = [f"w{n % period}" for n in range(max(6, 4 * period))]
        for prefix_length in (0, 1, period, 3 * period - 1):
            prefix = [f"other{n}" for n in range(prefix_length)]
            rows += [
                (len(rows) + offset, " ".join(prefix + run_words[offset:]))
                for offset in (0, 1)
            ]
    assert assert_collapse_matches_reference(spark, rows) == len(rows) / 2


def test_edge_case_rows_match_reference(spark):
    repeated_text = "Go\xa0on go\x0bon\r\n" * 9
    extra_rows = [
        (20, repeated_text),
        (20, repeated_text),
        (20, "ho " * 6),
        (None, repeated_text),
        (21, "a A " * 3),
    ]
    assert assert_collapse_matches_reference(spark, [*EDGE_CASE_DOCS, *extra_rows]) >= 4


def test_merges_long_run_from_tiles_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = make_documents_df(spark, [(1, f"start {'ha ho hi ' * 20_000} end")])
    assert collect_sorted_tuples(find_runs(docs), "start", "length", "period") == [
        (1, 60_000, 3)
    ]


def test_non_repetitive_text_shuffles_few_tiles(spark):
    batch = (
        make_documents_df(spark, [(1, generate_text(1, 50_000))])
        .toArrow()
        .to_batches()[0]
    )
    tiles = periodic_runs._build_tiles(batch, RunRule())
    assert sum(len(columns["words"].values) for columns in tiles) < 50_000


@pytest.mark.parametrize("period", [1, 2, 3, 7, 50])
def test_long_run_is_shuffled_in_few_tiles_not_once_per_period_range(period):
    text = " ".join(f"w{n % period}" for n in range(50_000))
    batch = pa.RecordBatch.from_pylist([{"doc_id": 1, "text_hash": 1, "text": text}])
    tiles = pa.concat_arrays(
        [tile["words"] for tile in periodic_runs._build_tiles(batch, RunRule())]
    )
    assert 10 < len(tiles) < 30
    assert len(tiles.values) < 2.5 * 50_000


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(40, 3)], ids=str)
def test_collapses_long_runs_interrupted_by_single_words(spark, rule):
    rng, rows = random.Random(2), []
    for period in range(1, 25):
        words = (rng.choices("abc", k=period) * 5000)[:5000]
        for position in [4084 + period, *rng.sample(range(5000), 8)]:
            words[position] = rng.choice("abc")
        rows.append((period, " ".join(words)))
    assert assert_collapse_matches_reference(spark, rows, rule) > 100


def test_empty_input_returns_no_rows(no_docs):
    assert collapse_runs(no_docs).collect() == []


def test_rule_rejects_min_exponent_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunRule(min_exponent=1)
