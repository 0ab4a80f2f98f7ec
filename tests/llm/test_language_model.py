"""Tests that scores from the sharded tries match a dictionary-based reference model."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm import queries
from hirelens.llm.elias_fano import EliasFano, PackedIntegers
from hirelens.llm.language_model import (
    QUANTISATION_STEPS,
    SMOOTHING_STRENGTHS,
    NgramModel,
)
from hirelens.llm.ngram_parcels import ShardRouting
from hirelens.llm.ngram_trie import NgramTrie
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    is_held_out,
    reference_words,
    generate_text,
)


class ReferenceModel:
    def __init__(self, texts: list[str | None], strengths: tuple[float, ...]):
        self.strengths = strengths
        self.ngrams = Counter()
        self.contexts = Counter()
        for ngram in (ngram for text in texts for ngram in self.ngrams_of(text)):
            self.ngrams.update(ngram[start:] for start in range(len(ngram)))
            self.contexts.update(ngram[start:-1] for start in range(len(ngram)))
        self.total = (
            self.contexts[()] + sum(len(ngram) == 1 for ngram in self.ngrams) + 1
        )

    def ngrams_of(self, text: str | None) -> list[tuple]:
        tokens = [*[" start"] * len(self.strengths), *reference_words(text), " end"]
        return list(
            zip(*(tokens[offset:] for offset in range(len(self.strengths) + 1)))
        )

    def figures(self, ngram: tuple) -> tuple:
        mass = unigram_prob = (self.ngrams[ngram[-1:]] + 1) / self.total
        norm = 1
        for order, strength in enumerate(self.strengths, start=2):
            mass += self.ngrams[ngram[-order:]] / strength
            norm += self.contexts[ngram[-order:-1]] / strength
        quantised_score = round(math.log10(mass) * QUANTISATION_STEPS) - round(
            math.log10(norm) * QUANTISATION_STEPS
        )
        return (
            1,
            ngram[-1:] in self.ngrams,
            math.log10(unigram_prob),
            quantised_score / QUANTISATION_STEPS,
        )

    def check(self, actual: list, input_rows: list[tuple]) -> None:
        expected = defaultdict(list)
        for doc_id, text in input_rows:
            expected[doc_id] += map(self.figures, self.ngrams_of(text))
        assert len(actual) == len(expected)
        for row in actual:
            metrics = [row.n_tokens, row.n_known, row.base_score, row.score]
            assert metrics == pytest.approx(
                list(map(sum, zip(*expected[row.doc_id]))), rel=1e-9
            )
            assert row.train_tokens == self.contexts[()]


@given(st.lists(st.integers(-(2**54), 2**54), min_size=1))
def test_packed_integers_round_trip(values):
    assert (
        PackedIntegers.of(np.array(values))[np.arange(len(values))].tolist() == values
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=400),
    st.sampled_from([1, 7, 2**30]),
)
def test_elias_fano_indexing_and_search_match_numpy(values, scale):
    values = np.sort(values) * scale
    sequence = EliasFano.of(values)
    assert (sequence[np.arange(len(values))] == values).all()
    targets = np.concatenate(
        [values, values + 1, np.maximum(values - 1, 0), [0, 2**50]]
    )
    indices, is_equal = sequence.successor(targets)
    assert (indices == np.searchsorted(values, targets)).all()
    assert (is_equal == np.isin(targets, values)).all()


def test_saved_trie_is_compact_and_memory_mapped(tmp_path):
    ngrams = np.random.default_rng(0).integers(0, 200, (3, 100_000))
    trie = NgramTrie()
    *_, (_, expected_nodes) = trie.build(ngrams)
    trie.save(str(tmp_path / "trie"))
    assert (tmp_path / "trie").stat().st_size < 2 * 100_000
    mapped_trie = NgramTrie.open(str(tmp_path / "trie"))
    assert not any(
        section.flags.owndata or section.flags.writeable
        for section in mapped_trie.sections.values()
    )
    *_, (nodes, paths) = mapped_trie.walk(ngrams)
    assert (nodes[paths] == expected_nodes).all()


def test_sample_scores_match_reference_and_beat_unigram_baseline(
    spark, sample_dir, sample_rows
):
    actual = queries.language_model_scores(spark, sample_dir).collect()
    train_texts = [text for doc_id, text in sample_rows if not is_held_out(doc_id, 7)]
    ReferenceModel(train_texts, SMOOTHING_STRENGTHS).check(actual, sample_rows)
    assert all(row.held_out == is_held_out(row.doc_id, 7) for row in actual)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


@pytest.mark.parametrize("strengths", [(5.0,), (5.0, 3.0), (20.0, 10.0, 4.0)])
def test_scores_edge_cases_with_many_shards_and_few_frequent_words(
    spark, tmp_path, strengths
):
    train_rows = [*EDGE_CASE_DOCS, (20, "a hot pair " * 9000)]
    eval_rows = [
        *EDGE_CASE_DOCS,
        (20, "a hot pair never seen"),
        (21, generate_text(2, 3000, vocabulary=10**6)),
    ]
    model = NgramModel(spark, str(tmp_path / "a model"))
    model.fit(
        make_documents_df(spark, train_rows),
        strengths,
        shard_tokens=12_000,
        frequent_words=30,
    )
    actual = (
        NgramModel(spark, model.path)
        .score(make_documents_df(spark, eval_rows))
        .collect()
    )
    ReferenceModel([text for _, text in train_rows], strengths).check(actual, eval_rows)


def test_scores_match_reference_when_shards_share_routes(spark, tmp_path, awkward_docs):
    model = NgramModel(spark, str(tmp_path), min_routes=2).fit(
        awkward_docs, shard_tokens=2000
    )
    assert len(list(tmp_path.glob("tries-*/*.arrow"))) > 25
    assert len(spark.read.parquet(f"{tmp_path}/shards").inputFiles()) == 5
    reference = ReferenceModel(
        [text for _, text in EDGE_CASE_DOCS], SMOOTHING_STRENGTHS
    )
    reference.check(model.score(awkward_docs).collect(), EDGE_CASE_DOCS)


@pytest.mark.parametrize(
    ("shards", "parcels"), [(45, 45), (90_000, 1024), (9_000_000, 3000)]
)
def test_batches_per_chunk_grow_sublinearly_with_shard_count(shards, parcels):
    routing = ShardRouting(
        np.zeros(1, int), np.zeros(1, int), pd.Series(), shards, spread_above=1
    )
    ngrams = np.random.default_rng(0).integers(-(2**62), 0, (3, 100_000))
    assert len(routing.parcels(ngrams, np.ones(100_000, int))["shard"]) == parcels


def test_hot_bigram_does_not_skew_shard_sizes(spark, tmp_path):
    train_rows = [
        (n, " ".join(f"w{n}x{k} hot pair" for k in range(500))) for n in range(40)
    ]
    train_rows += [(99, "a hot pair in a text of its own")]
    docs = make_documents_df(spark, train_rows[:-1]).union(
        make_documents_df(spark, train_rows[-1:])
    )
    model = NgramModel(spark, str(tmp_path)).fit(
        docs, shard_tokens=2000, frequent_words=30
    )
    shard_sizes = sorted(
        path.stat().st_size for path in tmp_path.glob("tries-*/*.arrow")
    )
    assert len(shard_sizes) > 25 and shard_sizes[-1] < 1.5 * shard_sizes[0]
    eval_rows = [
        *train_rows[:2],
        (100, " ".join(f"new{k} hot pair" for k in range(100))),
    ]
    reference = ReferenceModel([text for _, text in train_rows], SMOOTHING_STRENGTHS)
    reference.check(
        model.score(make_documents_df(spark, eval_rows)).collect(), eval_rows
    )


def test_scoring_handles_empty_shards(spark, awkward_docs, tmp_path):
    model = NgramModel(spark, str(tmp_path))
    model.fit(make_documents_df(spark, [(1, "a " * 99)]), shard_tokens=8)
    ReferenceModel(["a " * 99], SMOOTHING_STRENGTHS).check(
        model.score(awkward_docs).collect(), EDGE_CASE_DOCS
    )


def test_probabilities_sum_to_one_in_every_context():
    texts = [generate_text(seed, 50, vocabulary=12) for seed in range(30)]
    model = ReferenceModel(texts, (5.0, 3.0))
    words = sorted(set(" ".join(texts).split()))
    contexts = [
        (" start", " start"),
        (" start", words[0]),
        ("new", words[1]),
        ("new", "new"),
    ]
    for context in [*contexts, tuple(random.Random(0).sample(words, 2))]:
        scores = [
            model.figures((*context, word))[-1] for word in [*words, " end", "unknown"]
        ]
        assert sum(10**score for score in scores) == pytest.approx(1, abs=0.02)


def test_handles_empty_tables(spark, no_docs, awkward_docs, tmp_path):
    model = NgramModel(spark, str(tmp_path)).fit(no_docs)
    assert model.score(no_docs).count() == 0
    ReferenceModel([], SMOOTHING_STRENGTHS).check(
        model.score(awkward_docs).collect(), EDGE_CASE_DOCS
    )
