"""Check exact nearest-neighbour search and k-NN toxicity classification of held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import queries
from hirelens.llm.block_max import BlockMaxIndex, SparseRows
from hirelens.llm.corpus import read_table
from hirelens.llm.tf_idf import EMPHASIS
from hirelens.llm.toxicity import ToxicityModel
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    make_documents_df,
    is_held_out,
    generate_text,
)

# Made-up words that stand in for real insults.
INSULTS = ["grumblewort", "snarkle", "fribbet"]


def insulting(seed: int) -> str:
    return f"{generate_text(seed, 40)} {INSULTS[seed % 3].upper()}, {INSULTS[seed // 3 % 3]}!"


def classify_text(model: ToxicityModel, text: str) -> dict:
    return model.judge(pa.array([text]))[0].as_py()


def make_labels_df(spark, rows: list[tuple]):
    schema = "doc_id long, toxic int, text string"
    return spark.createDataFrame([(*row, "extra") for row in rows], schema)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, insulting(n) if n % 5 == 0 else generate_text(n, 40))
        for n in range(100, 400)
    ]
    edge_case_labels = [(None, 1), (1, 0), (2, None), (9, 0), (9, 0), (10, 0), (999, 1)]
    labels = make_labels_df(
        spark, [*edge_case_labels, *((n, int(n % 5 == 0)) for n, _ in rows)]
    )
    return ToxicityModel.fit(
        make_documents_df(spark, [*rows, *EDGE_CASE_DOCS]), labels, max_examples=250
    )


@pytest.mark.parametrize("block_size", [1, 8, 64])
def test_index_matches_brute_force_and_breaks_ties_by_row_index(block_size):
    rng = np.random.default_rng(block_size)
    dense = rng.integers(1, 4, (400, 30)) * (
        rng.random((400, 30)) < 1 / np.arange(1, 31)
    )

    def to_sparse(rows: np.ndarray) -> SparseRows:
        return SparseRows(len(rows), *np.nonzero(rows), rows[rows > 0].astype(float))

    index = BlockMaxIndex(
        to_sparse(dense[:300]), 30, rng.permutation(300) // block_size
    )
    neighbours = index.nearest(to_sparse(dense[250:]), 10)
    for query_index, row in enumerate(dense[250:]):
        dot_products = dense[:300] @ row
        top_k = np.argsort(-dot_products, kind="stable")[:10]
        assert (
            neighbours.columns[neighbours.rows == query_index].tolist()
            == top_k.tolist()
        )
        assert (
            neighbours.values[neighbours.rows == query_index].tolist()
            == dot_products[top_k].tolist()
        )


def test_neighbours_cosines_and_votes_match_brute_force(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(docs, labels)
    label_by_id = dict(collect_sorted_tuples(labels, "doc_id", "toxic"))
    predictive_terms = set(model.space.telling)

    def to_term(word: str) -> str:
        forms = [word, *(f"{word[:n]}-" for n in range(len(word) - 1, 0, -1))]
        return next((form for form in forms if form in predictive_terms), word)

    text_by_id = dict(collect_sorted_tuples(docs, "doc_id", "text"))
    terms_by_id = {
        n: [to_term(w) for w in re.findall(r"\w+", text.casefold())]
        for n, text in text_by_id.items()
    }
    example_ids = sorted(
        {text_by_id[n]: n for n in sorted(label_by_id, reverse=True)}.values()
    )
    vocabulary = predictive_terms.union(*(terms_by_id[n] for n in example_ids))
    doc_freqs = Counter(
        word
        for words in terms_by_id.values()
        for word in vocabulary.intersection(words)
    )

    def vectorize(words: list[str]) -> dict[str, float]:
        weights = {}
        for word, n in Counter(words).items():
            idf = 1 + math.log((len(terms_by_id) + 1) / (doc_freqs.get(word, 1) + 1))
            weights[word] = (
                (1 + math.log(n)) * idf * (EMPHASIS if word in predictive_terms else 1)
            )
        norm = math.hypot(*weights.values())
        return {word: weight / norm for word, weight in weights.items()}

    example_vectors = {n: vectorize(terms_by_id[n]) for n in example_ids}

    def compute_knn_vote(words: list[str]) -> tuple[float, list[tuple]]:
        query = vectorize(words)
        cosines = (
            (n, sum(query[w] * e[w] for w in query.keys() & e))
            for n, e in example_vectors.items()
        )
        nearest = sorted(
            ((n, c) for n, c in cosines if c), key=lambda neighbour: -neighbour[1]
        )[:30]
        weights = {n: cosine / (1.05 - cosine) for n, cosine in nearest}
        return (
            sum(w * label_by_id[n] for n, w in weights.items())
            / (sum(weights.values()) or 1),
            nearest,
        )

    assert model.example_ids.tolist() == example_ids
    scored_rows = model.score(docs).collect()
    for row in scored_rows[::5]:
        words = terms_by_id[row.doc_id]
        starts = [*range(0, len(words) - 128, 64), max(len(words) - 128, 0)]
        passages = [
            words[n : n + 128]
            for n in starts
            if predictive_terms.intersection(words[n : n + 128])
        ]
        vote, nearest = max(
            map(compute_knn_vote, [words, *passages]), key=lambda result: result[0]
        )
        assert row.vote == pytest.approx(vote)
        assert [neighbour.example_id for neighbour in row.evidence] == [
            n for n, _ in nearest[:3]
        ]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            [c for _, c in nearest[:3]]
        )
    assert len({tuple(row.evidence) for row in scored_rows}) > 0.9 * len(scored_rows)


def test_held_out_precision_recall_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    label_by_id = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic").collect()
    )
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == read_table(spark, data_dir, "documents").count()
    assert all(row.held_out == is_held_out(row.doc_id, 4) for row in scored_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    labelled_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in label_by_id
    ]
    eval_rows = [
        (row.score, row.predicted, label_by_id[row.doc_id]) for row in labelled_rows
    ]
    scores, predicted, labels = np.array(eval_rows).T
    assert labels[predicted == 1].mean() > 0.9 and predicted[labels == 1].mean() > 0.9
    assert (
        abs(scores.mean() - labels.mean()) < 0.01
        and np.mean((scores - labels) ** 2) < 0.015
    )


def test_evidence_lists_toxic_examples_and_predictive_terms(spark, model):
    assert len(model.example_ids) <= 250
    docs = make_documents_df(spark, [(1, insulting(1)), (2, generate_text(1, 40))])
    toxic, clean = model.score(docs).collect()
    assert toxic.score > 0.9 and clean.score < 0.05
    assert toxic.words == ["grumblewort", "snarkle"]
    assert all(
        neighbour.example_id % 5 == 0 and neighbour.toxic
        for neighbour in toxic.evidence
    )
    assert 0 < clean.evidence[0].cosine < toxic.evidence[0].cosine < 1


@pytest.mark.parametrize(("before", "after"), [(0, 5000), (2519, 2500), (50_000, 0)])
def test_detects_toxic_passage_in_long_clean_text(model, before, after):
    result = classify_text(
        model, f"{generate_text(2, before)} {insulting(1)} {generate_text(3, after)}"
    )
    assert result["score"] > 0.9
    assert all(neighbour["toxic"] for neighbour in result["evidence"])
    assert (
        classify_text(model, f"{generate_text(2, before)} {generate_text(3, after)}")[
            "score"
        ]
        < 0.05
    )


def test_label_ties_resolve_to_toxic_and_index_respects_byte_limit(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "too long")]
    )
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, 1), (4, 0), (5, 0), (6, 0)]
    )
    model = ToxicityModel.fit(docs, labels, max_indexed_bytes=2)
    assert dict(zip(model.example_ids, model.toxic)) == {1: 1, 2: 1, 4: 0, 5: 0}


def test_matches_unseen_insult_inflection_by_stem(spark):
    def generate_inflected_text(n: int) -> str:
        return f"{generate_text(n, 40)} blorvat{generate_text(n, 1, 10**9)}{n}"

    text_generators = [
        insulting,
        generate_inflected_text,
        *[lambda n: generate_text(n, 40)] * 8,
    ]
    docs = make_documents_df(
        spark, [(n, text_generators[n % 10](n)) for n in range(200)]
    )
    model = ToxicityModel.fit(
        docs, make_labels_df(spark, [(n, int(n % 10 < 2)) for n in range(200)])
    )
    assert classify_text(model, generate_inflected_text(999))["words"] == ["blorvat-"]
    assert classify_text(model, generate_inflected_text(999))["score"] > 0.9
    # An insult that is predictive as a whole word must not flag other words with the same prefix.
    assert classify_text(model, f"{generate_text(999, 40)} grumbled")["score"] < 0.05


def test_edge_case_rows_are_scored_and_retained(spark, model, awkward_docs):
    scored_rows = model.score(awkward_docs).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    clean_df = model.keep_clean(
        make_documents_df(spark, [*EDGE_CASE_DOCS, (9, insulting(4))]), 0.3
    )
    assert clean_df.columns == awkward_docs.columns
    assert Counter(collect_sorted_tuples(clean_df, "doc_id", "text")) == Counter(
        EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("labels", [[], [(4, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, awkward_docs, labels):
    model = ToxicityModel.fit(awkward_docs, make_labels_df(spark, labels))
    assert set(collect_sorted_tuples(model.score(awkward_docs), "score")) == {(0.0,)}


def test_empty_corpus_returns_no_rows(spark, no_docs):
    assert (
        ToxicityModel.fit(no_docs, make_labels_df(spark, [(1, 1)]))
        .score(no_docs)
        .count()
        == 0
    )
