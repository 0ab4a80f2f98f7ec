"""Tests for language identification on held-out documents and edge cases."""

import math
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from hirelens.llm import queries
from hirelens.llm.corpus import held_out, read_table
from hirelens.llm.language_id import CharacterNgrams, LanguageIdentifier
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_DOCS, make_documents_df, is_held_out

# Synthetic training sentences.
TRAINING_DOCS = [
    (1, "the weather is warm and the children play with their friends", "en"),
    (2, "das Wetter ist schön und die Kinder spielen mit ihren Freunden", "de"),
    (3, "погода тёплая и дети играют со своими друзьями", "ru"),
    (4, "погода " * 50, None),
    (None, None, "en"),
]
IDS_WITHOUT_LETTERS = Counter([1, 2, 3, 6, None])


@pytest.fixture(scope="module")
def model(spark):
    return LanguageIdentifier.fit(make_documents_df(spark, TRAINING_DOCS))


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert len(predictions) == len(labels)
    assert all(
        r.held_out == is_held_out(r.doc_id, 4) and 0 <= r.score <= 1
        for r in predictions
    )
    assert (
        np.mean([r.lang_pred == labels[r.doc_id] for r in predictions if r.held_out])
        > 0.97
    )


def test_batch_scores_match_per_text_dense_product(model):
    texts = [text or "" for _, text in EDGE_CASE_DOCS]
    counts = np.array([model.ngrams.counts(pa.array([text])) for text in texts])
    expected = counts @ model.log_probabilities[:-1].astype(float)
    log_likelihoods, n_seen, n_total = model.tallies(pa.array(texts))
    assert log_likelihoods == pytest.approx(expected)
    assert (n_seen == counts @ model.seen[:-1]).all() and (
        n_total == counts.sum(axis=1)
    ).all()
    # " one " has 5 + 4 + 3 + 2 character n-grams of lengths 1 to 4.
    assert counts[3].sum() == 14


def test_fit_matches_reference_naive_bayes_on_unhashed_ngrams(spark):
    def count_ngrams(text: str | None) -> Counter:
        padded = " ".join(["", *re.findall(r"[^\W\d_]+", (text or "").lower()), ""])
        return Counter(
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )

    # Use enough buckets to avoid hash collisions among these n-grams.
    model = LanguageIdentifier.fit(
        make_documents_df(spark, TRAINING_DOCS), CharacterNgrams(bits=22)
    )
    assert model.log_priors == pytest.approx(np.log([1 / 4, 2 / 4, 1 / 4]))
    counts_by_lang = {lang: Counter() for lang in ["de", "en", "ru"]}
    for _, text, lang in TRAINING_DOCS:
        counts_by_lang.get(lang, Counter()).update(count_ngrams(text))
    vocabulary = set().union(*counts_by_lang.values())
    for text in ["Warm Wetter, warm!", "дети and friends", "zzz"]:
        known_ngrams = [
            ngram for ngram in count_ngrams(text).elements() if ngram in vocabulary
        ]
        expected = [
            sum(
                math.log(
                    (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocabulary))
                )
                for ngram in known_ngrams
            )
            for counts in counts_by_lang.values()
        ]
        assert model.tallies(pa.array([text]))[0][0] == pytest.approx(expected)


def test_filter_drops_unknown_languages_and_gibberish_but_keeps_held_out_docs(
    spark, data_root
):
    docs = read_table(spark, str(data_root / "sf0.1"), "documents")
    rng = random.Random(1)
    model = LanguageIdentifier.fit(docs.filter(~held_out(4)))
    # Synthetic sentences and random gibberish.
    unknown_texts = [
        TRAINING_DOCS[2][1],
        "الطقس دافئ والأطفال يلعبون",
        "날씨가 따뜻하고 아이들이 놀고 있다",
    ]
    for letters in ("bcdfghjklmnpqrstvwxz", ascii_lowercase):
        unknown_texts.append(
            " ".join("".join(rng.choices(letters, k=7)) for _ in range(50))
        )
    assert (
        model.keep_recognised(
            make_documents_df(spark, list(enumerate(unknown_texts)))
        ).collect()
        == []
    )
    held_out_df = docs.filter(held_out(4))
    assert model.keep_recognised(held_out_df).count() >= 0.99 * held_out_df.count()


def test_only_texts_without_letters_are_undetermined(model, awkward_docs):
    predictions = model.predict(awkward_docs).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert (
        Counter(r.doc_id for r in predictions if (r.lang_pred, r.score) == ("und", 0))
        == IDS_WITHOUT_LETTERS
    )
    assert {row.lang_pred for row in predictions} <= {"de", "en", "ru", "und"}


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = make_documents_df(
        spark, [(1, "THEIR FRIENDS"), (2, "die Kinder"), (3, "дети"), (4, "42")]
    )
    filtered_df = model.keep_recognised(docs, languages=["en", "ru"])
    assert (filtered_df.columns, collect_sorted_tuples(filtered_df, "doc_id")) == (
        docs.columns,
        [(1,), (3,)],
    )


def test_breaks_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert collect_sorted_tuples(LanguageIdentifier.fit(docs).predict(docs)) == [
        (1, "a", 0.5),
        (2, "a", 0.5),
    ]


def test_handles_empty_tables(model, no_docs, awkward_docs):
    assert model.predict(no_docs).count() == 0
    untrained = LanguageIdentifier.fit(no_docs)
    assert set(
        collect_sorted_tuples(untrained.predict(awkward_docs), "lang_pred", "score")
    ) == {("und", 0)}
    assert (
        untrained.keep_recognised(awkward_docs).count()
        == len(EDGE_CASE_DOCS) - IDS_WITHOUT_LETTERS.total()
    )


def test_fit_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="More than 2 languages"):
        LanguageIdentifier.fit(
            make_documents_df(spark, TRAINING_DOCS), CharacterNgrams(bits=25)
        )
