"""Evaluate the models on held-out rows and on synthetic data with known structure."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelens.models.suggestions import suggest_terms
from hirelens.models.topics import (
    compute_topic_distribution,
    word_counts,
    assign_word_topics,
)
from hirelens.queries import market, models, shared_sql
from hirelens.queries.defaults import FIRST_DAILY_LOAD, HELD_OUT_FROM
from hirelens.sources.inputs import Inputs
from tests.comparing import collect_dicts, collect_sorted_tuples, run_sql
from tests.tables import make_stored_posting

HELD_OUT_SQL = f"""
    SELECT id, position FROM {shared_sql.POSITION_ADVERTS} SEMI JOIN positions USING (position)
    WHERE date_posted IS NULL OR date_posted >= '2022-08-15' ORDER BY id
"""
KEYWORDS_BY_POSITION = {
    "Data Analyst": "charts reports metrics surveys cohorts forecasts".split(),
    "Test Engineer": "rigs gauges fixtures defects audits samples".split(),
}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_classifier_meets_held_out_accuracy_threshold(spark, data_root, scale):
    rows = collect_dicts(models.position_classifier(spark, str(data_root / scale)))
    assert (
        np.mean([row["position"] == row["predicted_position"] for row in rows]) >= 0.75
    )


def test_classifier_detects_mislabeled_adverts(make_inputs):
    rows = [
        make_stored_posting(
            10 * copy_index + position_index,
            position=position,
            job_description=" ".join(words),
        )
        for copy_index in range(5)
        for position_index, (position, words) in enumerate(KEYWORDS_BY_POSITION.items())
    ]
    # If these mislabeled rows leaked into training, they would outweigh the correct labels.
    rows += [
        make_stored_posting(100 + n, date_posted=None, job_description="Gauges, rigs")
        for n in range(50)
    ]
    inputs = make_inputs(stored_postings=rows)
    predictions_df = models.position_classifier(inputs.spark, inputs.folder)
    assert (
        collect_sorted_tuples(predictions_df, "predicted_position")
        == [("Test Engineer",)] * 50
    )


def test_word_with_low_document_frequency_determines_prediction(make_inputs):
    training_rows = [
        make_stored_posting(
            n,
            position=list(KEYWORDS_BY_POSITION)[n % 2],
            job_description="job " + "gauges" * (n in (1, 3)),
        )
        for n in range(3001)
    ]
    held_out_rows = [
        make_stored_posting(9000, date_posted=None, job_description="job"),
        make_stored_posting(9001, date_posted=None, job_description="job gauges"),
    ]
    inputs = make_inputs(stored_postings=training_rows + held_out_rows)
    predictions_df = models.position_classifier(inputs.spark, inputs.folder).drop(
        "position", "confidence"
    )
    assert collect_sorted_tuples(predictions_df) == [
        (9000, "Data Analyst"),
        (9001, "Test Engineer"),
    ]


@pytest.mark.parametrize(
    ("training", "prediction"),
    [
        ([], (None, None)),
        ([make_stored_posting(1, job_description="")], ("Data Analyst", 1.0)),
    ],
)
def test_classifier_handles_empty_training_vocabulary(
    make_inputs, training, prediction
):
    inputs = make_inputs(
        stored_postings=[*training, make_stored_posting(2, date_posted="20/08/2022")]
    )
    predictions_df = models.position_classifier(inputs.spark, inputs.folder)
    assert collect_sorted_tuples(
        predictions_df, "predicted_position", "confidence"
    ) == [prediction]


@pytest.mark.parametrize(
    ("scale", "limit"), [("sf0.001", 1.3), ("sf0.01", 1.0), ("sf0.1", 0.7)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, data_root, scale, limit
):
    data_dir = str(data_root / scale)
    adverts_sql = f"""
        SELECT position, country, date_posted FROM {shared_sql.POSTINGS}
        QUALIFY id = min(id) OVER (PARTITION BY {shared_sql.TEXT_COLUMNS})
    """
    counts = Counter(tuple(row.values()) for row in run_sql(adverts_sql, data_dir))
    training_days = [
        FIRST_DAILY_LOAD + timedelta(n)
        for n in range((HELD_OUT_FROM - FIRST_DAILY_LOAD).days)
    ]
    forecast_rows = collect_sorted_tuples(
        models.posting_volume_forecast(spark, data_dir)
    )
    assert len({row[:3] for row in forecast_rows}) == len(forecast_rows) == 140 * 14
    forecast_sse = baseline_sse = 0
    for position, country, day, actual, forecast in forecast_rows:
        assert actual == counts[position, country, day]
        assert forecast >= 0
        forecast_sse += (forecast - actual) ** 2
        baseline_sse += (
            np.mean([counts[position, country, d] for d in training_days]) - actual
        ) ** 2
    assert forecast_sse <= limit * baseline_sse


def test_held_out_data_does_not_leak_into_forecast(make_inputs):
    training_rows = [
        make_stored_posting(day, date_posted=f"{day}/08/2022") for day in range(1, 15)
    ]
    held_out_rows = [
        make_stored_posting(100 + n, date_posted="15/08/2022") for n in range(30)
    ]
    forecasts = []
    for rows in ([], held_out_rows, training_rows, training_rows + held_out_rows):
        inputs = make_inputs(stored_postings=rows)
        forecast_df = models.posting_volume_forecast(inputs.spark, inputs.folder)
        forecasts.append([row[-1] for row in collect_sorted_tuples(forecast_df)])
    assert forecasts[0] == forecasts[1] == [0.0] * 4 * 14
    assert forecasts[2] == pytest.approx(forecasts[3])
    assert sum(forecasts[2]) == pytest.approx(14)


def test_recovers_known_dominant_topic_for_each_position(make_inputs):
    rng = random.Random(1)
    words_by_position = {
        f"Position {n}": [f"theme{n}word{w}" for w in range(12)] for n in range(4)
    }
    rows = [
        make_stored_posting(
            posting_id,
            position=position,
            job_description=" ".join(rng.sample(words, 7)) + " pay",
        )
        for posting_id, (position, words) in enumerate(
            list(words_by_position.items()) * 100
        )
    ]
    inputs = make_inputs(stored_postings=rows)
    distribution_df = compute_topic_distribution(
        inputs.postings(), inputs.read("stop_words"), k=8, top_words=5
    )
    dominant_topics = collect_sorted_tuples(
        distribution_df.filter("rank = 1"), "position", "words"
    )
    assert len(dominant_topics) == len(words_by_position)
    assert all(
        set(words) <= set(words_by_position[position])
        for position, words in dominant_topics
    )


def test_recovers_large_vocabulary_topics_without_splitting(make_inputs):
    rng = random.Random(1)
    true_topics = [[f"theme{n}word{w}" for w in range(1600)] for n in range(4)]
    # The last topic is shared by the first two positions.
    position_vocabularies = [
        true_topics[0] + true_topics[3],
        true_topics[1] + true_topics[3],
        true_topics[2],
    ]
    texts = [
        " ".join(rng.sample(words, len(words) // 2))
        for words in position_vocabularies * 100
    ]
    rows = [
        make_stored_posting(n, position=str(n % 3), job_description=text)
        for n, text in enumerate(texts)
    ]
    filler_text = " ".join(f"x{w}" for w in range(2000))
    rows += [
        make_stored_posting(1000 + n, position="other", job_description=filler_text)
        for n in range(300)
    ]
    inputs = make_inputs(stored_postings=rows)
    assignments_df = assign_word_topics(
        word_counts(inputs.postings(), inputs.read("stop_words")), k=5
    )
    topic_by_word = dict(collect_sorted_tuples(assignments_df, "word", "topic"))
    best_matches = [
        Counter(topic_by_word[word] for word in words).most_common(1)[0]
        for words in true_topics
    ]
    assert len({topic for topic, _ in best_matches}) == 4
    assert all(word_count > 1500 for _, word_count in best_matches)


def test_dominant_topics_contain_distinctive_terms_for_each_position(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    topic_rows = collect_dicts(models.description_topics(spark, data_dir))
    dominant_topic_words = {
        row["position"]: row["words"] for row in topic_rows if row["rank"] == 1
    }
    distinctive_terms = set(
        collect_sorted_tuples(
            market.distinctive_terms(spark, data_dir), "position", "word"
        )
    )
    for position in (
        row["position"] for row in run_sql("SELECT * FROM positions", data_dir)
    ):
        assert (
            sum(
                (position, word) in distinctive_terms
                for word in dominant_topic_words[position]
            )
            >= 5
        )
    all_topic_words = [
        word for words in {tuple(row["words"]) for row in topic_rows} for word in words
    ]
    assert len(all_topic_words) == len(set(all_topic_words))


def test_suggestions_recover_held_out_vocabulary_terms(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    normalized_term = F.trim(F.lower("term"))
    terms_df = inputs.read("skill_terms")
    held_out_terms = [
        word
        for (word,) in collect_sorted_tuples(
            terms_df.select(normalized_term.alias("word")).distinct()
        )
    ][::5]
    known_terms_df = terms_df.filter(~normalized_term.isin(held_out_terms))
    suggestions_df = suggest_terms(
        inputs.postings(), known_terms_df, inputs.read("stop_words")
    )
    kind_by_recovered_term = {
        word: kind
        for word, kind in collect_sorted_tuples(suggestions_df, "word", "kind")
        if word in held_out_terms
    }
    assert len(kind_by_recovered_term) >= 0.85 * len(held_out_terms)
    assert "soft" in kind_by_recovered_term.values() and any(
        " " in word for word in kind_by_recovered_term
    )


def test_suggests_only_words_used_in_skill_contexts(make_inputs):
    rng = random.Random(1)
    rows = []
    for posting_id in range(200):
        first_skill, second_skill = rng.sample(
            ["SQL", "Python", "C++", ".NET", "Excel", "Vue.js"], 2
        )
        soft_skill = rng.choice(["Teamwork", "Planning", "patience"])
        non_skill = rng.choice(["charts", "reports", "surveys"])
        text = f"You build {non_skill} daily. We use {first_skill} and {second_skill} here. Bring {soft_skill} along."
        rows.append(make_stored_posting(posting_id, job_description=text))
    inputs = make_inputs(
        stored_postings=[*rows, make_stored_posting(999, job_description="")]
    )
    suggestions_df = models.skill_term_suggestions(inputs.spark, inputs.folder)
    assert collect_sorted_tuples(suggestions_df, "word", "kind") == [
        ("patience", "soft"),
        ("vue.js", "technical"),
    ]
