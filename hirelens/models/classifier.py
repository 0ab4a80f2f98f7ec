"""Predicting an advert's position from its description, to detect adverts found by the wrong search.

The model is naive Bayes over a description's distinct words. Its weights per word and position are
stored in a table that is joined to the adverts' words, so the vocabulary size is not capped.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.literals import nested_literal
from hirelens.functions.words import lower_case_words
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.joins import join_to_groups
from hirelens.operators.lists import collect_bounded_rows
from hirelens.scratch import checkpointed

# Pseudo-count added to each word, favouring no position, so that rare words such as company names
# carry little weight.
SMOOTHING_COUNT = 20

# Sentinel word added to every advert, so its weights act as the class priors.
_ANY_POSITION = ""
# Weights are fixed-point integers in this unit, so that their sum does not depend on row order.
_FIXED_POINT_UNIT = 1e-9


def predict_positions(postings: DataFrame, train_before: date) -> DataFrame:
    """Train on the adverts dated before ``train_before`` and predict a position for all others.

    ``postings`` must contain only listed positions. ``confidence`` is the model's probability for
    the ``predicted_position``. Both are null if there is no training data.
    """
    words = F.array_append(
        F.array_distinct(lower_case_words("job_description")), _ANY_POSITION
    )
    is_training = F.coalesce(F.col("date_posted") < train_before, F.lit(False))
    adverts = deduplicate_adverts(postings, "position")
    adverts = checkpointed(
        adverts.select(
            "id", "position", is_training.alias("trains"), words.alias("words")
        )
    )
    train_adverts = adverts.filter("trains")
    test_adverts = adverts.filter(~F.col("trains"))

    test_words = test_adverts.select("id", F.explode("words").alias("word"))
    scores = (
        join_to_groups(
            test_words, _compute_word_weights(train_adverts), ["word"], "uses"
        )
        .select("id", F.inline("weights"))
        .groupBy("id", "position")
        .agg((F.sum("weight") * _FIXED_POINT_UNIT).alias("score"))
    )
    max_score = F.max("score")
    softmax_denominator = F.aggregate(
        F.sort_array(F.collect_list("score")),
        F.lit(0.0),
        lambda acc, score: acc + F.exp(score - max_score),
    )
    predictions = scores.groupBy("id").agg(
        F.min_by("position", F.struct(-F.col("score"), "position")).alias(
            "predicted_position"
        ),
        (1 / softmax_denominator).alias("confidence"),
    )
    return test_adverts.select("id", "position").join(predictions, "id", "left")


def _compute_word_weights(train_adverts: DataFrame) -> DataFrame:
    """Return each word's count (``uses``) and log-odds for positions that use it versus the rest."""
    word_counts = dict(
        collect_bounded_rows(
            train_adverts.groupBy("position").agg(F.sum(F.size("words"))), "positions"
        )
    )
    total_words = sum(word_counts.values())
    pseudo_counts = {
        position: SMOOTHING_COUNT * count / total_words
        for position, count in word_counts.items()
    }
    log_odds = F.log1p(
        F.col("n")
        / nested_literal(pseudo_counts, "map<string, double>")[F.col("position")]
    )
    weight = (
        F.when(F.col("word") == _ANY_POSITION, F.log("n")).otherwise(log_odds)
        / _FIXED_POINT_UNIT
    )
    entry = F.struct("position", weight.cast("long").alias("weight"))
    return (
        train_adverts.select("position", F.explode("words").alias("word"))
        .groupBy("word", "position")
        .agg(F.count("*").alias("n"))
        .groupBy("word")
        .agg(F.sum("n").alias("uses"), F.collect_list(entry).alias("weights"))
    )
