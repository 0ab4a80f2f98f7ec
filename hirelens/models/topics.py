"""Extract topics from job descriptions and compute each position's topic distribution.

A topic is a group of words over-represented in the same positions, found by clustering words on
their distribution across positions (Dhillon, Mallela and Kumar, 2003). Instead of being pruned,
words are weighted by how well they discriminate between positions, so language-specific words and
boilerplate, which all positions use equally, do not influence the topics. Descriptions are scanned
once; all later steps use the word counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.words import lower_case_words
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.joins import join_to_groups, join_lookup
from hirelens.operators.ranking import top_k
from hirelens.operators.terms import stop_word_list
from hirelens.scratch import checkpointed

# Added to a word's observed and expected counts per position, to suppress noise from low counts.
_SMOOTHING_COUNT = 5
# Minimum weight per occurrence. If no word is over-represented, frequent words define the topic.
_BASE_WEIGHT = 1e-6


def compute_topic_distribution(
    postings: DataFrame, stop_words: DataFrame, k: int = 20, top_words: int = 10
) -> DataFrame:
    """Find up to ``k`` topics, and return one row for each position and topic that it uses.

    ``words`` lists the topic's top words. ``share`` is the topic's fraction of the position's
    weighted word count, and ``rank`` orders a position's topics by share.
    """
    counts = word_counts(postings, stop_words)
    word_topics = checkpointed(assign_word_topics(counts, k))
    top_topic_words = top_k(
        word_topics, ["topic"], [F.desc("weight"), "word"], top_words
    )
    words_by_rank = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    # Small enough to broadcast: one row per topic.
    topic_keywords = F.broadcast(
        top_topic_words.groupBy("topic").agg(words_by_rank.alias("words"))
    )

    position_window = Window.partitionBy("position")
    return (
        counts.join(word_topics, "word")
        .groupBy("position", "topic")
        .agg(F.sum(F.col("n") * F.col("weight") / F.col("uses")).alias("mass"))
        .join(topic_keywords, "topic")
        .select(
            "position",
            F.row_number()
            .over(position_window.orderBy(F.desc("mass"), "topic"))
            .alias("rank"),
            "topic",
            (F.col("mass") / F.sum("mass").over(position_window)).alias("share"),
            "words",
        )
    )


def word_counts(postings: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the adverts (``n``) that contain each ``word``, per position."""
    words = F.array_except(
        lower_case_words("job_description"), F.lit(stop_word_list(stop_words))
    )
    occurrences = deduplicate_adverts(postings, "position").select(
        "position", F.explode(words).alias("word")
    )
    return checkpointed(
        occurrences.groupBy("position", "word").agg(F.count("*").alias("n"))
    )


def assign_word_topics(counts: DataFrame, k: int, n_iterations: int = 3) -> DataFrame:
    """Return each word from :func:`word_counts` with its ``topic``, ``weight`` and ``uses``.

    Runs weighted k-means on the word vectors using cosine similarity. Clusters are initialised from
    the ``k`` ``favoured_by`` position sets with the highest weight, so no random seed is needed.
    """
    word_vectors = checkpointed(_build_word_vectors(counts))
    weight_order = [F.desc("weight"), "favoured_by"]
    seeds = word_vectors.groupBy("favoured_by").agg(F.sum("weight").alias("weight"))
    seeds = seeds.orderBy(*weight_order).limit(k)
    topic = F.row_number().over(Window.orderBy(*weight_order)).alias("topic")
    assignments = word_vectors.join(
        F.broadcast(seeds.select("favoured_by", topic)), "favoured_by"
    )
    for _ in range(n_iterations):
        assignments = _assign_nearest_centroid(
            word_vectors, checkpointed(_compute_centroids(assignments))
        )
    return assignments.select("word", "topic", "weight", "uses")


def _build_word_vectors(counts: DataFrame) -> DataFrame:
    """Build a unit vector of each word's over-representation per position, by Poisson deviance."""
    position_totals = counts.groupBy("position").agg(F.sum("n").alias("size"))
    total = position_totals.agg(F.sum("size")).first()[0] or 1
    word_window = Window.partitionBy("word")
    observed = F.col("n") + _SMOOTHING_COUNT
    expected = F.col("uses") * (F.col("size") / total) + _SMOOTHING_COUNT
    deviance = F.when(
        observed > expected, observed * F.log(observed / expected) - observed + expected
    ).otherwise(0.0)
    excess = F.col("excess")
    vector_entry = F.struct("position", F.sqrt(excess / F.col("weight")).alias("value"))
    dominant_position = F.when(excess >= F.col("most") / 4, F.col("position"))
    return (
        join_to_groups(counts, position_totals, ["position"], "size")
        .withColumn("uses", F.sum("n").over(word_window))
        .withColumn("excess", deviance + _BASE_WEIGHT * F.col("n"))
        .withColumn("weight", F.sum(excess).over(word_window))
        .withColumn("most", F.max(excess).over(word_window))
        .groupBy("word", "uses", "weight")
        .agg(
            F.collect_list(vector_entry).alias("profile"),
            F.sort_array(F.collect_list(dominant_position)).alias("favoured_by"),
        )
    )


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    l2_norm = F.sqrt(F.sum(F.col("total") ** 2).over(Window.partitionBy("topic")))
    return (
        assignments.select("topic", "weight", F.inline("profile"))
        .groupBy("topic", "position")
        .agg(F.sum(F.col("weight") * F.col("value")).alias("total"))
        .select("topic", "position", (F.col("total") / l2_norm).alias("centre"))
    )


def _assign_nearest_centroid(
    word_vectors: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Assign each word to its nearest ``topic``, or to topic 1 if it overlaps with no centroid."""
    nearest = (
        join_lookup(
            word_vectors.select("word", F.inline("profile")), centroids, ["position"]
        )
        .groupBy("word", "topic")
        .agg(F.round(F.sum(F.col("value") * F.col("centre")), 9).alias("cosine"))
        .groupBy("word")
        .agg(F.min_by("topic", F.struct(-F.col("cosine"), "topic")).alias("topic"))
    )
    return word_vectors.join(nearest, "word", "left").fillna(1, ["topic"])
