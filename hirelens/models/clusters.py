"""Clustering adverts into technical skill profiles, regardless of the position searched for."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skill_lists import skill_set
from hirelens.operators.co_occurrence import count_itemsets
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.joins import join_to_groups, join_lookup
from hirelens.scratch import checkpointed


def cluster_by_skills(postings: DataFrame, k: int = 12, seed: int = 1) -> DataFrame:
    """Group the adverts that have technical skills into at most ``k`` clusters with k-means.

    Each advert is encoded as a binary vector of its ``skills``. ``distance`` is its squared distance
    from the centroid of its ``cluster``. The model is fitted to the distinct skill sets, weighted by
    advert count.
    """
    adverts = checkpointed(
        deduplicate_adverts(postings)
        .select("id", skill_set("technical_skills").alias("items"))
        .filter(F.size("items") > 0)
    )
    itemsets = checkpointed(count_itemsets(adverts, F.col("items")))
    clustered = checkpointed(_assign_clusters(itemsets, k, seed))
    return join_to_groups(
        adverts, _compute_centroid_distances(clustered), ["items"], "n"
    ).select("id", F.size("items").alias("skills"), "cluster", "distance")


def _assign_clusters(itemsets: DataFrame, k: int, seed: int) -> DataFrame:
    if itemsets.isEmpty():
        return itemsets.withColumn("cluster", F.lit(0))
    # Skill labels come from the vocabulary. The centroids need a dimension for each, so keep them all.
    vocab_size = itemsets.select(F.explode("items")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="items", outputCol="features", vocabSize=vocab_size
    )
    vectors = vectorizer.fit(itemsets).transform(itemsets)
    model = KMeans(
        k=k, seed=seed, weightCol="n", predictionCol="cluster", tol=0.02
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def _compute_centroid_distances(itemsets: DataFrame) -> DataFrame:
    """Compute each skill set's squared distance to its exact centroid m: |x|^2 - 2 dot(x, m) + |m|^2."""
    exploded_skills = itemsets.withColumn("skill", F.explode("items"))
    # Both broadcast tables have only one row per cluster.
    cluster_sizes = F.broadcast(
        itemsets.groupBy("cluster").agg(F.sum("n").alias("adverts"))
    )
    centroids = (
        exploded_skills.groupBy("cluster", "skill")
        .agg(F.sum("n").alias("holders"))
        .join(cluster_sizes, "cluster")
        .select("cluster", "skill", (F.col("holders") / F.col("adverts")).alias("mean"))
    )
    squared_norms = F.broadcast(
        centroids.groupBy("cluster").agg(F.sum(F.col("mean") ** 2).alias("norm"))
    )
    return (
        join_lookup(exploded_skills, centroids, ["cluster", "skill"])
        .groupBy("items", "n", "cluster")
        .agg(F.sum(1 - 2 * F.col("mean")).alias("own_part"))
        .join(squared_norms, "cluster")
        .withColumn(
            "distance", F.greatest(F.col("own_part") + F.col("norm"), F.lit(0.0))
        )
    )
