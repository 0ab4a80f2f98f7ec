"""Analyse skill co-occurrence, frequent skill sets and skill coverage."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skill_lists import skill_set
from hirelens.operators.co_occurrence import count_item_pairs, count_itemsets
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.selections import filter_listed_positions
from hirelens.scratch import checkpointed


def count_skill_pairs(postings: DataFrame) -> DataFrame:
    """Count the adverts that require each pair of skills, technical or soft, per position.

    ``lift`` is the ratio of the observed count to the count expected under independence.
    """
    skills = skill_set("technical_skills", "soft_skills")
    itemsets = checkpointed(
        count_itemsets(deduplicate_adverts(postings, "position"), skills, ["position"])
    )
    totals = itemsets.groupBy("position").agg(F.sum("n").alias("adverts"))
    marginal_product = F.col("n_a").cast("double") * F.col("n_b")
    return (
        count_item_pairs(itemsets, ["position"])
        .join(totals, "position")
        .select(
            "position",
            F.col("a").alias("skill_a"),
            F.col("b").alias("skill_b"),
            F.col("n").alias("jobs"),
            F.col("n_a").alias("jobs_a"),
            F.col("n_b").alias("jobs_b"),
            (F.col("n").cast("double") * F.col("adverts") / marginal_product).alias(
                "lift"
            ),
        )
    )


def mine_frequent_skill_sets(
    postings: DataFrame, min_support: Fraction = Fraction(1, 100), min_jobs: int = 5
) -> DataFrame:
    """Find all technical skill sets, of any size, that meet ``min_support`` and ``min_jobs``.

    Each pass extends only the frequent itemsets, by one skill. An itemset's projected database (the
    distinct suffixes of the skill lists containing it) is stored as rows, not in one task's memory.
    """
    itemsets = checkpointed(
        count_itemsets(deduplicate_adverts(postings), skill_set("technical_skills"))
    )
    advert_count = itemsets.agg(F.sum("n")).first()[0] or 0
    min_count = max(min_jobs, math.ceil(min_support * advert_count))

    projected = itemsets.withColumn("skills", F.array().cast("array<string>"))
    frequent_by_size = []
    while not frequent_by_size or not frequent_by_size[-1].isEmpty():
        candidates = projected.select(
            "*", F.posexplode("items").alias("place", "skill")
        ).select(
            F.array_append("skills", F.col("skill")).alias("skills"),
            F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
            "n",
        )
        counts = candidates.groupBy("skills").agg(F.sum("n").alias("jobs"))
        frequent_by_size.append(checkpointed(counts.filter(F.col("jobs") >= min_count)))
        projected = checkpointed(
            candidates.filter(F.size("items") > 0)
            .groupBy("skills", "items")
            .agg(F.sum("n").alias("n"))
            .join(frequent_by_size[-1], "skills", "left_semi")
        )

    quoted = F.transform(
        "skills", lambda skill: F.concat(F.lit("'"), skill, F.lit("'"))
    )
    return reduce(DataFrame.unionByName, frequent_by_size).select(
        F.array_join(quoted, ", ").alias("bundle"),
        F.size("skills").alias("size"),
        "jobs",
        F.try_divide("jobs", F.lit(advert_count)).alias("support"),
    )


def rank_skills_by_coverage(
    postings: DataFrame, positions: DataFrame, steps: int = 10
) -> DataFrame:
    """Rank technical skills by the additional adverts each one covers, per listed position.

    Uses the greedy maximum coverage algorithm. Each step processes all positions in a single pass
    over the distinct skill sets.
    """
    adverts = deduplicate_adverts(
        filter_listed_positions(postings, positions), "position"
    )
    itemsets = checkpointed(
        count_itemsets(adverts, skill_set("technical_skills"), ["position"])
    )
    totals = itemsets.groupBy("position").agg(F.sum("n").alias("adverts"))
    selected_skills = F.min_by(
        F.array_append("picked", F.col("skill")), F.struct(-F.col("n"), "skill")
    )

    # Safe to broadcast: the state has one row per listed position, and that list is size-checked.
    state = totals.withColumn("picked", F.array().cast("array<string>"))
    step_results = []
    for _ in range(steps):
        state = checkpointed(
            itemsets.join(F.broadcast(state.select("position", "picked")), "position")
            .filter(~F.arrays_overlap("items", "picked"))
            .withColumn("skill", F.explode("items"))
            .groupBy("position", "picked", "skill")
            .agg(F.sum("n").alias("n"))
            .groupBy("position")
            .agg(selected_skills.alias("picked"), F.max("n").alias("new_jobs"))
        )
        step_results.append(state)

    step = F.size("picked")
    cumulative_jobs = F.sum("new_jobs").over(
        Window.partitionBy("position").orderBy(step)
    )
    return (
        reduce(DataFrame.unionByName, step_results)
        .join(totals, "position")
        .select(
            "position",
            step.alias("step"),
            F.element_at("picked", -1).alias("skill"),
            "new_jobs",
            (cumulative_jobs / F.col("adverts")).alias("reached_share"),
        )
    )
