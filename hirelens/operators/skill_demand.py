"""Compute demand for individual skills by country and over time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skill_lists import or_empty
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.ranking import top_k
from hirelens.operators.selections import ALL_COUNTRIES, SELECTION


def _compute_skill_shares(
    adverts: DataFrame, group_cols: Sequence[str], kinds: Sequence[str]
) -> DataFrame:
    """Count ``jobs`` per group, kind and skill, with their ``share`` of the group's ``adverts``.

    A null skill is appended to every advert so that one pass counts both skills and adverts. The
    null-skill row is included in the result.
    """

    def to_skill_structs(kind: str) -> Column:
        return F.transform(
            F.array_distinct(or_empty(f"{kind}_skills")),
            lambda skill: F.struct(F.lit(kind).alias("kind"), skill.alias("skill")),
        )

    return (
        adverts.select(
            *group_cols,
            F.inline(F.array_append(F.concat(*map(to_skill_structs, kinds)), None)),
        )
        .groupBy(*group_cols, "kind", "skill")
        .agg(F.count("*").alias("jobs"))
        .withColumn("adverts", F.max("jobs").over(Window.partitionBy(*group_cols)))
        .withColumn("share", F.col("jobs") / F.col("adverts"))
    )


def compute_skill_demand(adverts: DataFrame) -> DataFrame:
    """Compute the share of adverts that require each skill, per selection.

    ``relative_demand`` is the ratio of that share to the position's share across all countries.
    """
    skill_window = Window.partitionBy("position", "kind", "skill")
    global_share = F.max(
        F.when(F.col("country") == ALL_COUNTRIES, F.col("share"))
    ).over(skill_window)
    return (
        _compute_skill_shares(adverts, SELECTION, ["technical", "soft"])
        .filter(F.col("skill").isNotNull())
        .withColumn("relative_demand", F.col("share") / global_share)
        .drop("adverts")
    )


def compute_weekly_trend(
    postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count adverts per position, week and technical skill, with the week-over-week change.

    Weeks start on Monday. The change is null for the first week of the period.
    """
    adverts = (
        deduplicate_adverts(postings, "position")
        .filter(F.col("date_posted").between(start_date, end_date))
        .withColumn("week", F.trunc("date_posted", "week"))
    )
    previous_week_window = (
        Window.partitionBy("position", "skill")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7, -7)
    )
    change = F.col("jobs") - F.coalesce(
        F.sum("jobs").over(previous_week_window), F.lit(0)
    )
    return (
        _compute_skill_shares(adverts, ["position", "week"], ["technical"])
        .filter(F.col("skill").isNotNull())
        .withColumn("jobs_change", F.when(F.col("week") > start_date, change))
        .drop("kind", "adverts")
    )


def find_rising_skills(
    postings: DataFrame, as_of: date, days: int = 28, k: int = 5
) -> DataFrame:
    """Return the top ``k`` technical skills per position by period-over-period growth in share.

    The ``days`` ending on ``as_of`` are compared with the preceding period of the same length.
    """
    period = timedelta(days=days)
    date_posted = F.col("date_posted")
    adverts = (
        deduplicate_adverts(postings, "position")
        .filter((date_posted > as_of - 2 * period) & (date_posted <= as_of))
        .withColumn("recent", date_posted > as_of - period)
    )
    position_window = Window.partitionBy("position")
    counts = (
        _compute_skill_shares(adverts, ["position", "recent"], ["technical"])
        .groupBy("position", "skill")
        .agg(
            F.sum(F.when(~F.col("recent"), F.col("jobs")).otherwise(0)).alias(
                "earlier"
            ),
            F.sum(F.when(F.col("recent"), F.col("jobs")).otherwise(0)).alias("recent"),
        )
        .withColumn("all_earlier", F.max("earlier").over(position_window))
        .withColumn("all_recent", F.max("recent").over(position_window))
    )
    earlier = F.col("earlier")
    recent = F.col("recent")
    earlier_total = F.col("all_earlier")
    recent_total = F.col("all_recent")
    # Scale the share difference by the common denominator so that rounding cannot affect ties.
    growth = (
        recent.cast("decimal(19)") * earlier_total
        - earlier.cast("decimal(19)") * recent_total
    )
    return top_k(
        counts.filter(growth > 0), ["position"], [growth.desc(), "skill"], k
    ).select(
        "position",
        "rank",
        "skill",
        (earlier / earlier_total).alias("share_earlier"),
        (recent / recent_total).alias("share_recent"),
    )
