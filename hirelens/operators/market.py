"""Job market aggregations by position, country, company and time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.literals import explode_date_range
from hirelens.functions.skill_lists import skill_set
from hirelens.operators.co_occurrence import count_item_pairs, count_itemsets
from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.panels import count_by_day
from hirelens.operators.selections import SELECTION, Selections

# The bit each dimension sets in the cube's level (its grouping id) when it is rolled up.
_CUBE_LEVELS = {"position": 4, "country": 2, "month": 1}


def build_market_cube(postings: DataFrame) -> DataFrame:
    """Count postings, distinct adverts and distinct companies over a three-dimensional cube.

    A plain ``cube`` with two distinct counts would shuffle every advert sixteen times. Instead, at
    each level, an advert or company is counted only in the first cell of a group it appears in.
    This makes the counts additive, so only the cell totals are exploded across levels.
    """
    month = F.coalesce(F.date_format("date_posted", "yyyy-MM"), F.lit("unknown"))
    rollup_columns = {
        name: F.when(F.col("level").bitwiseAND(bit) > 0, "(all)").otherwise(F.col(name))
        for name, bit in _CUBE_LEVELS.items()
    }
    is_advert = F.col("is_advert")
    member = F.when(is_advert, F.col("advert_key")).otherwise(
        F.col("company").cast("binary")
    )
    first_flags = _first_occurrence_flags("member", "is_advert")

    def count_by_level(condition: Column) -> Column:
        return F.array(*[F.count_if(condition & F.col(flag)) for flag in first_flags])

    return (
        postings.withColumn("month", month)
        .withColumn("is_advert", F.explode(F.lit([True, False])))
        .groupBy(member.alias("member"), "is_advert", *_CUBE_LEVELS)
        .agg(F.count_if(is_advert).alias("postings"))
        .withColumns(first_flags)
        .groupBy(*_CUBE_LEVELS)
        .agg(
            F.sum("postings").alias("postings"),
            count_by_level(is_advert).alias("adverts"),
            count_by_level(~is_advert).alias("companies"),
        )
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(len(first_flags) - 1)))
        )
        .withColumns(rollup_columns)
        .groupBy("level", *_CUBE_LEVELS)
        .agg(
            F.sum("postings").alias("postings"),
            F.sum(F.get("adverts", "level")).alias("adverts"),
            F.sum(F.get("companies", "level")).alias("companies"),
        )
    )


def _first_occurrence_flags(*member_keys: str) -> dict[str, Column]:
    """Return one flag per level, in level order, marking a member's first cell in each group.

    Every subset of the three dimensions is a prefix of one of their rotations, so three sorts
    cover all levels.
    """
    dimensions, flags = list(_CUBE_LEVELS), {}
    for rotation in range(len(dimensions)):
        order_by = dimensions[rotation:] + dimensions[:rotation]
        window = Window.partitionBy(*member_keys).orderBy(*order_by)
        level, is_group_start = (
            sum(_CUBE_LEVELS.values()),
            F.row_number().over(window) == 1,
        )
        for dimension in order_by:
            flags.setdefault(level, is_group_start)
            level -= _CUBE_LEVELS[dimension]
            is_group_start |= (
                ~F.lag(dimension).over(window).eqNullSafe(F.col(dimension))
            )
    flags[0] = F.lit(True)
    return {f"is_first_{level}": flags[level] for level in sorted(flags)}


def build_company_profiles(postings: DataFrame) -> DataFrame:
    """Summarise each company's posting volume, coverage, and most frequent position and skill.

    Measures are pre-aggregated by company and value to spread large companies across tasks.
    """

    def make_fact(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def when_kind(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    def most_frequent(kind: str) -> Column:
        return F.min(when_kind(kind, F.struct(-F.col("n"), "value")))["value"]

    posting_facts = F.array(
        *[make_fact(name, F.col(name)) for name in (*SELECTION, "job_location")]
    )
    advert_facts = F.array_append(
        F.transform(
            skill_set("technical_skills"), lambda skill: make_fact("skill", skill)
        ),
        make_fact("advert", F.col("position")),
    )
    fact_count = F.col("n")
    return (
        postings.select("company", F.inline(posting_facts))
        .unionByName(
            deduplicate_adverts(postings).select("company", F.inline(advert_facts))
        )
        .groupBy("company", "kind", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("company")
        .agg(
            F.sum(when_kind("position", fact_count)).alias("postings"),
            F.sum(when_kind("advert", fact_count)).alias("adverts"),
            F.count(when_kind("position", fact_count)).alias("positions"),
            F.count(when_kind("country", fact_count)).alias("countries"),
            F.count(when_kind("job_location", fact_count)).alias("locations"),
            most_frequent("advert").alias("top_position"),
            most_frequent("skill").alias("top_skill"),
        )
    )


def compute_advert_lifetimes(
    postings: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each advert's total posting count and its listing statistics within a date range."""
    date_in_range = F.when(
        F.col("date_posted").between(start_date, end_date), F.col("date_posted")
    )
    days = F.col("days")
    gaps = F.transform(days, lambda day, index: F.datediff(F.get(days, index + 1), day))
    return (
        postings.groupBy("advert_key")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("postings"),
            # At most one element per day in the range, however often the advert was posted.
            F.sort_array(F.collect_set(date_in_range)).alias("days"),
        )
        .select(
            "id",
            "postings",
            F.size(days).alias("days_listed"),
            F.array_min(days).alias("first_date"),
            F.array_max(days).alias("last_date"),
            F.datediff(F.array_max(days), F.array_min(days)).alias("span_days"),
            F.array_max(gaps).alias("longest_gap"),
        )
    )


def compute_position_overlap(postings: DataFrame) -> DataFrame:
    """Return the shared advert count and Jaccard similarity of each overlapping position pair."""
    positions_by_advert = postings.groupBy("advert_key").agg(
        F.collect_set("position").alias("positions")
    )
    pairs = count_item_pairs(
        count_itemsets(positions_by_advert, F.sort_array("positions"))
    )
    shared = F.col("n")
    adverts_a = F.col("n_a")
    adverts_b = F.col("n_b")
    return pairs.select(
        F.col("a").alias("position_a"),
        F.col("b").alias("position_b"),
        shared.alias("shared"),
        adverts_a.alias("adverts_a"),
        adverts_b.alias("adverts_b"),
        (shared / (adverts_a + adverts_b - shared)).alias("jaccard"),
    )


def build_daily_series(
    postings: DataFrame, selections: Selections, start_date: date, end_date: date
) -> DataFrame:
    """Count new adverts as ``jobs`` for every selection and ``day`` in a date range."""
    counts = count_by_day(selections.adverts(postings), start_date, end_date)
    return (
        selections.grid(postings.sparkSession)
        .withColumn("day", explode_date_range(start_date, end_date))
        .join(
            counts.withColumnRenamed("date_posted", "day"), [*SELECTION, "day"], "left"
        )
        .withColumn("jobs", F.zeroifnull("jobs"))
    )


def compute_daily_trend(
    postings: DataFrame, selections: Selections, start_date: date, end_date: date
) -> DataFrame:
    """Extend :func:`build_daily_series` with a 7-day moving average and a running total.

    ``no_load`` flags days with no stored postings at all, where a zero means missing data.
    """
    loaded_days = postings.select(
        F.col("date_posted").alias("day"), F.lit(True).alias("loaded")
    )
    window = Window.partitionBy(*SELECTION).orderBy("day")
    return (
        build_daily_series(postings, selections, start_date, end_date)
        .join(loaded_days.distinct(), "day", "left")
        .select(
            *SELECTION,
            "day",
            "jobs",
            F.avg("jobs").over(window.rowsBetween(-6, 0)).alias("mean_7d"),
            F.sum("jobs").over(window).alias("running_jobs"),
            F.isnull("loaded").alias("no_load"),
        )
    )
