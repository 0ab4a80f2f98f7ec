"""Incrementally update each position's most requested technical skills as postings arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.constraints import is_valid
from hirelens.functions.keys import advert_key
from hirelens.operators.panels import TOP_ENTRIES, merge_skill_counts, rank_skills
from hirelens.operators.tagging import Vocabulary
from hirelens.sources.warehouse import Commit, Table, Warehouse
from hirelens.streaming.micro_batches import (
    read_table_stream,
    process_available,
    running_aggregate,
)

TAGGED_ARRIVALS = Table(
    "tagged_arrivals",
    "arrival_id bigint, position string, advert_key binary, technical_skills array<string>",
)
POSITION_SKILL_COUNTS = Table(
    "position_skill_counts",
    "position string, skill string, jobs bigint, first_id bigint, first_place bigint",
)
POSITION_TOP_SKILLS = Table(
    "position_top_skills", "position string, rank int, skill string, jobs bigint"
)


def update_top_skills(
    feed: DataFrame, warehouse: Warehouse, vocabulary: Vocabulary, k: int = TOP_ENTRIES
) -> None:
    """Rank each known position's skills by distinct advert count, breaking ties by first arrival.

    Matching a large vocabulary requires joins that are supported on a micro-batch but not on a
    stream. One query therefore tags arrivals into a narrow table, and a second streams that table's
    new rows to update the rankings.
    """

    def tag_batch(batch: DataFrame, commit: Commit) -> None:
        commit.append(TAGGED_ARRIVALS, vocabulary.tag(batch))

    eligible_postings = feed.filter(
        is_valid() & F.col("position").isin(*vocabulary.families)
    )
    required_columns = [
        "arrival_id",
        "position",
        "job_description",
        advert_key().alias("advert_key"),
    ]
    process_available(
        eligible_postings.select(required_columns), warehouse, "tag-skills", tag_batch
    )
    if warehouse.commits(TAGGED_ARRIVALS):
        _update_skill_rankings(
            read_table_stream(warehouse, TAGGED_ARRIVALS), warehouse, k
        )


def _update_skill_rankings(
    tagged_arrivals: DataFrame, warehouse: Warehouse, k: int
) -> None:
    adverts = running_aggregate(
        tagged_arrivals,
        ["position", "advert_key"],
        F.min("arrival_id").alias("first_id"),
        F.min_by("technical_skills", "arrival_id").alias("skills"),
    )

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        # A known advert does not increase the job count, but a late row may lower its first_id.
        deltas = batch.select(
            "position",
            "first_id",
            F.col("is_new").cast("bigint").alias("jobs"),
            F.posexplode("skills").alias("first_place", "skill"),
        )
        counts = merge_skill_counts(
            warehouse.read(POSITION_SKILL_COUNTS), deltas, ["position"]
        )
        commit.replace(POSITION_SKILL_COUNTS, counts)
        ranking = rank_skills(commit.written(POSITION_SKILL_COUNTS), ["position"], k)
        commit.replace(POSITION_TOP_SKILLS, ranking)

    process_available(adverts, warehouse, "top-skills", process_batch)
