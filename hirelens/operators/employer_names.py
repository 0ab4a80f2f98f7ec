"""Match known employer names in descriptions, using a vocabulary that grows with the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.tagging import build_term_matcher
from hirelens.operators.term_index import TermIndex
from hirelens.scratch import checkpointed

_FAMILY = "employer"


def build_employer_terms(postings: DataFrame) -> DataFrame:
    """Build a term table from the distinct company names that contain a letter or digit."""
    names = postings.select(F.col("company").alias("term")).distinct()
    valid_names = names.filter(F.col("term").rlike(r"[\p{L}\p{N}]"))
    return valid_names.withColumns({"family": F.lit(_FAMILY), "ord": F.lit(0)})


def with_mentioned_employers(df: DataFrame, postings: DataFrame) -> DataFrame:
    """Add an ``employers`` column listing the companies from ``postings`` named in each description.

    Names are sorted in code point order.
    """
    matcher = build_term_matcher(checkpointed(build_employer_terms(postings)))
    return matcher.with_labels(df, "job_description", {"employers": F.lit(_FAMILY)})


def count_employer_mentions(postings: DataFrame) -> DataFrame:
    """For each mentioned ``company``, count its own and other companies' adverts that name it.

    A high ``other_companies`` count suggests that agencies advertise on its behalf, or that its
    name has alternative spellings.
    """
    index = TermIndex.of(build_employer_terms(postings))
    mentions = index.mentions(postings, "job_description", ["advert_key", "company"])
    is_self_mention = F.col("company") == F.col("label")
    advert_count = F.col("adverts")
    return (
        mentions.groupBy("label", "company")
        .agg(F.count_distinct("advert_key").alias("adverts"))
        .groupBy("label")
        .agg(
            F.sum(F.when(is_self_mention, advert_count).otherwise(0)).alias(
                "own_adverts"
            ),
            F.sum(F.when(is_self_mention, 0).otherwise(advert_count)).alias(
                "other_adverts"
            ),
            F.count_if(~is_self_mention).alias("other_companies"),
        )
        .withColumnRenamed("label", "company")
    )
