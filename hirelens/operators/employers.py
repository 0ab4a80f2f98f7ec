"""Resolve company name variants to canonical employer names."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.joins import join_lookup
from hirelens.scratch import checkpointed


def normalize_company_name(company: Column | str) -> Column:
    """Convert a name to Unicode NFC and lower case, then collapse and trim whitespace.

    Accents, punctuation and legal suffixes are preserved, so they still distinguish names.
    """

    # Spark has no built-in function for Unicode normalisation.
    @F.arrow_udf("string")
    def normalize_nfc(names: pa.Array) -> pa.Array:
        normalized = [
            name and unicodedata.normalize("NFC", name) for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    return F.trim(
        F.regexp_replace(F.lower(normalize_nfc(company)), r"\p{IsWhite_Space}+", " ")
    )


def resolve_company_aliases(postings: DataFrame) -> DataFrame:
    """Map each raw ``company`` name to its canonical ``employer`` name and count its ``adverts``.

    The canonical name is the spelling with the most adverts for a ``company_key``, with ties going
    to the first in code point order. ``spellings`` and ``employer_adverts`` are per-employer totals.
    """
    aliases = checkpointed(
        postings.groupBy("company")
        .agg(F.count_distinct("advert_key").alias("adverts"))
        .withColumn("company_key", normalize_company_name("company"))
    )
    employers = aliases.groupBy("company_key").agg(
        F.min_by("company", F.struct(-F.col("adverts"), "company")).alias("employer"),
        F.count("*").alias("spellings"),
        F.sum("adverts").alias("employer_adverts"),
    )
    return join_lookup(aliases, employers, ["company_key"]).select(
        "company", "company_key", "employer", "adverts", "spellings", "employer_adverts"
    )
