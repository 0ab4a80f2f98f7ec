"""Suggest skills missing from the vocabulary, based on the contexts in which phrases appear.

A phrase's context (the ``slot`` column) is its left and right neighbours, such as "with _ and".
Known skills appear in some contexts far more often than other words do. A unigram or bigram that
mostly appears in those contexts is probably a skill too.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.dedup import deduplicate_adverts
from hirelens.operators.joins import join_lookup
from hirelens.operators.lists import collect_bounded_rows
from hirelens.operators.ordering import with_row_numbers
from hirelens.operators.tagging import SOFT
from hirelens.operators.terms import stop_word_list
from hirelens.scratch import checkpointed

# Unlike the word cloud tokenizer, this one keeps the symbols in "c++", ".net" and "ci/cd", and
# emits punctuation as tokens so that it can be part of a context.
_PUNCTUATION = ".,;:!?"
_TOKEN = rf"\.?[\p{{L}}\p{{N}}]+(?:[./&'-][\p{{L}}\p{{N}}]+)*+[+#]*|[{_PUNCTUATION}]"
_SKILL_PLACEHOLDER = "<skill>"
# Pseudo-count of non-skill occurrences added to each context, to down-weight rare contexts.
_CONTEXT_PRIOR = 3


def suggest_terms(
    postings: DataFrame,
    skill_terms: DataFrame,
    stop_words: DataFrame,
    min_uses: int = 3,
    min_score: float = 0.4,
) -> DataFrame:
    """Return out-of-vocabulary unigrams and bigrams that are used like a ``kind`` of known skill.

    ``score`` is the share of known skills in a phrase's contexts, averaged over its ``uses``, and
    ``example`` is the context that contributes most. ``rank`` orders phrases by score times uses,
    which approximates the number of tags gained by adding the phrase to the vocabulary.
    """
    technical_terms, soft_terms = _collect_known_terms(skill_terms)
    known_terms = technical_terms + soft_terms
    excluded = [*known_terms, *_PUNCTUATION, *stop_word_list(stop_words)]
    word, n = F.col("word"), F.col("n")
    counts = checkpointed(
        _count_phrase_contexts(deduplicate_adverts(postings), known_terms, excluded)
    )

    def smoothed_share(skills: list[str]) -> Column:
        return F.sum(F.when(word.isin(skills), n).otherwise(0)) / (
            F.sum(n) + _CONTEXT_PRIOR
        )

    context_scores = (
        counts.filter(F.col("units") == 1)
        .groupBy("slot")
        .agg(
            smoothed_share(technical_terms).alias("technical"),
            smoothed_share(soft_terms).alias("soft"),
        )
        .filter(F.col("technical") + F.col("soft") > 0)
    )
    candidates = counts.filter(word.rlike(r"\p{L}") & ~word.isin(excluded))
    weighted_score = n * (F.col("technical") + F.col("soft"))
    is_soft_skill = F.sum(n * F.col("soft")) > F.sum(n * F.col("technical"))
    scored = (
        join_lookup(candidates, context_scores, ["slot"], "left")
        .groupBy(word)
        .agg(
            F.when(is_soft_skill, "soft").otherwise("technical").alias("kind"),
            F.sum(n).alias("uses"),
            F.round(F.sum(weighted_score) / F.sum(n), 6).alias("score"),
            F.max(F.struct(weighted_score, "slot"))["slot"].alias("example"),
        )
        .filter((F.col("uses") >= min_uses) & (F.col("score") >= min_score))
    )
    ranked = with_row_numbers(
        scored, [(F.col("score") * F.col("uses")).desc(), word], "rank"
    )
    return ranked.select("kind", "rank", "word", "uses", "score", "example")


def _collect_known_terms(skill_terms: DataFrame) -> tuple[list[str], list[str]]:
    """Collect the technical and soft skill terms, normalised to space-separated lower-case tokens."""
    tokens = F.regexp_extract_all(F.lower("term"), F.lit(_TOKEN), 0)
    terms = collect_bounded_rows(
        skill_terms.select("family", F.array_join(tokens, " ")), "skill terms"
    )
    technical_terms = {term for family, term in terms if family != SOFT}
    return sorted(technical_terms), sorted(
        {term for _, term in terms} - technical_terms
    )


def _tokenize(text_col: str, known_terms: list[str]) -> Column:
    """Tokenize a text column, treating each known multi-word skill as a single token."""
    phrases = sorted(
        (term for term in known_terms if " " in term), key=len, reverse=True
    )
    phrase_patterns = [
        rf"{re.escape(phrase)}(?![\p{{L}}\p{{N}}])" for phrase in phrases
    ]
    return F.regexp_extract_all(
        F.lower(text_col), F.lit("|".join([*phrase_patterns, _TOKEN])), 0
    )


def _count_phrase_contexts(
    adverts: DataFrame, known_terms: list[str], excluded: list[str]
) -> DataFrame:
    """Count the occurrences of each phrase (``word``) in each context (``slot``).

    ``units`` is the phrase length: one or two tokens. Within a context, all known skills are
    replaced with the same placeholder.
    """

    def token_at(offset: Column | int) -> Column:
        return F.coalesce(F.get("tokens", F.col("place") + offset), F.lit("."))

    def context_token_at(offset: Column | int) -> Column:
        return F.when(token_at(offset).isin(known_terms), _SKILL_PLACEHOLDER).otherwise(
            token_at(offset)
        )

    is_valid_bigram = ~token_at(0).isin(excluded) & ~token_at(1).isin(excluded)
    phrase = F.concat_ws(" ", token_at(0), F.when(F.col("units") == 2, token_at(1)))
    context = F.concat_ws(" _ ", context_token_at(-1), context_token_at(F.col("units")))
    return (
        adverts.select(_tokenize("job_description", known_terms).alias("tokens"))
        # posexplode_outer stops Spark from tokenizing the text again to check for an empty array.
        .select("tokens", F.posexplode_outer("tokens").alias("place", "token"))
        .filter(F.col("token").isNotNull())
        .withColumn(
            "units",
            F.explode(F.when(is_valid_bigram, F.lit([1, 2])).otherwise(F.lit([1]))),
        )
        .groupBy(phrase.alias("word"), "units", context.alias("slot"))
        .agg(F.count("*").alias("n"))
    )
