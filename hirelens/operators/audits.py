"""Data quality reports for stored dates, stored skills and the tagging rules."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import parse_day_first_date, parse_stored_date
from hirelens.functions.skill_lists import (
    explode_skill_lists,
    parse_list_text,
    parse_list_text_legacy,
)
from hirelens.operators.panels import get_chart_date_range
from hirelens.operators.tagging import SOFT, Vocabulary, build_term_matcher

_BACKFILL_BIT, _DAILY_BIT = 1, 2


def _match_terms_by_family(
    postings: DataFrame,
    vocabulary: Vocabulary,
    terms: DataFrame,
    longest_only: bool = False,
) -> DataFrame:
    """Return the terms ``found`` in each description, for its position's ``family`` and soft skills.

    Uses the same matcher as tagging, so it scales to any number of terms.
    """
    families = {"own": vocabulary.family(), "soft": F.lit(SOFT)}
    descriptions = postings.select("position", "job_description")
    matcher = build_term_matcher(terms.withColumn("ord", F.lit(0)), longest_only)
    matches = (
        F.struct(family.alias("family"), F.col(key).alias("found"))
        for key, family in families.items()
    )
    labelled = matcher.with_labels(descriptions, "job_description", families)
    return labelled.select(
        "job_description", F.inline(F.array_distinct(F.array(*matches)))
    )


def _count_matches(
    matches: DataFrame, keys: DataFrame, conditions: dict[str, Column]
) -> DataFrame:
    """Count the matches that meet each condition per distinct key, including unmatched keys."""
    counts = matches.groupBy(keys.columns).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    return keys.distinct().join(counts, keys.columns, "left").fillna(0)


def diff_vocabulary_versions(
    postings: DataFrame, backfill: Vocabulary, daily: Vocabulary
) -> DataFrame:
    """Count the postings tagged by each of two vocabulary versions, per family and skill.

    A skill is a trimmed term. Terms shared by both versions are matched only once. Each label is
    prefixed with a one-digit bitmask of the versions that contain the term, so matches do not need
    to be joined back to either vocabulary.
    """
    all_terms = (
        backfill.terms.withColumn("version", F.lit(_BACKFILL_BIT))
        .union(daily.terms.withColumn("version", F.lit(_DAILY_BIT)))
        .groupBy("family", "term")
        .agg(F.bit_or("version").cast("string").alias("versions"))
    )
    prefixed_terms = all_terms.withColumns(
        {"needle": F.lower("term"), "term": F.concat("versions", "term")}
    )

    def extract_skills(version_bit: int) -> Column:
        labels = F.filter(
            "found",
            lambda label: label.substr(1, 1).cast("int").bitwiseAND(version_bit) > 0,
        )
        return F.transform(labels, lambda label: F.trim(F.substr(label, F.lit(2))))

    matches = (
        _match_terms_by_family(postings, daily, prefixed_terms)
        .withColumns(
            {"old": extract_skills(_BACKFILL_BIT), "new": extract_skills(_DAILY_BIT)}
        )
        .withColumn("skill", F.explode(F.array_union("old", "new")))
    )
    in_backfill = F.array_contains("old", F.col("skill"))
    in_daily = F.array_contains("new", F.col("skill"))
    conditions = {
        "backfill_rows": in_backfill,
        "daily_rows": in_daily,
        "only_backfill": in_backfill & ~in_daily,
        "only_daily": in_daily & ~in_backfill,
    }
    return _count_matches(
        matches, all_terms.select("family", F.trim("term").alias("skill")), conditions
    )


def audit_term_matches(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the postings that match each term as a substring and as a whole word.

    ``false_hits`` counts false positives, such as 'Excel' in "excellent". ``missed`` counts false
    negatives, such as ' R ' in "R,".
    """
    # Both match types require the trimmed term, so prefilter on it before the expensive regex.
    normalized_term = F.trim(F.lower("term"))
    matches = (
        _match_terms_by_family(
            postings, vocabulary, vocabulary.terms.withColumn("needle", normalized_term)
        )
        .withColumn("text", F.lower("job_description"))
        .withColumn("term", F.explode("found"))
        .select(
            "family",
            "term",
            F.contains("text", F.lower("term")).alias("as_substring"),
            _has_whole_word(F.col("text"), normalized_term).alias("as_word"),
        )
    )
    is_substring = F.col("as_substring")
    is_whole_word = F.col("as_word")
    conditions = {
        "substring_rows": is_substring,
        "word_rows": is_whole_word,
        "false_hits": is_substring & ~is_whole_word,
        "missed": is_whole_word & ~is_substring,
    }
    return _count_matches(
        matches, vocabulary.terms.select("family", "term"), conditions
    )


def audit_nested_terms(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the postings that would lose each term under longest-match tagging.

    ``found_rows`` counts postings with any match, and ``standalone_rows`` those with a match outside
    all longer terms of the same family. ``nested_rows`` is the difference: postings where, for
    example, 'Java' appears only inside "JavaScript".
    """

    def find_matches(longest_only: bool) -> DataFrame:
        matches = _match_terms_by_family(
            postings, vocabulary, vocabulary.terms, longest_only
        )
        term = F.explode_outer("found").alias("term")
        return matches.select("family", term, F.lit(longest_only).alias("longest"))

    conditions = {"found_rows": ~F.col("longest"), "standalone_rows": F.col("longest")}
    counts = _count_matches(
        find_matches(False).union(find_matches(True)),
        vocabulary.terms.select("family", "term"),
        conditions,
    )
    return counts.withColumn(
        "nested_rows", F.col("found_rows") - F.col("standalone_rows")
    )


def find_containing_words(postings: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each longer ``word`` that contains a term, with the number of ``postings`` using it.

    These words, such as "excellent" for 'Excel', cause the false positives reported by
    :func:`audit_term_matches`. A word is a lower-case alphanumeric sequence. Words are aggregated
    before matching, so each is searched once regardless of its frequency.
    """
    families = F.array_distinct(F.array(vocabulary.family(), F.lit(SOFT)))
    words = F.regexp_extract_all(F.lower("job_description"), F.lit(r"[\p{L}\p{N}]+"), 0)
    counts = (
        postings.select(families.alias("families"), "job_description")
        .withColumn("word", F.explode(F.array_distinct(words)))
        .groupBy("families", "word")
        .agg(F.count("*").alias("postings"))
        .withColumn("family", F.explode("families"))
    )
    labelled_words = vocabulary.search.with_labels(
        counts, "word", {"terms": F.col("family")}
    )
    # explode_outer stops Spark from running the matcher again to check for an empty array.
    return (
        labelled_words.withColumn("term", F.explode_outer("terms"))
        .filter(F.lower("term") != F.col("word"))
        .groupBy("family", "term", "word")
        .agg(F.sum("postings").alias("postings"))
    )


def _has_whole_word(text: Column, word: Column) -> Column:
    escaped_word = F.regexp_replace(word, r"\p{Punct}", r"\\$0")
    # Starting the pattern with the word lets the regex engine skip ahead to it. The lookbehind
    # spans up to two UTF-16 code units to handle surrogate pairs.
    pattern = F.format_string(
        r"%1$s(?![\p{L}\p{N}])(?<![\p{L}\p{N}]{1,2}%1$s)", escaped_word
    )
    return F.rlike(text, pattern)


def audit_legacy_skill_loss(stored_postings: DataFrame) -> DataFrame:
    """Return the text store labels that the legacy list parser undercounts or overcounts."""
    text = F.col("text")
    labels_by_parser = F.create_map(
        F.lit(False), parse_list_text(text), F.lit(True), parse_list_text_legacy(text)
    )
    return (
        stored_postings.select(explode_skill_lists().alias("kind", "text"))
        .select("kind", F.explode(labels_by_parser).alias("legacy", "labels"))
        .select("kind", "legacy", F.explode("labels").alias("label"))
        .groupBy("kind", "label")
        .agg(
            F.count_if(~F.col("legacy")).alias("occurrences"),
            F.count_if("legacy").alias("legacy_occurrences"),
        )
        .filter(F.col("occurrences") != F.col("legacy_occurrences"))
    )


def audit_dates(stored_postings: DataFrame, as_of: date) -> DataFrame:
    """Summarise text store dates by country, parse status and placement against the chart range."""
    start_date, tomorrow = get_chart_date_range(as_of)
    raw_date = F.col("date_posted")
    parsed_date = F.col("day")
    parse_status = (
        F.when(raw_date.isNull(), "missing")
        .when(parsed_date.isNull(), "unreadable")
        .when(parse_day_first_date(raw_date).isNull(), "month_first")
        .otherwise("day_first")
    )
    range_status = (
        F.when(parsed_date.isNull(), "none")
        .when(parsed_date < start_date, "early")
        .when(parsed_date <= as_of, "in_range")
        .when(parsed_date == tomorrow, "tomorrow")
        .otherwise("future")
    )
    return (
        stored_postings.groupBy("country", "date_posted")
        .agg(F.count("*").alias("postings"))
        .withColumn("day", parse_stored_date(raw_date))
        .groupBy(
            "country", parse_status.alias("reading"), range_status.alias("placement")
        )
        .agg(
            F.sum("postings").alias("postings"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
        )
    )
