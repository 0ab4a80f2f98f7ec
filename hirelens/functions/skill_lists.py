"""Skill array helpers, including text serialization for databases without typed arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEGACY_MIN_LENGTH = 3


def parse_list_text(text: Column) -> Column:
    """Parse a string such as ``['SQL', ' R ']`` into an array of its single-quoted labels.

    Order, whitespace and duplicates are preserved. A truncated label is dropped, and null input
    returns null.
    """
    return F.regexp_extract_all(text, F.lit("'([^']*)'"), 1)


def parse_list_text_legacy(text: Column) -> Column:
    """Reproduce the legacy parser: split on quotes and keep tokens of three or more characters.

    This drops short labels such as 'C#' and treats a truncated label as a skill.
    """
    return F.filter(
        F.split(text, "'"), lambda token: F.length(token) >= _LEGACY_MIN_LENGTH
    )


def _quote_labels(labels: Column, quote: str) -> Column:
    def quote_label(label: Column) -> Column:
        escaped = F.regexp_replace(label, rf"[\\{quote}]", r"\\$0")
        return F.concat(F.lit(quote), escaped, F.lit(quote))

    return F.transform(labels, quote_label)


def format_list_text(labels: Column) -> Column:
    """Serialize an array in the text store's format: ``['SQL', ' R ']``."""
    return F.concat(
        F.lit("["), F.array_join(_quote_labels(labels, "'"), ", "), F.lit("]")
    )


def format_array_literal(labels: Column) -> Column:
    """Serialize an array as a SQL array literal: ``{"SQL"," R "}``."""
    return F.concat(
        F.lit("{"), F.array_join(_quote_labels(labels, '"'), ","), F.lit("}")
    )


def parse_array_literal(text: Column) -> Column:
    """Parse the output of :func:`format_array_literal` back into an array."""
    escaped_labels = F.regexp_extract_all(text, F.lit(r'(?s)"((?:[^"\\]++|\\.)*+)"'), 1)
    return F.transform(
        escaped_labels, lambda label: F.regexp_replace(label, r"(?s)\\(.)", "$1")
    )


def or_empty(labels: Column | str) -> Column:
    """Coalesce a null label array to an empty array."""
    return F.coalesce(labels, F.array().cast("array<string>"))


def skill_set(*col_names: str) -> Column:
    """Return the distinct labels across the given array columns, sorted by code point."""
    return F.sort_array(F.array_distinct(F.concat(*map(or_empty, col_names))))


def explode_skill_lists() -> Column:
    """Explode a posting into two (kind, skills) rows, one for 'technical' and one for 'soft'."""
    skill_map = F.create_map(
        F.lit("technical"), "technical_skills", F.lit("soft"), "soft_skills"
    )
    return F.explode(skill_map)
