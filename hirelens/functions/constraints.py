"""Validation rules that a posting must pass to be stored."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.schemas import SEARCH_FIELDS, TEXT_FIELDS

MAX_SEARCH_FIELD_LENGTH = 255


def reject_reason() -> Column:
    """Return the first constraint a row violates, such as 'company_null', or null if it is valid.

    All text fields must be non-null, and position and country have a maximum length. Empty strings
    are allowed.
    """
    reasons = []
    for col_name in TEXT_FIELDS:
        reasons.append(F.when(F.isnull(col_name), f"{col_name}_null"))
        if col_name in SEARCH_FIELDS:
            reasons.append(
                F.when(
                    F.length(col_name) > MAX_SEARCH_FIELD_LENGTH, f"{col_name}_too_long"
                )
            )
    return F.coalesce(*reasons)


def is_valid() -> Column:
    """Return true for rows that satisfy all constraints."""
    return reject_reason().isNull()
