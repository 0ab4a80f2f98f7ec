"""Compact hash keys that replace long text columns in shuffles, joins and streaming state."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.schemas import ADVERT_FIELDS, TEXT_FIELDS


def fingerprint(*col_names: str) -> Column:
    """Return the 32-byte SHA-256 digest of the given string columns.

    Each value is length-prefixed, so moving text across a column boundary changes the digest, and
    null hashes differently from an empty string.
    """
    parts = []
    for col_name in col_names:
        parts += [
            F.coalesce(F.octet_length(col_name), F.lit(-1)).cast("string"),
            F.col(col_name),
        ]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))


def advert_key() -> Column:
    """Return a hash key that identifies an advert, regardless of which search found it."""
    return fingerprint(*ADVERT_FIELDS)


def posting_key() -> Column:
    """Return a hash key that identifies an advert together with its position and country."""
    return fingerprint(*TEXT_FIELDS)
