"""Parsing and validity tests for exported text and assumption values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount text accepted as a number: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Security identifiers that mean "no identifier" once lower-cased (no trimming).
NULL_LIKE_IDS = ("", "none", "nan", "null")


def is_plain_decimal(text: Column) -> Column:
    """True when the text is a plain decimal number; false for null or junk."""
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def parse_plain_decimal(text: Column) -> Column:
    """The text as a double when it is a plain decimal, else null."""
    return F.when(is_plain_decimal(text), text.cast("double"))


def is_null_like_id(text: Column) -> Column:
    """True for a missing identifier: null, or one of the null-like words in any case."""
    return text.isNull() | F.lower(text).isin(*NULL_LIKE_IDS)


def contains_ci(text: Column, word: str) -> Column:
    """Case-insensitive substring test where null text never matches."""
    return F.coalesce(F.lower(text).contains(word), F.lit(False))


def is_finite(x: Column) -> Column:
    """True when x is present, not NaN and not infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def all_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a & b, conds)


def any_of(*conds: Column) -> Column:
    return reduce(lambda a, b: a | b, conds)


def norm_text(x: Column) -> Column:
    """Trimmed, lower-cased text with empty text as null."""
    return F.nullif(F.lower(F.trim(x)), F.lit(""))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is null or 0."""
    return F.when(den != 0, num / den)
