"""Debt buckets from free-text descriptions.

Both exports describe securities in free text. Each rule list is checked in
order against the lower-cased text; the first rule with a matching substring
wins and anything else (null and empty text included) is OTHER. The two lists
differ on purpose: the interest export puts inflation-linked lines first, the
securities export puts bills first, so 'Inflation bill' is TIPS in one and
SHORT in the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = ("SHORT", "NB", "TIPS")
OTHER = "OTHER"

# Interest export: (bucket, substrings of the lower-cased expense type), in rule order.
EXPENSE_TYPE_RULES = (
    ("TIPS", ("inflation", "tips")),
    (
        "OTHER",
        (
            "domestic series",
            "foreign series",
            "state & local",
            "state and local",
            "matured debt",
            "demand deposits",
            "c/i",
            "rea series",
        ),
    ),
    ("SHORT", ("bill",)),
    ("NB", ("note", "bond", "floating rate", "frn")),
)

# Securities export: (bucket, substrings of the lower-cased security class), in rule order.
SECURITY_CLASS_RULES = (
    ("SHORT", ("bill",)),
    ("TIPS", ("inflation", "tips")),
    ("NB", ("note", "bond", "floating rate", "frn")),
)


def bucket_by_rules(text: Column, rules) -> Column:
    """First-match substring classification of ``text``; OTHER when nothing matches."""
    low = F.lower(text)
    out = None
    for bucket, words in rules:
        cond = reduce(lambda a, b: a | b, [low.contains(w) for w in words])
        out = F.when(cond, F.lit(bucket)) if out is None else out.when(cond, F.lit(bucket))
    return out.otherwise(F.lit(OTHER))


def expense_category(expense_type: Column) -> Column:
    """Bucket of an interest line from its expense type description."""
    return bucket_by_rules(expense_type, EXPENSE_TYPE_RULES)


def security_bucket(security_class: Column) -> Column:
    """Bucket of a security from its class description."""
    return bucket_by_rules(security_class, SECURITY_CLASS_RULES)
