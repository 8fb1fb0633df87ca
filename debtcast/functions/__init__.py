"""Column expressions shared by the operators: calendar, classification and parsing."""

from debtcast.functions.calendar import arrived_late, fiscal_year, frame_year, month_start
from debtcast.functions.classify import (
    BUCKETS,
    EXPENSE_TYPE_RULES,
    SECURITY_CLASS_RULES,
    expense_category,
    security_bucket,
)
from debtcast.functions.values import (
    is_finite,
    is_null_like_id,
    is_plain_decimal,
    norm_text,
    parse_plain_decimal,
    safe_div,
)

__all__ = [
    "BUCKETS",
    "EXPENSE_TYPE_RULES",
    "SECURITY_CLASS_RULES",
    "arrived_late",
    "expense_category",
    "fiscal_year",
    "frame_year",
    "is_finite",
    "is_null_like_id",
    "is_plain_decimal",
    "month_start",
    "norm_text",
    "parse_plain_decimal",
    "safe_div",
    "security_bucket",
]
