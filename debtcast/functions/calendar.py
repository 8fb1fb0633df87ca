"""Calendar columns: fiscal years, month starts and the year of a month in a frame.

The fiscal year runs from October 1 to September 30 and is named for the
calendar year in which it ends, so October to December belong to the next
year's number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAMES = ("FY", "CY")


def fiscal_year(d: Column) -> Column:
    """Fiscal year of a date: the calendar year, plus one from October on."""
    return F.year(F.add_months(d, 3))


def month_start(d: Column) -> Column:
    """First day of the date's month, so month-end and month-start data line up."""
    return F.trunc(d, "MM")


def frame_year(d: Column, frame: Column) -> Column:
    """Year of ``d`` in ``frame`` ('FY' or 'CY'); null for any other frame."""
    return F.when(frame == "FY", fiscal_year(d)).when(frame == "CY", F.year(d))


def days_since_epoch(d: Column) -> Column:
    """Whole days since 1970-01-01, independent of the session time zone."""
    return F.unix_date(d)


def arrived_late(received_at: Column, record_date: Column, days: int = 30) -> Column:
    """True when a line was loaded ``days`` or more after its record date (midnight UTC).

    Compares epoch seconds so the answer does not depend on the session time zone.
    """
    return F.unix_seconds(received_at) >= (days_since_epoch(record_date) + days) * F.lit(86400)
