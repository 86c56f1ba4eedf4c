"""Dates and the backward week calendar.

Weeks count backwards from an anchor date: week 0 is the test week that ends
on the anchor, week 1 the validation week before it, larger numbers are older.
``end(w)`` is exclusive, ``start(w) = end(w) - 7 days``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ANCHOR_DATE = "2020-09-29"
TRAIN_END = "2020-09-16"
VALID_END = "2020-09-23"


def lit_date(value: str) -> Column:
    return F.lit(value).cast("date")


def parse_iso_date(raw: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD`` with surrounding blanks removed; else null.

    Other spellings (``2020/09/12``, ``12.09.2020``) are not reinterpreted.
    """
    return F.when(raw.rlike(r"^\s*\d{4}-\d{2}-\d{2}\s*$"), raw.try_cast("date"))


def week_number(date_col: Column, anchor: str = ANCHOR_DATE) -> Column:
    """``floor((anchor - date) / 7 days)``; floor, not truncation, so dates after the anchor are negative."""
    return F.floor(F.datediff(lit_date(anchor), date_col) / F.lit(7)).cast("int")


def week_end(week: Column, anchor: str = ANCHOR_DATE) -> Column:
    """Exclusive end of week ``w``: ``anchor - (7w - 1)`` days."""
    return F.date_add(lit_date(anchor), (F.lit(1) - F.lit(7) * week).cast("int"))


def week_start(week: Column, anchor: str = ANCHOR_DATE) -> Column:
    """Inclusive start of week ``w``: ``end(w) - 7`` days."""
    return F.date_add(lit_date(anchor), (F.lit(-6) - F.lit(7) * week).cast("int"))


def week_start_str(week: int, anchor: str = ANCHOR_DATE) -> str:
    """Start date of a week as ISO text, for literal filters that reach the scan."""
    import datetime as _dt

    a = _dt.date.fromisoformat(anchor)
    return (a - _dt.timedelta(days=7 * week + 6)).isoformat()


def week_end_str(week: int, anchor: str = ANCHOR_DATE) -> str:
    import datetime as _dt

    a = _dt.date.fromisoformat(anchor)
    return (a - _dt.timedelta(days=7 * week - 1)).isoformat()
