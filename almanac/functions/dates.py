"""Reporting-calendar expressions.

Weeks start on Sunday. The reporting week runs Monday to Sunday and is named by its
Monday, which is the week floor plus one day; on a Sunday that Monday is tomorrow.
Every function maps a ``Column`` to a ``Column`` so it runs inside whole-stage codegen
and folds to a constant when its input is a literal. Null in gives null out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A compact run date: eight leading digits read as yyyyMMdd; later text is ignored.
COMPACT_PREFIX = r"^[0-9]{8}"
# An ISO run date: four-digit year, month and day of one or two digits, at the start.
ISO_PREFIX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def parse_compact_date(s: Column) -> Column:
    """``20240417`` (and ``20240417x``) to a date; anything not a real date gives null."""
    return F.when(s.rlike(COMPACT_PREFIX), F.try_to_date(F.substring(s, 1, 8), "yyyyMMdd"))


def parse_iso_date(s: Column) -> Column:
    """``2024-04-17``, ``2024-4-7`` or ``2024-04-17 10:00`` to a date; invalid input gives null."""
    year = F.regexp_extract(s, ISO_PREFIX, 1)
    month = F.lpad(F.regexp_extract(s, ISO_PREFIX, 2), 2, "0")
    day = F.lpad(F.regexp_extract(s, ISO_PREFIX, 3), 2, "0")
    padded = F.concat_ws("-", year, month, day)
    return F.when(s.rlike(ISO_PREFIX), F.try_to_date(padded, "yyyy-MM-dd"))


def shift_date(d: Column, weeks: int = 0, days: int = 0) -> Column:
    """Move a date by whole weeks and days."""
    return F.date_add(d, 7 * weeks + days)


def week_floor(d: Column) -> Column:
    """The Sunday on or before ``d``; a Sunday maps to itself."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_ceiling(d: Column) -> Column:
    """The first Sunday strictly after ``d``; a Sunday maps to the next Sunday."""
    return F.next_day(d, "Sun")


def week_monday(d: Column) -> Column:
    """The reporting Monday of ``d``'s week: the week floor plus one day."""
    return F.date_add(week_floor(d), 1)


def previous_monday(d: Column) -> Column:
    """The reporting Monday of the week before ``d``."""
    return week_monday(F.date_sub(d, 7))


def previous_week_start(d: Column) -> Column:
    """First day (Monday) of the previous reporting week."""
    return previous_monday(d)


def previous_week_end(d: Column) -> Column:
    """Last day (Sunday) of the previous reporting week; on a Sunday that is ``d`` itself."""
    return week_ceiling(F.date_sub(d, 7))


def day_key(d: Column) -> Column:
    """The eight-character day key ``yyyyMMdd`` used as the partition value ``dt``."""
    return F.date_format(d, "yyyyMMdd")
