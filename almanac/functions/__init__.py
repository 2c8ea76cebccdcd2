"""Column expressions: run-date parsing, reporting weeks and null-safe arithmetic."""

from almanac.functions.dates import (
    day_key,
    parse_compact_date,
    parse_iso_date,
    previous_monday,
    previous_week_end,
    previous_week_start,
    shift_date,
    week_ceiling,
    week_floor,
    week_monday,
)
from almanac.functions.numbers import add

__all__ = [
    "add",
    "day_key",
    "parse_compact_date",
    "parse_iso_date",
    "previous_monday",
    "previous_week_end",
    "previous_week_start",
    "shift_date",
    "week_ceiling",
    "week_floor",
    "week_monday",
]
