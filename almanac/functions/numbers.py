"""Null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add(x: Column, y: Column) -> Column:
    """Element-wise sum: null when either side is null, and null instead of an
    integer overflow error; floating NaN and infinities follow IEEE arithmetic."""
    return F.try_add(x, y)
