"""Widening permanent tables: what stays, what is added and what a rerun does."""

from __future__ import annotations

from decimal import Decimal

import pytest
from almanac.operators import widening

DDL = "target string, batch int, n double, note string"


def test_wider_types():
    assert widening.wider("INT", "BIGINT") == "BIGINT"
    assert widening.wider("DECIMAL(18, 4)", "BIGINT") == "DECIMAL(18, 4)"
    with pytest.raises(ValueError):
        widening.wider("DATE", "INT")
