"""Publishing: table state after a sequence of loads, and the set-based batch
publisher against a plain sequential model of the same rules."""

from __future__ import annotations

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from almanac.warehouse import Warehouse
from tests.compare import assert_same_bag
from tests.conftest import tables_dir

CLOCK = dt.datetime(2024, 5, 6, 6, 0, 0)


def _clock():
    return CLOCK


def _state(wh: Warehouse, table: str) -> tuple[int, int, int]:
    return (wh.read(f"{table}_latest").count(), wh.read(table).count(), wh.read(f"{table}_history").count())


def _python_type(values: list) -> tuple[str, bool]:
    present = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    infinite = any(math.isinf(v) for v in present)
    whole = all(not math.isinf(v) and v == math.floor(v) for v in present)
    fits = all(-(2**31) <= v <= 2**31 - 1 for v in present)
    return ("INT" if whole and fits else "BIGINT" if whole else "DECIMAL(18, 4)"), infinite


class Stopped(RuntimeError):
    """Raised by the test in place of a step of a load."""


STEPS = ("add_version", "switch", "create_with_ddl_if_absent", "append_positional")


def _contents(wh: Warehouse, table: str) -> list:
    tables = [wh.read(t).drop("job") for t in (table, f"{table}_latest", f"{table}_history")]
    return [(t.schema, sorted(map(repr, t.collect()))) for t in tables]


def test_failed_replace_keeps_the_old_rows(spark):
    warehouse = Warehouse.fresh(spark, "swap")
    warehouse.replace(spark.range(3), "t_latest")
    with pytest.raises(Exception):
        warehouse.replace(spark.range(1).selectExpr("raise_error('stopped') AS id"), "t_latest")
    assert warehouse.read("t_latest").count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_copy_holds_every_visit(spark, folder):
    from almanac.plans.publishing import publish_through_staging

    def stored(value):
        if isinstance(value, float):
            return None if math.isnan(value) else Decimal(repr(value)).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        return None if value in ("NA", "") else value

    visits = spark.read.parquet(f"{tables_dir(folder)}/visits.parquet")
    expected = [tuple(map(stored, r)) for r in visits.collect()]
    got = publish_through_staging(spark, tables_dir(folder))
    assert got.columns == visits.columns
    assert_same_bag([tuple(r) for r in got.collect()], expected, "staged copy")
