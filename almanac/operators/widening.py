"""Widening permanent tables so that batches held back for their types can be added.

A number column is ``INT``, ``BIGINT`` or ``DECIMAL(18, 4)``, from narrow to wide, and takes the
narrowest of them that holds the table's rows and all batches to add. Stored rows are not
written again: the table shows them with its new types (`almanac.loads`), so the work depends on
the batches that were held back and not on the size of the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.loads import Load
from almanac.operators import profiling
from almanac.operators.profiling import DECIMAL_LIMIT, DECIMAL_SQL, Profile
from almanac.operators.publishing import DEFAULT_USER, permanent_types, typed_rows
from almanac.warehouse import Warehouse, for_each_table, load_log_rows, stage_partitioned

NUMBER_TYPES = ("INT", "BIGINT", DECIMAL_SQL)
WIDENED_DDL = (
    "target_table string, old_definition string, new_definition string, "
    "added_batches bigint, added_rows bigint, permanent_rows bigint"
)


def wider(a: str, b: str) -> str:
    """The narrower type that holds what ``a`` and ``b`` hold; only number types differ."""
    if a == b:
        return a
    if a not in NUMBER_TYPES or b not in NUMBER_TYPES:
        raise ValueError(f"no type holds both {a} and {b}")
    return max(a, b, key=NUMBER_TYPES.index)


def addable_batches(
    rows: DataFrame, columns: Sequence[str], target: str, key: str, text_width: int = profiling.DEFAULT_TEXT_WIDTH
) -> DataFrame:
    """target, key, row_count and types of the batches that a table can take once it is wide enough:
    those without an infinity, a text over ``text_width`` bytes or a number that the widest type
    can't hold."""
    profile = Profile(rows, columns, by=(target, key), text_width=text_width)
    cells = [F.col(f"_c{i}") for i in range(len(columns))]
    fit = F.lit(True)
    for c in cells:
        fit = fit & ~c["has_infinity"] & F.coalesce(c["max_bytes"] <= text_width, F.lit(True)) & F.coalesce(c["largest"] < DECIMAL_LIMIT, F.lit(True))
    return profile.wide().where(fit).select(target, key, "row_count", F.array(*[c["sql_type"] for c in cells]).alias("types"))


def widen_tables(
    warehouse: Warehouse,
    held_back: DataFrame,
    columns: Sequence[str],
    target: str,
    key: str,
    targets: Sequence[str],
    text_width: int = profiling.DEFAULT_TEXT_WIDTH,
    user: str = DEFAULT_USER,
    clock=dt.datetime.now,
    load_id: str | None = None,
) -> DataFrame:
    """Add the rows of ``held_back`` to the permanent tables of their ``target``, with one log row
    for each ``key`` batch, and widen the tables' number columns as far as these batches need it.

    ``targets`` are the tables to report on: one row for each that exists, with its definition before
    and after, what was added and its rows afterwards. Batches that no definition can take stay out.
    Running a ``load_id`` again changes nothing where it was committed."""
    started, load_id = clock(), load_id or uuid.uuid4().hex
    batches = addable_batches(held_back, columns, target, key, text_width).checkpoint()
    # One row for each table and set of types reaches the driver.
    needed: dict[str, list] = {}
    for row in batches.groupBy(target, "types").agg(F.count("*").alias("n"), F.sum("row_count").alias("row_count")).collect():
        needed.setdefault(row[target], []).append(row)

    def widen(name: str, staged: DataFrame) -> tuple | None:
        load = Load(warehouse, name, load_id)
        old = permanent_types(load, columns)
        if old is None:
            return None
        new, added = list(old), needed.get(name, [])
        for row in added:
            new = [wider(a, b) for a, b in zip(new, row.types, strict=True)]
        if added and not load.is_committed():
            mine = staged.where(F.col(target) == F.lit(name))
            stored = load.append(typed_rows(mine, columns, new, text_width), list(zip(columns, new, strict=True)))
            log = load_log_rows(batches.where(F.col(target) == F.lit(name)), name, user, started, clock(), F.col("row_count").alias("load_rows"))
            load.commit(log, stored)
        rows = sum(r.row_count for r in added)
        return (name, _definition(columns, old), _definition(columns, new), sum(r.n for r in added), rows, load.permanent_rows() + rows)

    to_add = held_back.join(batches.select(target, key), [target, key], "left_semi").select(*columns, target)
    with stage_partitioned(to_add, target, "widen-stage") as staged:
        report = for_each_table(lambda name: widen(name, staged), sorted(targets))
    return warehouse.spark.createDataFrame([r for r in report if r], WIDENED_DDL)


def _definition(columns: Sequence[str], types: Sequence[str]) -> str:
    return ", ".join(f"{c} {t}" for c, t in zip(columns, types, strict=True))
