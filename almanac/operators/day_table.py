"""Event tables stored by day and filled from deliveries, which may come more than once.

The table has a folder for each day, so reading a day touches only its files. A delivery adds the
events that the table lacks. To find them, stored keys are read for the delivered days alone;
stored rows are never moved or rewritten. So the order of deliveries and how they are split
don't matter, and one that stopped half-way is simply delivered again.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.warehouse import Warehouse

#: Events that a task of a delivery sorts and writes, unless the session's number of shuffle
#: partitions is too small for that.
EVENTS_PER_TASK = 100_000


class DeliveryError(ValueError):
    """A delivery can't be stored; nothing was written."""


def create_day_table(warehouse: Warehouse, table: str, like: DataFrame, day: str) -> None:
    """Create ``table`` with the columns of ``like``, stored by the text column ``day``, if absent."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.name(table)} ({columns}) USING parquet PARTITIONED BY (`{day}`)")


def one_row_each(rows: DataFrame, *key: str, task: str | None = None, tasks: int = 1) -> DataFrame:
    """``rows`` with one row for each ``key``. They are shuffled before copies are dropped: a task
    would sort all that it reads otherwise, and large files can be read by one task. The column
    ``task``, if given, says which of ``tasks`` gets a row; copies must have the same."""
    if task is None:
        return rows.repartition(*key).dropDuplicates([*key])
    return rows.repartitionById(tasks, F.col(task)).dropDuplicates([*key, task])


def delivered_days(delivered: DataFrame, key: str, day: str) -> DataFrame:
    """Each ``day`` of ``delivered``: its ``events``, whether any lacks its ``key`` (``no_key``), and
    whether any has its key on an earlier day too (``moved``). Only keys and days are shuffled."""
    before = F.lag(day).over(Window.partitionBy(key).orderBy(day))
    found = delivered.select(key, day).withColumn("moved", F.coalesce(before != F.col(day), F.lit(False)))
    return found.groupBy(day).agg(F.count("*").alias("events"), F.bool_or(F.col(key).isNull()).alias("no_key"), F.bool_or("moved").alias("moved"))


def with_task(rows: DataFrame, days: list[tuple[str, int]], key: str, day: str) -> tuple[DataFrame, int]:
    """``rows`` with the column ``_task``, and the number of tasks. Events are placed by day and,
    within it, by a hash of their key, and each task has as many places. So copies come together,
    a task writes to few days, and a large day is shared by many tasks. ``days`` are (day, events)."""
    first, places = 0, []
    for name, events in days:
        places.append((name, first, events))
        first += events
    # More tasks than the session asks for could make each task that sends rows buffer them.
    per_task = max(EVENTS_PER_TASK, ceil(first / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    known = rows.sparkSession.createDataFrame(places, f"`{day}` string, _first bigint, _events bigint")
    place = F.col("_first") + F.pmod(F.xxhash64(key), F.col("_events"))
    task = F.floor(place / per_task).cast("int")
    return rows.join(F.broadcast(known), day).withColumn("_task", task).drop("_first", "_events"), max(1, ceil(first / per_task))


def merge_delivery(warehouse: Warehouse, delivered: DataFrame, table: str, key: str = "event_key", day: str = "dt") -> None:
    """Add the events of ``delivered`` that ``table`` lacks, creating the table if absent.

    Rows with the same ``key`` are copies, on one ``day``, and one of them is stored, its values
    as delivered. Rows must have a key and a day, and a day must not be empty text, which no
    folder can be named by: else the delivery is refused."""
    # Few values reach the driver, one row for each delivered day; they prune the stored days.
    found = delivered_days(delivered, key, day).collect()
    days = [r[day] for r in found]
    if any(r.no_key for r in found) or None in days or "" in days:
        raise DeliveryError(f"every row needs values in {key} and {day}")
    create_day_table(warehouse, table, delivered, day)
    # Days that a stopped write had filled but not yet listed are found first.
    warehouse.spark.sql(f"ALTER TABLE {warehouse.name(table)} RECOVER PARTITIONS")
    stored = warehouse.read(table)
    known = stored.where(F.col(day).isin(days)).select(day, key)
    fresh = delivered.join(known, [day, key], "left_anti")
    if any(r.moved for r in found):
        fresh = one_row_each(fresh, key)
    # Whole rows are shuffled once, both to drop copies and to write each day to few files.
    placed, tasks = with_task(fresh, [(r[day], r.events) for r in found], key, day)
    warehouse.append_positional(one_row_each(placed, day, key, task="_task", tasks=tasks).select(*stored.columns), table)
