"""The day-partitioned events table: deliveries in any order and split leave the same table."""

from __future__ import annotations

import pytest

from almanac.operators import day_table
from almanac.operators.day_table import DeliveryError, merge_delivery, one_row_each
from almanac.warehouse import Warehouse

EVENTS = [(i, f"2024040{i % 4 + 1}" if i % 9 else "d/ 1=%é", None if i % 5 else "NA", float("nan") if i % 3 else 0.5) for i in range(60)]
DDL = "event_key long, dt string, note string, played double"


def _stored(wh: Warehouse) -> list[str]:
    return sorted(map(repr, wh.read("events").select("event_key", "dt", "note", "played").collect()))


def _files(wh: Warehouse, day: str) -> set[str]:
    return {r[0] for r in wh.read("events").where(f"dt = '{day}'").selectExpr("_metadata.file_path").collect()}


def test_repeated_split_and_reordered_deliveries_leave_the_same_table(spark):
    frame = lambda rows: spark.createDataFrame(rows, DDL)
    ways = ([EVENTS], [EVENTS * 3, EVENTS], [EVENTS[::-1][:25], EVENTS[20:50], EVENTS], [EVENTS[i::3] for i in (2, 0, 1)])
    expected = sorted(map(repr, frame(EVENTS).collect()))
    for deliveries in ways:
        wh = Warehouse.fresh(spark, "deliveries")
        for rows in deliveries:
            merge_delivery(wh, frame(rows), "events")
        assert _stored(wh) == expected


def test_other_days_keep_their_files(spark):
    wh = Warehouse.fresh(spark, "other-days")
    merge_delivery(wh, spark.createDataFrame(EVENTS, DDL), "events")
    before = {day: _files(wh, day) for day in ("20240401", "20240402")}
    merge_delivery(wh, spark.createDataFrame([(900, "20240402", "late", 1.0)], DDL), "events")
    assert _files(wh, "20240401") == before["20240401"]
    assert _files(wh, "20240402") > before["20240402"]


def test_a_day_is_read_from_its_folder_only(spark):
    wh = Warehouse.fresh(spark, "day-scan")
    merge_delivery(wh, spark.createDataFrame(EVENTS, DDL), "events")
    plan = wh.read("events").where("dt = '20240401'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "20240401" in plan


def test_a_delivery_that_stopped_before_its_days_were_listed_is_not_doubled(spark):
    wh = Warehouse.fresh(spark, "stopped-delivery")
    merge_delivery(wh, spark.createDataFrame(EVENTS, DDL), "events")
    wh.spark.sql(f"ALTER TABLE {wh.name('events')} DROP PARTITION (dt = '20240403')")
    location = wh.spark.sql(f"DESCRIBE FORMATTED {wh.name('events')}").where("col_name = 'Location'").first()[1]
    spark.createDataFrame([e for e in EVENTS if e[1] == "20240403"], DDL).drop("dt").write.mode("overwrite").parquet(f"{location}/dt=20240403")
    merge_delivery(wh, spark.createDataFrame(EVENTS, DDL), "events")
    assert _stored(wh) == sorted(map(repr, spark.createDataFrame(EVENTS, DDL).collect()))


@pytest.mark.parametrize("row", [(None, "20240401", "", 1.0), (1, None, "", 1.0), (1, "", "", 1.0)])
def test_rows_without_key_or_day_are_refused(spark, row):
    wh = Warehouse.fresh(spark, "refused")
    with pytest.raises(DeliveryError):
        merge_delivery(wh, spark.createDataFrame([row], DDL), "events")
    assert not wh.exists("events")


def test_rows_are_shuffled_before_copies_are_dropped(spark):
    distinct = one_row_each(spark.createDataFrame(EVENTS + EVENTS, DDL), "event_key")
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]
    assert distinct.count() == len({e[0] for e in EVENTS})


def test_whole_rows_are_shuffled_once(spark, monkeypatch):
    wh, append, plans = Warehouse.fresh(spark, "one-shuffle"), Warehouse.append_positional, []

    def seen(self, df, table):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        append(self, df, table)

    monkeypatch.setattr(Warehouse, "append_positional", seen)
    merge_delivery(wh, spark.createDataFrame(EVENTS * 2, DDL), "events")
    assert len([line for line in plans[0].splitlines() if "- Exchange " in line]) == 1


def test_a_large_day_is_shared_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(day_table, "EVENTS_PER_TASK", 20)
    rows = [(i, "20240401" if i % 5 else f"202405{i % 30 + 1:02}", None, 1.0) for i in range(200)]
    wh = Warehouse.fresh(spark, "large-day")
    merge_delivery(wh, spark.createDataFrame(rows * 2, DDL), "events")
    assert _stored(wh) == sorted(map(repr, spark.createDataFrame(rows, DDL).collect()))
    assert len(_files(wh, "20240401")) > 5
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed, tasks = day_table.with_task(spark.createDataFrame(rows, DDL), [("20240401", 1000 * most)], "event_key", "dt")
    assert tasks == most and placed.where("_task < 0 or _task >= " + str(most)).isEmpty()
    merge_delivery(wh, spark.createDataFrame([], DDL), "events")
    assert wh.read("events").count() == 200


def test_a_key_that_comes_on_several_days_of_a_delivery_is_stored_once(spark):
    wh = Warehouse.fresh(spark, "moved-key")
    rows = [(1, "20240401", "a", 1.0), (1, "20240402", "b", 1.0), (1, "20240403", "c", 1.0), (2, "20240402", "d", 1.0)]
    merge_delivery(wh, spark.createDataFrame(rows, DDL), "events")
    assert sorted(r.event_key for r in wh.read("events").collect()) == [1, 2]
