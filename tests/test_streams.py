"""Streaming jobs over a source folder whose files arrive in turns: results match the
batch answers, and a restart with the same checkpoint repeats and loses nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from almanac.session import new_run_dir
from almanac.streaming import extract_stream, file_sync, staged_publish
from almanac.warehouse import Warehouse
from tests.compare import assert_same_bag
from tests.conftest import tables_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _arrive(table, folder: str, name: str, rows: slice) -> None:
    os.makedirs(_local(folder), exist_ok=True)
    pq.write_table(table.slice(rows.start, rows.stop - rows.start), os.path.join(_local(folder), name))


def test_file_sync_resumes_without_copying_twice(spark):
    src = pq.read_table(f"{tables_dir('odd')}/staged_objects.parquet")
    run = new_run_dir(spark, "sync-test")
    source, dest, ckpt = f"{run}/source", f"{run}/dest", f"{run}/checkpoint"
    schema = spark.read.parquet(f"{tables_dir('odd')}/staged_objects.parquet").schema
    half = src.num_rows // 2
    _arrive(src, source, "part-1.parquet", slice(0, half))
    file_sync.sync_uploads(spark, source, schema, dest, ckpt)
    first = file_sync.synced_uploads(spark, dest).count()
    _arrive(src, source, "part-2.parquet", slice(half, src.num_rows))
    _arrive(src, source, "part-3.parquet", slice(0, half))
    file_sync.sync_uploads(spark, source, schema, dest, ckpt)
    file_sync.sync_uploads(spark, source, schema, dest, ckpt)
    got = [tuple(r) for r in file_sync.synced_uploads(spark, dest).collect()]
    expected = {(r["object_key"], r["staged_at"], r["body"]) for r in src.to_pylist()}
    assert first <= len(got)
    assert_same_bag(got, list(expected), "synced uploads")


def test_a_batch_is_matched_with_its_own_days(spark):
    # Made-up uploads of three days.
    rows = [(f"k{i}", dt.datetime(2024, 4, 1 + i % 3, 9), f"body {i}") for i in range(9)]
    uploads = file_sync.distinct_uploads(spark.createDataFrame(rows, "object_key string, staged_at timestamp_ntz, body string"))
    dest = f"{new_run_dir(spark, 'day-test')}/dest"
    uploads.write.partitionBy(file_sync.DAY).parquet(dest)
    batch = uploads.where("object_key = 'k1'")
    stored = file_sync.same_days(file_sync.read_if_present(spark, dest), batch)
    plan = file_sync.missing_rows(batch, stored, file_sync.UPLOAD_KEY)._jdf.queryExecution().executedPlan().toString()
    assert "staged_day" in plan.split("PartitionFilters: [")[1].split("]")[0] and "20240402" in plan
    assert {r.object_key for r in stored.collect()} == {"k1", "k4", "k7"}


def test_uploads_are_exchanged_both_ways(spark):
    run = new_run_dir(spark, "exchange-test")
    make = lambda keys: spark.createDataFrame([(k, dt.datetime(2024, 4, ord(k) % 9 + 1), f"of {k}") for k in keys], "object_key string, staged_at timestamp_ntz, body string")
    for name, keys in (("one", "abc"), ("other", "cde")):
        file_sync.distinct_uploads(make(keys)).write.partitionBy(file_sync.DAY).parquet(f"{run}/{name}")
    for _ in range(2):
        file_sync.exchange_uploads(spark, f"{run}/one", f"{run}/other", f"{run}/checkpoint")
        for name in ("one", "other"):
            assert_same_bag(file_sync.synced_uploads(spark, f"{run}/{name}").collect(), make("abcde").collect(), name)


def test_extract_stream_counts_late_rows(spark):
    visits = pq.read_table(f"{tables_dir('sf0.01')}/visits.parquet")
    run = new_run_dir(spark, "extract-stream-test")
    source, ckpt = f"{run}/source", f"{run}/checkpoint"
    wh = Warehouse(spark, f"{run}/warehouse")
    schema = spark.read.parquet(f"{tables_dir('sf0.01')}/visits.parquet").schema
    order = visits.sort_by([("visit_id", "descending")])
    half = order.num_rows // 2
    _arrive(order, source, "part-1.parquet", slice(0, half))
    extract_stream.keep_extract_current(spark, source, schema, wh, "extract_rows", ckpt, "PS_PLAYER", "run_date")
    _arrive(order, source, "part-2.parquet", slice(half, order.num_rows))
    extract_stream.keep_extract_current(spark, source, schema, wh, "extract_rows", ckpt, "PS_PLAYER", "run_date")
    expected = {}
    for r in visits.to_pylist():
        if r["destination"] == "PS_PLAYER":
            best = expected.get(r["dt"], "none")
            v = r["visit_id"]
            expected[r["dt"]] = v if best == "none" else (best if v is None or (best is not None and best <= v) else v)
    got = [tuple(r) for r in wh.read("extract_rows").collect()]
    assert_same_bag(got, [(k, v, "run_date") for k, v in expected.items()], "extract rows")


def test_uploads_with_one_key_and_time_both_load_and_a_missing_log_row_is_added(spark, monkeypatch):
    # Made-up uploads: two bodies under one key and time, arriving together or in turn.
    at, header = dt.datetime(2024, 4, 1), "dt,visit_id,destination,minutes,run_day,note\n"
    rows = [("k", at, "t", f"{header}20240401,{i},A,1.5,2024-04-01,x\n") for i in (1, 2)]
    uploads = spark.createDataFrame(rows, "object_key string, staged_at timestamp_ntz, target_table string, body string")
    for batches in ([uploads], [uploads.where("body like '%,1,A%'"), uploads]):
        wh = Warehouse.fresh(spark, "one-key-test")
        for batch in batches:
            staged_publish.publish_micro_batch(wh, batch)
        assert sorted(r.visit_id for r in wh.read("t").collect()) == [1, 2]
        assert wh.read("t_history").count() == 2 and wh.read("t_latest").count() == 1

    def stopped(*args):
        raise RuntimeError("stopped before the log write")

    wh = Warehouse.fresh(spark, "log-test")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "append_load_log", stopped)
        with pytest.raises(RuntimeError):
            staged_publish.publish_micro_batch(wh, uploads)
    for _ in range(2):
        staged_publish.publish_micro_batch(wh, uploads)
        assert (wh.read("t").count(), wh.read("t_history").count()) == (2, 2)


def test_latest_uploads_are_found_once_for_all_targets_and_days_get_few_files(spark, monkeypatch):
    # Made-up uploads: sent twice, of two days, without a time, without a record and with a bad number.
    header, record = "dt,visit_id,destination,minutes,run_day,note\n", "20240401,{},A,1.5,2024-04-01,x\n"
    rows = [(f"k{i}", dt.datetime(2024, 4, 1 + i % 2, 9, i), "days", header + record.format(i)) for i in range(40)]
    rows += [("k", None, "untimed", header + record.format(1)), (None, dt.datetime(2024, 4, 1), "unnamed", header + record.format(1))]
    rows += [("empty", dt.datetime(2024, 4, 9), "days", header), ("bad", dt.datetime(2024, 4, 9), "days", header + record.format("x"))]
    uploads = spark.createDataFrame(rows * 2, "object_key string, staged_at timestamp_ntz, target_table string, body string")
    wh, latest, calls = Warehouse.fresh(spark, "odd-uploads"), staged_publish.staged_csv.latest_uploads, []
    with monkeypatch.context() as patch:
        patch.setattr(staged_publish.staged_csv, "latest_uploads", lambda frame: calls.append(frame) or latest(frame))
        staged_publish.publish_micro_batch(wh, uploads)
    assert len(calls) == 1
    assert len(wh.read("days").inputFiles()) == 2
    state = {t: tuple(wh.read(f"{t}{end}").count() for end in ("", "_latest", "_history")) for t in ("days", "untimed", "unnamed")}
    # Uploads that can't be told by name and time are stored, but are never the latest.
    assert state == {"days": (40, 1, 40), "untimed": (1, 0, 1), "unnamed": (1, 0, 1)}
    assert wh.read("days_latest").first().visit_id == 39
    assert [r.object_key for r in wh.read("staged_upload_failures").collect()] == ["bad"]
