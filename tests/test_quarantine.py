"""What can't be read is kept apart, in tables of its own. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from almanac.plans import audience, calendar
from almanac.sources import programme_docs
from almanac.warehouse import Warehouse

DOCS_DDL = "doc_id long, pid string, fetched_at timestamp_ntz, body string"
NOW = dt.datetime(2024, 4, 1)


def test_bad_arguments_are_quarantined(spark):
    wh = Warehouse.fresh(spark, "quarantine-test")
    ddl = "run_id long, job_name string, run_date string, run_date_iso string, previous_run_date string"
    args = spark.createDataFrame([(1, "daily_extract", "20240401", "2024-04-01", " 20240331"), (2, "weekly_extract", None, "2024-04-01", None)], ddl)
    expected = [(1, "previous_run_date", " 20240331"), (2, "run_date", None)]
    assert sorted(map(tuple, calendar.quarantine_arguments(wh, args).collect())) == expected
    assert sorted(map(tuple, wh.read("run_args_quarantine").collect())) == expected


def test_bodies_that_are_no_documents_are_quarantined(spark):
    wh = Warehouse.fresh(spark, "quarantine-test")
    rows = [(1, "a", NOW, '{"programme": {"title": "A"}}'), (2, "b", NOW, "<html>"), (3, "c", NOW, '{"programme": {"ti')]
    docs = spark.createDataFrame(rows, DOCS_DDL)
    flat = programme_docs.load_documents(wh, docs, "programmes")
    assert [(r.doc_id, r.title) for r in flat.collect()] == [(1, "A")]
    assert flat.columns == programme_docs.flat_documents(docs).columns
    assert sorted(map(tuple, wh.read("programmes_quarantine").collect())) == rows[1:]
    programme_docs.load_documents(wh, docs.limit(0), "programmes")
    assert wh.read("programmes").isEmpty() and wh.read("programmes_quarantine").isEmpty()


def test_titles_that_are_not_text_are_left_out(spark, tmp_path):
    bodies = ['{"programme": {"title": "1", "type": 5}}', '{"programme": {"title": 123, "type": "x"}}', '{"programme": {"title": {"a": "b"}}}']
    docs = [(i, str(i), NOW, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(docs, DOCS_DDL).write.parquet(f"{tmp_path}/programme_docs.parquet")
    visits = [(i, str(i), i, "a", 1.0) for i in range(3)]
    ddl = "event_key long, programme_pid string, visit_id long, audience_id string, playback_seconds double"
    spark.createDataFrame(visits, ddl).write.parquet(f"{tmp_path}/visits.parquet")
    found = audience.programme_audience(spark, str(tmp_path)).orderBy("programme_pid").collect()
    assert [(r.title, r.programme_type) for r in found] == [("1", None), (None, "x"), (None, None)]
