"""Extract rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from almanac.operators import extract
from almanac.plans import extracts
from almanac.warehouse import Warehouse

SCHEMA = "event_key bigint, dt string, visit_id bigint, destination string"
ROWS = [
    (1, "20240417", 30, "PS_PLAYER"),
    (2, "20240417", 20, "PS_PLAYER"),
    (2, "20240417", 20, "PS_PLAYER"),  # a re-delivered copy
    (3, "20240417", 10, "PS_PLAYER "),  # trailing space: another destination
    (4, "20240417", 5, "ps_player"),  # other case: another destination
    (5, "20240417", 1, None),  # no destination never matches
    (6, "20240416", None, "PS_PLAYER"),
    (7, "20240415", None, "PS_NEWS"),
    (8, "20240415", 9, "PS_NEWS"),
]


def _visits(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_daily_rows_follow_exact_matching(spark):
    got = {(r.dt, r.visit_id, r.date_name) for r in extract.daily_extract_rows(_visits(spark), "PS_PLAYER", "20240417", "20240416").collect()}
    assert got == {("20240417", 20, "run_date"), ("20240416", None, "previous_run_date")}


def test_equal_dates_give_two_rows(spark):
    rows = extract.daily_extract_rows(_visits(spark), "PS_PLAYER", "20240417", "20240417").collect()
    assert sorted((r.dt, r.visit_id, r.date_name) for r in rows) == [
        ("20240417", 20, "previous_run_date"),
        ("20240417", 20, "run_date"),
    ]


def test_daily_job_appends_once_and_creates_the_table(spark):
    wh = Warehouse.fresh(spark, "extract-test")
    out = extracts.daily_extract_job(spark, _visits(spark), wh, "PS_PLAYER", "20240417", "20240416")
    assert out.count() == 2 and wh.exists("extract_rows")
    extracts.daily_extract_job(spark, _visits(spark), wh, "PS_PLAYER", "20240417", "20240416")
    assert wh.read("extract_rows").count() == 4


def test_bound_parameters_match_only_exact_text(spark):
    _visits(spark).createOrReplaceTempView("small_visits")
    # Made-up hostile parameter values for the test.
    assert extract.parameterised_query(spark, "small_visits", "20240417", "PS_PLAYER' OR '1'='1", "run_date").count() == 0
    assert extract.parameterised_query(spark, "small_visits", "20240417x", "PS_PLAYER", "run_date").count() == 0
    assert extract.parameterised_query(spark, "small_visits", "20240417", "PS_PLAYER", "run_date").count() == 3


def test_first_row_per_day_puts_null_visits_last(spark):
    got = {r.dt: (r.visit_id, r.event_key) for r in extract.first_row_per_day(_visits(spark)).collect()}
    assert got == {"20240417": (1, 5), "20240416": (None, 6), "20240415": (9, 8)}


def test_weekly_rows_use_the_previous_reporting_monday(spark):
    visits = spark.createDataFrame([(1, "20240408", 7, "PS_PLAYER"), (2, "20240415", 3, "PS_PLAYER")], SCHEMA)
    rows = extracts.weekly_extract_rows(visits, "PS_PLAYER", dt.date(2024, 4, 17)).collect()
    assert [(r.dt, r.visit_id, r.date_name) for r in rows] == [("20240408", 7, "from_R")]
    sunday = extracts.weekly_extract_rows(visits, "PS_PLAYER", dt.date(2024, 4, 21)).collect()
    assert [(r.dt, r.visit_id) for r in sunday] == [("20240415", 3)]
