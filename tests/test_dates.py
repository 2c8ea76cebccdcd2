"""Run-date parsing and reporting-week rules on small rows, including odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almanac.functions import dates

D = dt.date


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20210427", D(2021, 4, 27)),
        ("20210427x", D(2021, 4, 27)),
        ("20240229", D(2024, 2, 29)),
        ("20230229", None),
        ("20210230", None),
        ("2021042", None),
        (" 20210427", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_compact_date(spark, text, expected):
    assert _one(spark, dates.parse_compact_date, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2021-04-27", D(2021, 4, 27)),
        ("2021-04-27 10:00", D(2021, 4, 27)),
        ("2021-4-7", D(2021, 4, 7)),
        ("2021-04-170", D(2021, 4, 17)),
        ("2021-02-30", None),
        (" 2021-04-27", None),
        ("   ", None),
        ("21-04-27", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_iso_date(spark, text, expected):
    assert _one(spark, dates.parse_iso_date, text) == expected


# Day, week floor, week ceiling, reporting Monday, previous week start and end.
CALENDAR_CASES = [
    (D(2021, 4, 24), D(2021, 4, 18), D(2021, 4, 25), D(2021, 4, 19), D(2021, 4, 12), D(2021, 4, 18)),
    (D(2021, 4, 25), D(2021, 4, 25), D(2021, 5, 2), D(2021, 4, 26), D(2021, 4, 19), D(2021, 4, 25)),
    (D(2021, 4, 26), D(2021, 4, 25), D(2021, 5, 2), D(2021, 4, 26), D(2021, 4, 19), D(2021, 4, 25)),
    (D(2021, 4, 27), D(2021, 4, 25), D(2021, 5, 2), D(2021, 4, 26), D(2021, 4, 19), D(2021, 4, 25)),
    (D(2021, 1, 1), D(2020, 12, 27), D(2021, 1, 3), D(2020, 12, 28), D(2020, 12, 21), D(2020, 12, 27)),
    (D(2024, 2, 29), D(2024, 2, 25), D(2024, 3, 3), D(2024, 2, 26), D(2024, 2, 19), D(2024, 2, 25)),
    (D(2024, 4, 17), D(2024, 4, 14), D(2024, 4, 21), D(2024, 4, 15), D(2024, 4, 8), D(2024, 4, 14)),
]


def test_calendar_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CALENDAR_CASES] + [(None,)], "d date")
    d = F.col("d")
    got = {
        r.d: tuple(r)[1:]
        for r in df.select(
            d,
            dates.week_floor(d),
            dates.week_ceiling(d),
            dates.week_monday(d),
            dates.previous_week_start(d),
            dates.previous_week_end(d),
        ).collect()
    }
    for day, *expected in CALENDAR_CASES:
        assert got[day] == tuple(expected), day
    assert got[None] == (None,) * 5


def test_week_laws_over_seven_years(spark):
    """The previous week is always Monday to Sunday and ends within a week of the
    run date; the day key parses back to the day."""
    days = spark.sql("SELECT explode(sequence(DATE'2019-01-01', DATE'2025-12-31')) AS d")
    d = F.col("d")
    checked = days.select(
        d,
        dates.previous_week_start(d).alias("s"),
        dates.previous_week_end(d).alias("e"),
        dates.parse_compact_date(dates.day_key(d)).alias("back"),
        dates.week_floor(d).alias("f"),
    )
    bad = checked.where(
        (F.dayofweek("s") != 2)
        | (F.dayofweek("e") != 1)
        | (F.datediff("e", "s") != 6)
        | (F.datediff("d", "e") < 0)
        | (F.datediff("d", "e") > 6)
        | (F.col("back") != d)
        | (F.dayofweek("f") != 1)
        | (F.datediff("d", "f") > 6)
    )
    assert checked.count() == 2557
    assert bad.count() == 0


def test_shift_date(spark):
    assert _one(spark, lambda c: dates.shift_date(c, weeks=-1, days=1), D(2024, 4, 17), "date") == D(2024, 4, 11)


def test_valid_requests_hold_back_bad_arguments(spark):
    from almanac.plans.calendar import argument_problems, valid_requests

    ddl = "run_id bigint, job_name string, run_date string, run_date_iso string, previous_run_date string"
    rows = [
        (1, "daily_extract", "20240417", "2024-04-17", "20240416"),
        (2, "daily_extract", "20240417", "2024-04-17", None),
        (3, "weekly_extract", "20240417", "2024-4-17", None),
        (4, "weekly_extract", " 20240417", "2024-04-17", None),
        (5, "daily_extract", "20240417", "", "20240416"),
    ]
    args = spark.createDataFrame(rows, ddl)
    assert sorted(r.run_id for r in valid_requests(args).collect()) == [1, 3]
    assert sorted((r.run_id, r.argument) for r in argument_problems(args).collect()) == [
        (2, "previous_run_date"), (4, "run_date"), (5, "run_date_iso"),
    ]
