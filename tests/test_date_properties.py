"""Property checks of the calendar expressions against Python's own date arithmetic,
on generated dates with generated trailing text."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almanac.functions import dates

DATES = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))
SUFFIXES = st.sampled_from(["", "x", " 10:00", "T00:00:00Z", "-extra", "9"])


def _sunday_floor(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=(d.weekday() + 1) % 7)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(DATES, SUFFIXES), min_size=50, max_size=200))
def test_parsing_and_weeks_match_python(spark, cases):
    rows = [(d, d.strftime("%Y%m%d") + s, f"{d.year:04d}-{d.month}-{d.day}" + s, s) for d, s in cases]
    df = spark.createDataFrame(rows, "d date, compact string, iso string, suffix string")
    d = F.col("d")
    out = df.select(
        "d",
        "suffix",
        dates.parse_compact_date(F.col("compact")).alias("compact"),
        dates.parse_iso_date(F.col("iso")).alias("iso"),
        dates.week_floor(d).alias("floor"),
        dates.week_ceiling(d).alias("ceiling"),
        dates.previous_monday(d).alias("last_monday"),
        dates.previous_week_end(d).alias("week_end"),
        dates.day_key(d).alias("key"),
    ).collect()
    for r in out:
        # A digit after the eight digits still leaves the first eight as the date.
        assert r.compact == r.d
        # Day digits are read greedily: a one-digit day followed by a digit is read
        # as a two-digit day, which is another date or none.
        if not (r.d.day < 10 and r.suffix[:1].isdigit()):
            assert r.iso == r.d
        assert r.floor == _sunday_floor(r.d)
        assert r.ceiling == _sunday_floor(r.d) + dt.timedelta(days=7)
        assert r.last_monday == _sunday_floor(r.d - dt.timedelta(days=7)) + dt.timedelta(days=1)
        assert r.week_end == _sunday_floor(r.d - dt.timedelta(days=7)) + dt.timedelta(days=7)
        assert r.key == r.d.strftime("%Y%m%d")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="0123456789-x ", max_size=12), min_size=50, max_size=200))
def test_parsing_never_invents_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select(
        "s", dates.parse_compact_date(F.col("s")).alias("c"), dates.parse_iso_date(F.col("s")).alias("i")
    ).collect()
    for r in out:
        if r.c is not None:
            assert r.s[:8] == r.c.strftime("%Y%m%d")
        if r.i is not None:
            y, m, rest = r.s.split("-", 2)
            assert (int(y), int(m)) == (r.i.year, r.i.month) and len(y) == 4
            assert rest.startswith(str(r.i.day)) or rest.startswith(f"{r.i.day:02d}")
