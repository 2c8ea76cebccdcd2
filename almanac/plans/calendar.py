"""Reporting calendar of scheduler requests.

Every request in ``run_args`` carries a compact run date (``yyyyMMdd``), the same
date in ISO form and, for daily extracts, a previous run date. These jobs parse the
arguments, derive the reporting weeks and quarantine arguments that do not parse.
All of it is per-row expressions in one projection of ``run_args``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import dates
from almanac.session import read_table
from almanac.warehouse import Warehouse

# Weeks and days moved by the shift report.
SHIFT_WEEKS = -1
SHIFT_DAYS = 1


def _run_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    args = read_table(spark, tables_dir, "run_args")
    return args.select("run_id", dates.parse_compact_date(F.col("run_date")).alias("run_day"))


def parsed_compact_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_date as stored, and run_day parsed from its leading yyyyMMdd."""
    args = read_table(spark, tables_dir, "run_args")
    return args.select("run_id", "run_date", dates.parse_compact_date(F.col("run_date")).alias("run_day"))


def parsed_iso_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_date_iso as stored, and run_day_iso parsed from its leading y-m-d."""
    args = read_table(spark, tables_dir, "run_args")
    return args.select("run_id", "run_date_iso", dates.parse_iso_date(F.col("run_date_iso")).alias("run_day_iso"))


def shifted_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run date moved by one week back and one day forward."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select("run_id", d, dates.shift_date(d, SHIFT_WEEKS, SHIFT_DAYS).alias("shifted"))


def run_week_floors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_day and the Sunday on or before it."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select("run_id", d, dates.week_floor(d).alias("week_start"))


def run_week_ceilings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_day and the first Sunday strictly after it."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select("run_id", d, dates.week_ceiling(d).alias("week_end"))


def run_week_mondays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_day and the reporting Monday of its week."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select("run_id", d, dates.week_monday(d).alias("monday"))


def run_previous_mondays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_day and the reporting Monday of the week before."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select("run_id", d, dates.previous_monday(d).alias("last_monday"))


def run_previous_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_day and the previous reporting week's first and last day."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select(
        "run_id", d, dates.previous_week_start(d).alias("week_start"), dates.previous_week_end(d).alias("week_end")
    )


def run_day_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """run_id, run_day and its eight-character day key."""
    d = F.col("run_day")
    return _run_days(spark, tables_dir).select("run_id", d, dates.day_key(d).alias("key"))


def request_calendar(run_args: DataFrame) -> DataFrame:
    """The full reporting calendar of every request, from both date arguments."""
    d = dates.parse_compact_date(F.col("run_date"))
    iso = dates.parse_iso_date(F.col("run_date_iso"))
    parsed = run_args.select("run_id", d.alias("run_day"), iso.alias("run_day_iso"))
    d, iso = F.col("run_day"), F.col("run_day_iso")
    return parsed.select(
        "run_id",
        d,
        iso,
        dates.week_monday(d).alias("monday"),
        dates.previous_monday(d).alias("last_monday"),
        dates.previous_week_start(d).alias("week_start"),
        dates.previous_week_end(d).alias("week_end"),
        dates.day_key(dates.previous_week_start(d)).alias("start_key"),
        dates.week_monday(iso).alias("monday_iso"),
        dates.previous_monday(iso).alias("last_monday_iso"),
    )


def run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting calendar of every scheduler request."""
    return request_calendar(read_table(spark, tables_dir, "run_args"))


def argument_problems(run_args: DataFrame) -> DataFrame:
    """One row per run-date argument that does not parse: run_id, argument, raw_value.

    run_date and run_date_iso are checked on every request, previous_run_date on
    daily extracts. Leading white space, blanks, empty strings and nulls are bad.
    """
    daily = F.col("job_name") == F.lit("daily_extract")
    checks = F.array(
        F.struct(F.lit("run_date").alias("argument"), F.col("run_date").alias("raw_value"),
                 dates.parse_compact_date(F.col("run_date")).isNull().alias("bad")),
        F.struct(F.lit("run_date_iso").alias("argument"), F.col("run_date_iso").alias("raw_value"),
                 dates.parse_iso_date(F.col("run_date_iso")).isNull().alias("bad")),
        F.struct(F.lit("previous_run_date").alias("argument"), F.col("previous_run_date").alias("raw_value"),
                 (daily & dates.parse_compact_date(F.col("previous_run_date")).isNull()).alias("bad")),
    )
    return (
        run_args.select("run_id", F.inline(checks))
        .where(F.col("bad"))
        .select("run_id", "argument", "raw_value")
    )


def valid_requests(run_args: DataFrame) -> DataFrame:
    """Requests with no bad argument: the ones the extract jobs may run."""
    return run_args.join(argument_problems(run_args).select("run_id"), "run_id", "left_anti")


def quarantine_arguments(warehouse: Warehouse, run_args: DataFrame, table: str = "run_args_quarantine") -> DataFrame:
    """Replace ``table`` with the arguments that do not parse, and return it."""
    warehouse.replace(argument_problems(run_args), table)
    return warehouse.read(table)


def run_args_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine table of scheduler requests: one row per argument that does not parse."""
    return quarantine_arguments(Warehouse.fresh(spark, "run-args"), read_table(spark, tables_dir, "run_args"))


# The same results stated in standard SQL over the input tables (DuckDB dialect,
# where dayofweek is 0 on Sunday); the tests compare each job with its statement.
_PARSED_RUN_ARGS_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(run_date, '^[0-9]{8}')
         THEN CAST(try_strptime(substr(run_date, 1, 8), '%Y%m%d') AS DATE) END AS run_day,
    CASE WHEN regexp_matches(run_date_iso, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN CAST(try_strptime(regexp_extract(run_date_iso, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d') AS DATE)
    END AS run_day_iso,
    CASE WHEN regexp_matches(previous_run_date, '^[0-9]{8}')
         THEN CAST(try_strptime(substr(previous_run_date, 1, 8), '%Y%m%d') AS DATE) END AS previous_day
  FROM run_args
), weeks AS (
  SELECT *,
    run_day - CAST(dayofweek(run_day) AS INTEGER) AS floor_day,
    (run_day - 7) - CAST(dayofweek(run_day - 7) AS INTEGER) AS floor_before,
    run_day_iso - CAST(dayofweek(run_day_iso) AS INTEGER) AS floor_iso,
    (run_day_iso - 7) - CAST(dayofweek(run_day_iso - 7) AS INTEGER) AS floor_iso_before
  FROM parsed
)
"""

PARSED_COMPACT_DATES_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_date, run_day FROM weeks"
PARSED_ISO_DATES_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_date_iso, run_day_iso FROM weeks"
SHIFTED_RUN_DATES_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, run_day + (7 * -1 + 1) AS shifted FROM weeks"
WEEK_FLOORS_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, floor_day AS week_start FROM weeks"
WEEK_CEILINGS_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, floor_day + 7 AS week_end FROM weeks"
WEEK_MONDAYS_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, floor_day + 1 AS monday FROM weeks"
PREVIOUS_MONDAYS_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, floor_before + 1 AS last_monday FROM weeks"
PREVIOUS_WEEKS_SQL = (
    _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, floor_before + 1 AS week_start, floor_before + 7 AS week_end FROM weeks"
)
DAY_KEYS_SQL = _PARSED_RUN_ARGS_SQL + "SELECT run_id, run_day, strftime(run_day, '%Y%m%d') AS key FROM weeks"
REQUEST_CALENDAR_SQL = _PARSED_RUN_ARGS_SQL + """
SELECT run_id, run_day, run_day_iso, floor_day + 1 AS monday, floor_before + 1 AS last_monday,
       floor_before + 1 AS week_start, floor_before + 7 AS week_end,
       strftime(floor_before + 1, '%Y%m%d') AS start_key,
       floor_iso + 1 AS monday_iso, floor_iso_before + 1 AS last_monday_iso
FROM weeks
"""
ARGUMENT_PROBLEMS_SQL = _PARSED_RUN_ARGS_SQL + """
SELECT run_id, 'run_date' AS argument, run_date AS raw_value FROM weeks WHERE run_day IS NULL
UNION ALL
SELECT run_id, 'run_date_iso', run_date_iso FROM weeks WHERE run_day_iso IS NULL
UNION ALL
SELECT run_id, 'previous_run_date', previous_run_date FROM weeks
WHERE job_name = 'daily_extract' AND previous_day IS NULL
"""
