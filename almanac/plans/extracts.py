"""Labelled extracts of the visits table.

The daily extract appends, for a run date and a previous run date, one row per date
with the destination's lowest visit id; the weekly extract appends one row for the
Monday of the previous reporting week. The backfills run every scheduler request at
once: the requests are tiny, so visits are first cut down to the requested
(day, destination) pairs and reduced per pair, then joined to the requests.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions import dates
from almanac.operators import extract
from almanac.session import read_table
from almanac.warehouse import EXTRACT_TABLE_DDL, Warehouse

log = logging.getLogger(__name__)

# Parameters of the checked example runs.
DESTINATION = "PS_PLAYER"
RUN_DATE = "20240417"
PREVIOUS_RUN_DATE = "20240416"
RUN_DATE_ISO = "2024-04-17"
WEEKLY_LABEL = "from_R"
EXTRACT_TABLE = "extract_rows"
LIMIT_N = 10


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits table of ``tables_dir``."""
    return read_table(spark, tables_dir, "visits")


def day_partition_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of day 20240417."""
    return extract.day_partition_scan(visits(spark, tables_dir), RUN_DATE)


def filter_destination_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visits of one destination on one day."""
    return extract.filter_destination_day(visits(spark, tables_dir), DESTINATION, RUN_DATE)


def project_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dt, visit_id and the label of every visit."""
    return extract.project_labelled(visits(spark, tables_dir), ("dt", "visit_id"), "run_date")


def union_labelled_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-date rows and previous-run-date rows of one destination, as a bag."""
    v = visits(spark, tables_dir)
    current = extract.project_labelled(extract.filter_destination_day(v, DESTINATION, RUN_DATE), label="run_date")
    previous = extract.project_labelled(
        extract.filter_destination_day(v, DESTINATION, PREVIOUS_RUN_DATE), label="previous_run_date"
    )
    return extract.union_labelled_extracts(current, previous)


def first_row_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first visit of every day by visit id, then event key."""
    return extract.first_row_per_day(visits(spark, tables_dir))


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten visits with the smallest event keys."""
    return extract.limit_rows(visits(spark, tables_dir), LIMIT_N)


def parameterised_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored labelled-extract statement with its four parameters bound."""
    visits(spark, tables_dir).createOrReplaceTempView("visits")
    return extract.parameterised_query(spark, "visits", RUN_DATE, DESTINATION, "run_date")


def insert_select(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Create the extract table empty, append one labelled day of a destination to it,
    and return the table."""
    wh = warehouse or Warehouse.fresh(spark, "insert-select")
    wh.create_with_ddl_if_absent(EXTRACT_TABLE, EXTRACT_TABLE_DDL)
    rows = extract.project_labelled(
        extract.filter_destination_day(visits(spark, tables_dir), DESTINATION, RUN_DATE), label="run_date"
    )
    wh.append_positional(rows, EXTRACT_TABLE)
    return wh.read(EXTRACT_TABLE)


# The daily extract as a stored statement: both run dates, the destination and the
# source are bound, never pasted into the text.
DAILY_EXTRACT_SQL = """
SELECT v.dt, min(v.visit_id) AS visit_id, l.date_name
FROM {source} v
JOIN VALUES (:run_date, 'run_date'), (:previous_run_date, 'previous_run_date') AS l(dt, date_name)
  ON v.dt = l.dt
WHERE v.destination = :destination AND v.dt IN (:run_date, :previous_run_date)
GROUP BY v.dt, l.date_name
"""


def daily_extract_job(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    destination: str,
    run_date: str,
    previous_run_date: str,
    table: str = EXTRACT_TABLE,
) -> DataFrame:
    """Append the day rows of ``run_date`` and ``previous_run_date`` to ``table`` in one
    write, creating the table if absent. Returns the rows appended."""
    rows = spark.sql(
        DAILY_EXTRACT_SQL,
        args={"run_date": run_date, "previous_run_date": previous_run_date, "destination": destination},
        source=source,
    )
    warehouse.create_with_ddl_if_absent(table, EXTRACT_TABLE_DDL)
    warehouse.append_positional(rows.select("dt", F.col("visit_id").cast("bigint"), "date_name"), table)
    return warehouse.read(table)


def daily_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract of one destination for a run date and its previous run date."""
    wh = Warehouse.fresh(spark, "daily-extract")
    return daily_extract_job(spark, visits(spark, tables_dir), wh, DESTINATION, RUN_DATE, PREVIOUS_RUN_DATE)


def weekly_extract_job(
    spark: SparkSession,
    source: DataFrame,
    warehouse: Warehouse,
    destination: str,
    run_date: str | None = None,
    run_date_iso: str | None = None,
    as_of: dt.date | None = None,
    label: str = WEEKLY_LABEL,
    table: str = EXTRACT_TABLE,
) -> DataFrame:
    """Append at most one row for the Monday of the previous reporting week of ``as_of``
    (default today). The two run-date arguments are parsed and reported only."""
    day = as_of or dt.date.today()
    if run_date is not None or run_date_iso is not None:
        parsed = spark.range(1).select(
            dates.parse_compact_date(F.lit(run_date).cast("string")).alias("run_day"),
            dates.parse_iso_date(F.lit(run_date_iso).cast("string")).alias("run_day_iso"),
        ).first()
        log.info("weekly extract arguments %r %r parse as %s %s", run_date, run_date_iso, parsed.run_day, parsed.run_day_iso)
    rows = weekly_extract_rows(source, destination, day, label)
    warehouse.create_with_ddl_if_absent(table, EXTRACT_TABLE_DDL)
    warehouse.append_positional(rows, table)
    return warehouse.read(table)


def weekly_extract_rows(source: DataFrame, destination: str, as_of: dt.date, label: str = WEEKLY_LABEL) -> DataFrame:
    """At most one row: the Monday of the previous reporting week of ``as_of`` as a day
    key, with the destination's lowest visit id that day. The day key is computed
    from a literal, so it folds to a constant that is pushed into the scan."""
    target = dates.day_key(dates.previous_monday(F.lit(as_of)))
    return (
        source.where((F.col("dt") == target) & (F.col("destination") == F.lit(destination)))
        .groupBy("dt")
        .agg(F.min("visit_id").alias("visit_id"))
        .select("dt", "visit_id", F.lit(label).alias("date_name"))
    )


def weekly_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly extract for an as-of date: the previous reporting week's Monday."""
    wh = Warehouse.fresh(spark, "weekly-extract")
    return weekly_extract_job(
        spark, visits(spark, tables_dir), wh, DESTINATION, RUN_DATE, RUN_DATE_ISO, dt.date(2024, 4, 17)
    )


def requested_day_rows(requests: DataFrame, source: DataFrame) -> DataFrame:
    """Join (run_id, dt, destination, date_name) requests to the lowest visit id of
    each requested (dt, destination). Visits are reduced where they are read, before any
    shuffle, so a hot destination never lands whole in one task however many requests
    there are."""
    per_pair = source.groupBy("dt", "destination").agg(F.min("visit_id").alias("visit_id"))
    return requests.join(per_pair, ["dt", "destination"]).select("run_id", "dt", "visit_id", "date_name")


def daily_extract_requests(run_args: DataFrame) -> DataFrame:
    """(run_id, dt, destination, date_name) for both dates of every daily request;
    dates that do not parse give no pair."""
    pairs = F.array(
        F.struct(dates.day_key(dates.parse_compact_date(F.col("run_date"))).alias("dt"), F.lit("run_date").alias("date_name")),
        F.struct(
            dates.day_key(dates.parse_compact_date(F.col("previous_run_date"))).alias("dt"),
            F.lit("previous_run_date").alias("date_name"),
        ),
    )
    return (
        run_args.where(F.col("job_name") == F.lit("daily_extract"))
        .select("run_id", "destination", F.inline(pairs))
        .where(F.col("dt").isNotNull())
    )


def weekly_extract_requests(run_args: DataFrame, label: str = WEEKLY_LABEL) -> DataFrame:
    """(run_id, destination, dt, date_name) of every weekly request whose date parses."""
    as_of = dates.parse_compact_date(F.col("run_date"))
    return (
        run_args.where(F.col("job_name") == F.lit("weekly_extract"))
        .select(
            "run_id",
            "destination",
            dates.day_key(dates.previous_monday(as_of)).alias("dt"),
            F.lit(label).alias("date_name"),
        )
        .where(F.col("dt").isNotNull())
    )


def _compact_key(column: str):
    return dates.day_key(dates.parse_compact_date(F.col(column)))


def all_request_dates(run_args: DataFrame, weekly_label: str = WEEKLY_LABEL) -> DataFrame:
    """Every date an extract request asks for, parsed or not: run_id, job_name,
    destination, date_name and dt (null when the argument does not parse)."""
    daily = F.array(
        F.struct(F.lit("run_date").alias("date_name"), _compact_key("run_date").alias("dt")),
        F.struct(F.lit("previous_run_date").alias("date_name"), _compact_key("previous_run_date").alias("dt")),
    )
    weekly = F.array(
        F.struct(
            F.lit(weekly_label).alias("date_name"),
            dates.day_key(dates.previous_monday(dates.parse_compact_date(F.col("run_date")))).alias("dt"),
        )
    )
    asked = F.when(F.col("job_name") == F.lit("daily_extract"), daily).when(
        F.col("job_name") == F.lit("weekly_extract"), weekly
    )
    return run_args.select("run_id", "job_name", "destination", F.inline(asked))


def request_gaps(run_args: DataFrame, source: DataFrame) -> DataFrame:
    """Requested extract dates that give no row, with the reason: ``unparsed_date``
    when the argument is not a date, ``no_visits`` when visits hold no row of that day
    and destination. Visits are reduced to the distinct (day, destination) pairs
    they hold where they are read, before any shuffle."""
    asked = all_request_dates(run_args)
    present = source.select("dt", "destination").distinct()
    unparsed = asked.where(F.col("dt").isNull()).withColumn("reason", F.lit("unparsed_date"))
    empty = (
        asked.where(F.col("dt").isNotNull())
        .join(present, ["dt", "destination"], "left_anti")
        .withColumn("reason", F.lit("no_visits"))
    )
    columns = ["run_id", "job_name", "date_name", "dt", "destination", "reason"]
    return unparsed.select(*columns).unionByName(empty.select(*columns))


def extract_request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested extract dates that give no row, with the reason."""
    return request_gaps(read_table(spark, tables_dir, "run_args"), visits(spark, tables_dir))


def backfill(spark: SparkSession, requests: DataFrame, source: DataFrame, warehouse: Warehouse, table: str) -> DataFrame:
    """Append every request's rows to ``table`` in one write; return the rows."""
    rows = requested_day_rows(requests, source)
    ddl = "run_id BIGINT, " + EXTRACT_TABLE_DDL
    warehouse.create_with_ddl_if_absent(table, ddl)
    warehouse.append_positional(rows, table)
    return warehouse.read(table)


def daily_extract_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract of every daily scheduler request, in one write."""
    requests = daily_extract_requests(read_table(spark, tables_dir, "run_args"))
    wh = Warehouse.fresh(spark, "daily-backfill")
    return backfill(spark, requests, visits(spark, tables_dir), wh, "daily_extract_rows")


def weekly_extract_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly extract of every weekly scheduler request, in one write."""
    requests = weekly_extract_requests(read_table(spark, tables_dir, "run_args"))
    wh = Warehouse.fresh(spark, "weekly-backfill")
    return backfill(spark, requests, visits(spark, tables_dir), wh, "weekly_extract_rows")


# Statements of the same results in standard SQL over the input tables (DuckDB
# dialect); the tests compare each job with its statement.
DAY_PARTITION_SQL = "SELECT * FROM visits WHERE dt = '20240417'"
DESTINATION_DAY_SQL = "SELECT * FROM visits WHERE dt = '20240417' AND destination = 'PS_PLAYER'"
LABELLED_VISITS_SQL = "SELECT dt, visit_id, 'run_date' AS date_name FROM visits"
LABELLED_UNION_SQL = """
SELECT dt, visit_id, 'run_date' AS date_name FROM visits WHERE destination = 'PS_PLAYER' AND dt = '20240417'
UNION ALL
SELECT dt, visit_id, 'previous_run_date' FROM visits WHERE destination = 'PS_PLAYER' AND dt = '20240416'
"""
FIRST_ROW_PER_DAY_SQL = """
SELECT dt, visit_id, event_key, destination FROM (
  SELECT *, row_number() OVER (PARTITION BY dt ORDER BY visit_id ASC NULLS LAST, event_key) AS rn FROM visits
) WHERE rn = 1
"""
FIRST_ROWS_SQL = "SELECT * FROM visits ORDER BY event_key LIMIT 10"
PARAMETERISED_EXTRACT_SQL = (
    "SELECT dt, visit_id, 'run_date' AS date_name FROM visits WHERE dt = '20240417' AND destination = 'PS_PLAYER'"
)
DAILY_EXTRACT_RESULT_SQL = """
SELECT l.dt, min(v.visit_id) AS visit_id, l.date_name
FROM (VALUES ('20240417', 'run_date'), ('20240416', 'previous_run_date')) l(dt, date_name)
JOIN visits v ON v.dt = l.dt AND v.destination = 'PS_PLAYER'
GROUP BY l.dt, l.date_name
"""
WEEKLY_EXTRACT_RESULT_SQL = """
SELECT dt, min(visit_id) AS visit_id, 'from_R' AS date_name FROM visits
WHERE dt = strftime((DATE '2024-04-17' - 7) - CAST(dayofweek(DATE '2024-04-17' - 7) AS INTEGER) + 1, '%Y%m%d')
  AND destination = 'PS_PLAYER'
GROUP BY dt
"""
_REQUEST_DAYS_SQL = """
WITH days AS (
  SELECT run_id, job_name, destination,
    CASE WHEN regexp_matches(run_date, '^[0-9]{8}')
         THEN CAST(try_strptime(substr(run_date, 1, 8), '%Y%m%d') AS DATE) END AS run_day,
    CASE WHEN regexp_matches(previous_run_date, '^[0-9]{8}')
         THEN CAST(try_strptime(substr(previous_run_date, 1, 8), '%Y%m%d') AS DATE) END AS previous_day
  FROM run_args
)
"""
DAILY_BACKFILL_SQL = _REQUEST_DAYS_SQL + """
, pairs AS (
  SELECT run_id, destination, strftime(run_day, '%Y%m%d') AS dt, 'run_date' AS date_name
  FROM days WHERE job_name = 'daily_extract' AND run_day IS NOT NULL
  UNION ALL
  SELECT run_id, destination, strftime(previous_day, '%Y%m%d'), 'previous_run_date'
  FROM days WHERE job_name = 'daily_extract' AND previous_day IS NOT NULL
)
SELECT p.run_id, p.dt, min(v.visit_id) AS visit_id, p.date_name
FROM pairs p JOIN visits v ON v.dt = p.dt AND v.destination = p.destination
GROUP BY p.run_id, p.dt, p.date_name
"""
WEEKLY_BACKFILL_SQL = _REQUEST_DAYS_SQL + """
, pairs AS (
  SELECT run_id, destination,
         strftime((run_day - 7) - CAST(dayofweek(run_day - 7) AS INTEGER) + 1, '%Y%m%d') AS dt
  FROM days WHERE job_name = 'weekly_extract' AND run_day IS NOT NULL
)
SELECT p.run_id, p.dt, min(v.visit_id) AS visit_id, 'from_R' AS date_name
FROM pairs p JOIN visits v ON v.dt = p.dt AND v.destination = p.destination
GROUP BY p.run_id, p.dt
"""
LOWEST_VISIT_PER_DAY_SQL = """
SELECT dt, min(visit_id) AS visit_id, 'run_date' AS date_name FROM visits
WHERE destination = 'PS_PLAYER' GROUP BY dt
"""
REQUEST_GAPS_SQL = _REQUEST_DAYS_SQL + """
, asked AS (
  SELECT run_id, job_name, destination, 'run_date' AS date_name, strftime(run_day, '%Y%m%d') AS dt
  FROM days WHERE job_name = 'daily_extract'
  UNION ALL
  SELECT run_id, job_name, destination, 'previous_run_date', strftime(previous_day, '%Y%m%d')
  FROM days WHERE job_name = 'daily_extract'
  UNION ALL
  SELECT run_id, job_name, destination, 'from_R',
         strftime((run_day - 7) - CAST(dayofweek(run_day - 7) AS INTEGER) + 1, '%Y%m%d')
  FROM days WHERE job_name = 'weekly_extract'
)
SELECT run_id, job_name, date_name, dt, destination,
       CASE WHEN dt IS NULL THEN 'unparsed_date' ELSE 'no_visits' END AS reason
FROM asked a
WHERE dt IS NULL
   OR NOT EXISTS (SELECT 1 FROM visits v WHERE v.dt = a.dt AND v.destination = a.destination)
"""
