"""Tables built from page events: the day-partitioned visits table and reports on single visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.operators.day_table import merge_delivery
from almanac.session import read_table
from almanac.warehouse import Warehouse

VISITS_TABLE = "visits_by_day"


def visits_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day-partitioned visits table that extracts read, each re-delivered event stored once."""
    wh = Warehouse.fresh(spark, "visits-table")
    visits = read_table(spark, tables_dir, "visits")
    merge_delivery(wh, visits, VISITS_TABLE)
    return wh.read(VISITS_TABLE).select(*visits.columns)


def distinct_events(visits: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of visits, with one row for each event_key; rows with one key are copies."""
    return visits.select("event_key", *columns).dropDuplicates(["event_key"])


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's events had come after each day of waiting."""
    events = distinct_events(read_table(spark, tables_dir, "visits"), "event_ts", "received_ts").where("event_ts is not null")
    day = F.to_date("event_ts")
    counts = events.groupBy(day.alias("event_day"), F.datediff(F.to_date("received_ts"), day).alias("days_late")).agg(F.count("*").alias("events"))
    waited = Window.partitionBy("event_day").orderBy("days_late").rowsBetween(Window.unboundedPreceding, 0)
    so_far = counts.withColumn("events_so_far", F.sum("events").over(waited))
    return so_far.withColumn("share_so_far", F.col("events_so_far") / F.sum("events").over(Window.partitionBy("event_day")))


def visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visit: its events, start and end, entry and exit page, programmes and playback.

    Events without a time are counted, but are neither first nor last."""
    columns = ("visit_id", "event_ts", "destination", "page_name", "programme_pid", "playback_seconds")
    events = distinct_events(read_table(spark, tables_dir, "visits").where("visit_id is not null"), *columns)
    timed = F.when(F.col("event_ts").isNotNull(), F.struct("event_ts", "event_key", "destination", "page_name"))
    played = F.when(~F.isnan("playback_seconds"), F.col("playback_seconds"))
    per_visit = events.groupBy("visit_id").agg(
        F.count("*").alias("events"),
        F.min(timed).alias("first"),
        F.max(timed).alias("last"),
        F.count_distinct("programme_pid").alias("programmes"),
        F.coalesce(F.sum(played), F.lit(0.0)).alias("playback_seconds"),
    )
    return per_visit.select(
        "visit_id",
        "events",
        F.col("first.event_ts").alias("started_at"),
        F.col("last.event_ts").alias("ended_at"),
        F.col("first.destination").alias("destination"),
        F.col("first.page_name").alias("entry_page"),
        F.col("last.page_name").alias("exit_page"),
        "programmes",
        "playback_seconds",
    )


def programme_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of visits from one programme to the next, counted for each pair of programmes."""
    known = read_table(spark, tables_dir, "visits").where("visit_id is not null and event_ts is not null and programme_pid is not null")
    events = distinct_events(known, "visit_id", "event_ts", "programme_pid")
    before = F.lag("programme_pid").over(Window.partitionBy("visit_id").orderBy("event_ts", "event_key"))
    moves = events.withColumn("from_pid", before).where("from_pid <> programme_pid")
    # Counted within each visit first, so that the visits of a common pair need no second look.
    per_visit = moves.groupBy("visit_id", "from_pid", F.col("programme_pid").alias("to_pid")).agg(F.count("*").alias("moves"))
    return per_visit.groupBy("from_pid", "to_pid").agg(F.sum("moves").alias("moves"), F.count("*").alias("visits"))


# Statements of the same results in standard SQL over the input tables (DuckDB dialect); the
# tests compare each job with its statement.
VISITS_TABLE_SQL = "SELECT DISTINCT ON (event_key) * FROM visits"
LATE_EVENTS_SQL = """
WITH events AS (
  SELECT DISTINCT event_key, event_ts::DATE AS event_day, received_ts::DATE - event_ts::DATE AS days_late
  FROM visits WHERE event_ts IS NOT NULL
), counts AS (SELECT event_day, days_late, count(*) AS events FROM events GROUP BY ALL)
SELECT event_day, days_late::INT AS days_late, events,
       sum(events) OVER (PARTITION BY event_day ORDER BY days_late)::BIGINT AS events_so_far,
       sum(events) OVER (PARTITION BY event_day ORDER BY days_late) / sum(events) OVER (PARTITION BY event_day) AS share_so_far
FROM counts
"""
VISIT_SUMMARY_SQL = """
WITH events AS (SELECT DISTINCT ON (event_key) * FROM visits WHERE visit_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY event_ts, event_key) AS place,
         row_number() OVER (PARTITION BY visit_id ORDER BY event_ts DESC, event_key DESC) AS place_back
  FROM events WHERE event_ts IS NOT NULL
)
SELECT e.visit_id, count(*) AS events, min(e.event_ts) AS started_at, max(e.event_ts) AS ended_at,
       any_value(a.destination) AS destination, any_value(a.page_name) AS entry_page, any_value(z.page_name) AS exit_page,
       count(DISTINCT e.programme_pid) AS programmes,
       coalesce(sum(e.playback_seconds) FILTER (NOT isnan(e.playback_seconds)), 0) AS playback_seconds
FROM events e
LEFT JOIN ranked a ON a.visit_id = e.visit_id AND a.place = 1
LEFT JOIN ranked z ON z.visit_id = e.visit_id AND z.place_back = 1
GROUP BY e.visit_id
"""
PROGRAMME_JOURNEYS_SQL = """
WITH events AS (
  SELECT DISTINCT event_key, visit_id, event_ts, programme_pid FROM visits
  WHERE visit_id IS NOT NULL AND event_ts IS NOT NULL AND programme_pid IS NOT NULL
), steps AS (
  SELECT visit_id, programme_pid AS to_pid,
         lag(programme_pid) OVER (PARTITION BY visit_id ORDER BY event_ts, event_key) AS from_pid
  FROM events
)
SELECT from_pid, to_pid, count(*) AS moves, count(DISTINCT visit_id) AS visits
FROM steps WHERE from_pid <> to_pid GROUP BY from_pid, to_pid
"""
