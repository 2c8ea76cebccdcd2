"""Audience reports over visits: by reporting week and destination, and by programme."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.session import read_table
from almanac.sources.programme_docs import parse_documents


def audience_figures(visits: DataFrame, *keys: str) -> DataFrame:
    """visits, audience and playback_seconds for each value of ``keys``.

    Re-delivered events are merged first, so each counts once; a key that holds most rows
    only ever meets partial sums."""
    played = F.when(~F.isnan("playback_seconds"), F.col("playback_seconds"))
    events = visits.groupBy(*keys, "event_key", "visit_id", "audience_id").agg(F.max(played).alias("played"))
    once = F.row_number().over(Window.partitionBy(*keys, "event_key").orderBy(F.desc_nulls_last("played"))) == 1
    events = events.withColumn("played", F.when(once, F.col("played")))
    return events.groupBy(*keys).agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("audience_id").alias("audience"),
        F.coalesce(F.sum("played"), F.lit(0.0)).alias("playback_seconds"),
    )


def _day(dt: Column) -> Column:
    """The date of an eight-digit day key; null for anything else."""
    return F.when(dt.rlike(r"^[0-9]{8}\z"), F.try_to_date(dt, "yyyyMMdd"))


def weekly_audience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, audience and playback of each destination and reporting week (Monday to
    Sunday), with the change in visits from the week before."""
    monday = F.date_trunc("week", _day(F.col("dt"))).cast("date")
    visits = read_table(spark, tables_dir, "visits").withColumn("week_start", monday)
    weeks = audience_figures(visits.where("week_start is not null and destination is not null"), "week_start", "destination")
    order = Window.partitionBy("destination").orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    return weeks.withColumn("visits_change", F.when(follows, F.col("visits") - F.lag("visits").over(order)))


def _if_text(field: str) -> Column:
    """A field of the parsed programme, null unless its JSON value is text."""
    value = F.try_variant_get(F.try_parse_json("body"), f"$.programme.{field}", "variant")
    # Bodies that name a field twice can't be read as a variant; they keep what the parser found.
    return F.when(F.coalesce(F.schema_of_variant(value), F.lit("STRING")) == "STRING", F.col(f"programme.{field}"))


def programme_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, audience and playback of every programme visited, with title, type and service
    from its newest readable document."""
    visits = read_table(spark, tables_dir, "visits").where("programme_pid is not null")
    named = parse_documents(read_table(spark, tables_dir, "programme_docs")).where("is_document")
    about = F.struct(
        _if_text("title").alias("title"),
        _if_text("type").alias("programme_type"),
        _if_text("ownership.service.title").alias("service_title"),
    )
    newest = named.groupBy(F.col("pid").alias("programme_pid")).agg(F.max_by(about, F.struct("fetched_at", "doc_id")).alias("about"))
    return audience_figures(visits, "programme_pid").join(newest, "programme_pid", "left").select(
        "programme_pid", "visits", "audience", "playback_seconds", "about.title", "about.programme_type", "about.service_title"
    )


# The weekly report in standard SQL (DuckDB dialect).
WEEKLY_AUDIENCE_SQL = r"""
WITH days AS (
  SELECT *, CAST(date_trunc('week', try_strptime(dt, '%Y%m%d')) AS DATE) AS week_start FROM visits
  WHERE regexp_full_match(dt, '[0-9]{8}') AND destination IS NOT NULL),
events AS (
  SELECT week_start, destination, event_key, max(CASE WHEN NOT isnan(playback_seconds) THEN playback_seconds END) AS played
  FROM days WHERE week_start IS NOT NULL GROUP BY ALL),
played AS (SELECT week_start, destination, COALESCE(sum(played), 0) AS playback_seconds FROM events GROUP BY ALL),
people AS (
  SELECT week_start, destination, count(DISTINCT visit_id) AS visits, count(DISTINCT audience_id) AS audience
  FROM days WHERE week_start IS NOT NULL GROUP BY ALL)
SELECT p.week_start, p.destination, p.visits, p.audience, s.playback_seconds, p.visits - b.visits AS visits_change
FROM people p JOIN played s USING (week_start, destination)
LEFT JOIN people b ON b.destination = p.destination AND b.week_start = p.week_start - 7
"""
# The programme report's figures in standard SQL; titles come from the documents.
PROGRAMME_FIGURES_SQL = """
WITH events AS (
  SELECT programme_pid, event_key, max(CASE WHEN NOT isnan(playback_seconds) THEN playback_seconds END) AS played
  FROM visits WHERE programme_pid IS NOT NULL GROUP BY ALL),
played AS (SELECT programme_pid, COALESCE(sum(played), 0) AS playback_seconds FROM events GROUP BY ALL)
SELECT programme_pid, count(DISTINCT visit_id), count(DISTINCT audience_id), any_value(played.playback_seconds)
FROM visits JOIN played USING (programme_pid) GROUP BY programme_pid
"""
