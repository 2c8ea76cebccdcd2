"""Publishing jobs: batches waiting in ``publish_batches`` and extracts of visits.

``publish_batches`` holds one row per row of a batch; a batch's data frame is its
eight frame columns and it goes to the table named in ``target_table``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import extract, publishing, widening
from almanac.operators.profiling import Profile
from almanac.plans import profiles
from almanac.plans.profiles import BATCH_FRAME, VISITS_TEXT_WIDTH
from almanac.session import new_run_dir, read_table
from almanac.warehouse import (
    LOAD_LOG_DDL,
    Warehouse,
    for_each_table,
    load_log_entry,
    stage_partitioned,
)

# Parameters of the checked example runs.
EXTRACT_DAY = "20240403"
DESTINATION = "PS_PLAYER"
DAY_TARGET = "player_day"
VISITS_COPY = "visits_copy"
LOG_JOB = "audience_daily"
LOG_USER = "svc_audience_loader"
LOG_STARTED = dt.datetime(2024, 5, 6, 6, 0, 0)
LOG_FINISHED = dt.datetime(2024, 5, 6, 6, 0, 42)

_IDS = ("target_table", "batch_id", "row_no")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "publish_batches")


def _targets(batches: DataFrame) -> list[str]:
    """Distinct target table names: one value per table, never data rows."""
    return sorted(r[0] for r in batches.select("target_table").distinct().collect())


def replace_latest_tables(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Replace ``<target>_latest``, rows and schema, with each of the target's batches in
    batch_id order. A target's rows are written once, and its latest table is switched from
    batch to batch. They keep batch_id and row_no, so the table shows which batch it holds.
    Returns all latest tables' contents."""
    turns: dict[str, list[int]] = {}
    for target, batch in batches.select("target_table", "batch_id").distinct().orderBy("target_table", "batch_id").collect():
        turns.setdefault(target, []).append(batch)
    columns = ["batch_id", "row_no", *BATCH_FRAME]
    with stage_partitioned(batches.select("target_table", *columns), "target_table", "latest-stage") as staged:

        def replace(target: str) -> None:
            rows = staged.where(F.col("target_table") == F.lit(target)).select(*columns, F.col("batch_id").cast("string").alias("_key"))
            warehouse.replace_in_turn([rows], f"{target}_latest", "_key", [(batch, 0) for batch in turns[target]], columns)

        for_each_table(replace, turns)
    return _union_tables(warehouse, [(t, f"{t}_latest") for t in turns])


def _union_tables(warehouse: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """The contents of several tables as one frame, each row labelled with its target."""
    out = None
    for target, table in tables:
        contents = warehouse.read(table).select(F.lit(target).alias("target_table"), "*")
        out = contents if out is None else out.unionByName(contents)
    return out


def table_replace_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's latest table after all batches are written to it."""
    return replace_latest_tables(Warehouse.fresh(spark, "replace-latest"), _batches(spark, tables_dir))


def create_permanent_tables(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Create each target's permanent table from the definition inferred from its lowest
    batch, unless it exists; return every target table's columns as stored."""
    first = batches.groupBy("target_table").agg(F.min("batch_id").alias("batch_id"))
    firsts = batches.join(first, ["target_table", "batch_id"], "left_semi")
    profile = Profile(firsts, BATCH_FRAME, by=("target_table",)).rows()
    definitions = {}
    for r in profile.select("target_table", "position", "column_name", "sql_type").collect():
        definitions.setdefault(r.target_table, []).append((r.position, r.column_name, r.sql_type))
    def create(target: str) -> list[tuple]:
        warehouse.create_if_absent(target, [(name, t) for _, name, t in sorted(definitions[target])])
        return [
            (target, position, name, publishing.warehouse_type_name(dtype))
            for position, (name, dtype) in enumerate(warehouse.column_types(target), start=1)
        ]

    stored = [row for rows in for_each_table(create, sorted(definitions)) for row in rows]
    return warehouse.spark.createDataFrame(
        stored, "target_table string, position int, column_name string, sql_type string"
    )


def table_create_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's permanent table definition, created from its first batch."""
    return create_permanent_tables(Warehouse.fresh(spark, "create-tables"), _batches(spark, tables_dir))


def append_batches_positionally(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Append every batch to its target's permanent table by column position, keeping
    duplicates; each target is appended in one write. The rows carry batch_id and
    row_no ahead of the frame columns. Returns all permanent tables' contents."""
    columns = ("batch_id", "row_no", *BATCH_FRAME)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batches.select(*columns).schema.fields)
    targets = _targets(batches)
    with stage_partitioned(batches, "target_table", "append-stage") as source:

        def append(target: str) -> None:
            warehouse.create_with_ddl_if_absent(target, ddl)
            rows = source.where(F.col("target_table") == F.lit(target)).select(*columns)
            warehouse.append_positional(rows, target)

        for_each_table(append, targets)
    return _union_tables(warehouse, [(t, t) for t in targets])


def table_append_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's permanent table after every batch is appended by position."""
    return append_batches_positionally(Warehouse.fresh(spark, "append-tables"), _batches(spark, tables_dir))


def append_to_load_log(warehouse: Warehouse, log_table: str, history: DataFrame | None, entry: DataFrame) -> DataFrame:
    """Append ``entry`` to the load log, creating it with its five columns if absent.
    ``history`` imports an existing log kept elsewhere when the table is new."""
    if not warehouse.exists(log_table):
        warehouse.create_with_ddl_if_absent(log_table, LOAD_LOG_DDL)
        if history is not None:
            warehouse.append_load_log(log_table, history)
    warehouse.append_load_log(log_table, entry)
    return warehouse.read(log_table)


def load_history_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log after one finished load is appended to it."""
    wh = Warehouse.fresh(spark, "load-log")
    history = read_table(spark, tables_dir, "load_log")
    entry = load_log_entry(spark, LOG_JOB, LOG_USER, LOG_STARTED, LOG_FINISHED, dt.date(2024, 5, 6))
    return append_to_load_log(wh, "load_log", history, entry)


def publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every batch of publish_batches to its target, in batch_id order."""
    wh = Warehouse.fresh(spark, "publish")
    return publishing.publish_batches(wh, _batches(spark, tables_dir), BATCH_FRAME, "target_table", "batch_id")


def publish_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each rejected publish batch was held back, per column."""
    batches = _batches(spark, tables_dir)
    profile = Profile(batches, BATCH_FRAME, by=("target_table", "batch_id"))
    plan = publishing.publication_plan(profile, "target_table", "batch_id")
    return publishing.rejection_reasons(plan, "target_table", "batch_id")


def permanent_table_widening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every batch that its table could take, then widen the tables' types so that the batches
    held back for theirs fit, and add those. One row per permanent table: its definition before
    and after, the batches and rows added, and its rows afterwards."""
    wh, batches = Warehouse.fresh(spark, "widening"), _batches(spark, tables_dir)
    by = ["target_table", "batch_id"]
    addable = widening.addable_batches(batches, BATCH_FRAME, *by).select(*by).checkpoint()
    batches = batches.join(addable, by, "left_semi")
    plan = publishing.publish_batches(wh, batches, BATCH_FRAME, *by)
    held_back = batches.join(plan.where(F.col("status") == publishing.REJECTED), by, "left_semi")
    return widening.widen_tables(wh, held_back, BATCH_FRAME, *by, targets=_targets(addable))


def extract_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract one day of one destination and publish it as player_day."""
    wh = Warehouse.fresh(spark, "extract-publish")
    day = extract.filter_destination_day(read_table(spark, tables_dir, "visits"), DESTINATION, EXTRACT_DAY)
    return publishing.publish_frame(wh, day, DAY_TARGET, text_width=VISITS_TEXT_WIDTH)


def publish_through_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish visits as visits_copy the way a warehouse loads from object storage: stage
    CSV files, load the latest table from them, append it to the permanent table and log
    the load. Returns the permanent table, its keys as 64-bit integers."""
    wh = Warehouse.fresh(spark, "staged-copy")
    visits = read_table(spark, tables_dir, "visits")
    stage_dir = new_run_dir(spark, "publish-stage")
    publishing.publish_frame(wh, visits, VISITS_COPY, text_width=VISITS_TEXT_WIDTH, stage_dir=stage_dir)
    shown = {"event_key": "bigint", "visit_id": "bigint", "playback_seconds": "decimal(18,4)"}
    return wh.read(VISITS_COPY).withColumns({c: F.col(c).cast(t) for c, t in shown.items()})


def daily_publish_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one destination's visits day by day to player_day; every day of visits
    is a batch, possibly empty."""
    wh = Warehouse.fresh(spark, "daily-publish")
    visits = read_table(spark, tables_dir, "visits")
    columns = visits.columns
    rows = visits.withColumn("target_table", F.lit(DAY_TARGET))
    plan = publishing.publish_batches(
        wh,
        rows,
        columns,
        "target_table",
        "dt",
        where=F.col("destination") == F.lit(DESTINATION),
        text_width=VISITS_TEXT_WIDTH,
        targets=[DAY_TARGET],
    )
    return plan.select("dt", "row_count", "definition", "status", "permanent_rows")


# Statements of the same results in standard SQL over the input tables (DuckDB
# dialect); the tests compare each job with its statement.
LATEST_BATCH_ROWS_SQL = """
SELECT target_table, batch_id, row_no, dt, visit_id, destination, minutes, share, event_count, run_day, note
FROM publish_batches
WHERE (target_table, batch_id) IN (SELECT target_table, max(batch_id) FROM publish_batches GROUP BY target_table)
"""
ALL_BATCH_ROWS_SQL = """
SELECT target_table, batch_id, row_no, dt, visit_id, destination, minutes, share, event_count, run_day, note
FROM publish_batches
"""
LOAD_LOG_AFTER_APPEND_SQL = """
SELECT job, updated_by, updated_date, started, finished FROM load_log
UNION ALL
SELECT 'audience_daily', 'svc_audience_loader', DATE '2024-05-06',
       TIMESTAMP '2024-05-06 06:00:00', TIMESTAMP '2024-05-06 06:00:42'
"""
FIRST_BATCH_DEFINITIONS_SQL = (
    "WITH types AS (" + profiles.BATCH_COLUMN_TYPES_SQL + "), "
    "firsts AS (SELECT target_table, min(batch_id) AS batch_id FROM publish_batches GROUP BY target_table) "
    "SELECT target_table, position, column_name, sql_type FROM types JOIN firsts USING (target_table, batch_id)"
)
# Types rank from INT to DECIMAL; a table starts with the types of its first batch that may enter.
WIDENED_TABLES_SQL = "WITH types AS (" + profiles.BATCH_COLUMN_TYPES_SQL + """),
numbers AS (
  UNPIVOT (SELECT target_table, batch_id, visit_id, minutes, share, event_count FROM publish_batches)
  ON visit_id, minutes, share, event_count INTO NAME column_name VALUE value),
refused AS (
  SELECT batch_id FROM numbers WHERE NOT isnan(value) AND abs(value) >= 1e14
  UNION SELECT batch_id FROM publish_batches
  WHERE greatest(strlen(dt), strlen(destination), strlen(note)) > 400),
sizes AS (SELECT target_table, batch_id, count(*) AS n FROM publish_batches GROUP BY ALL),
ranked AS (
  SELECT target_table, batch_id, position, column_name, sql_type,
         CASE sql_type WHEN 'BIGINT' THEN 1 WHEN 'DECIMAL(18, 4)' THEN 2 ELSE 0 END AS width
  FROM types WHERE batch_id NOT IN (FROM refused)),
compared AS (
  SELECT r.*, f.sql_type AS first_type, max_by(r.sql_type, r.width) OVER (PARTITION BY target_table, r.position) AS new_type,
         r.sql_type = f.sql_type OR (r.sql_type = 'INT' AND f.width > 0) AS fits
  FROM ranked r JOIN ranked f USING (target_table, position)
  WHERE f.batch_id = (SELECT min(batch_id) FROM ranked m WHERE m.target_table = r.target_table)),
batches AS (
  SELECT target_table, batch_id, bool_and(fits) AS held,
         string_agg(column_name || ' ' || first_type, ', ' ORDER BY position) AS old_definition,
         string_agg(column_name || ' ' || new_type, ', ' ORDER BY position) AS new_definition
  FROM compared GROUP BY ALL)
SELECT target_table, any_value(old_definition), any_value(new_definition), count(*) FILTER (NOT held),
       COALESCE(sum(n) FILTER (NOT held), 0), sum(n)
FROM batches JOIN sizes USING (target_table, batch_id) GROUP BY target_table
"""
_DAY_EXTRACT = "(SELECT * FROM visits WHERE dt = '20240403' AND destination = 'PS_PLAYER')"
PUBLISHED_DAY_TYPES_SQL = "SELECT position, column_name, sql_type FROM (" + "\nUNION ALL\n".join(
    profiles.visits_column_sql(i + 1, n, t, 2000, _DAY_EXTRACT) for i, (n, t) in enumerate(profiles.VISITS_COLUMNS)
) + ")"
