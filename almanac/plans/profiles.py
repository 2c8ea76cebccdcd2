"""Profiles, inferred types and conversions of whole tables and of publish batches.

A visits profile reads the table once. Batch profiles group ``publish_batches`` by
batch, so every batch of the table is profiled in the same single pass; the
statistics are partial aggregates, so a huge batch is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.functions.numbers import add
from almanac.operators import profiling
from almanac.session import read_table

# The columns of a batch's data frame, in frame order.
BATCH_FRAME = ("dt", "visit_id", "destination", "minutes", "share", "event_count", "run_day", "note")
# Width of text columns when a visits extract is published.
VISITS_TEXT_WIDTH = 2000


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visits")


def visits_has_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visits column: whether any value is missing."""
    return profiling.profile_has_nulls(_visits(spark, tables_dir))


def visits_whole_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visits column: whether every present value is a whole number."""
    return profiling.profile_whole_numbers(_visits(spark, tables_dir))


def visits_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every visits column, from one scan."""
    return profiling.profile_columns(_visits(spark, tables_dir))


def visits_warehouse_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse type inferred for every visits column."""
    return profiling.infer_warehouse_types(_visits(spark, tables_dir))


def visits_table_definition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column-definition text of a table holding visits."""
    return profiling.table_definition(_visits(spark, tables_dir))


def visits_without_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """visits with text ``NA`` and empty strings made null."""
    return profiling.normalise_null_tokens(_visits(spark, tables_dir))


def visits_conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """visits with every column converted to its inferred type (text up to 2000 bytes)."""
    return profiling.conform_to_schema(_visits(spark, tables_dir), VISITS_TEXT_WIDTH)


def batch_profile(batches: DataFrame) -> profiling.Profile:
    """A profile of every batch's frame, grouped by target and batch."""
    return profiling.Profile(batches, BATCH_FRAME, by=("target_table", "batch_id"))


def batch_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch and frame column."""
    rows = batch_profile(read_table(spark, tables_dir, "publish_batches")).rows()
    return rows.select("batch_id", "position", "column_name", "source_type", "has_nulls", "all_whole")


def batch_table_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column-definition text of every publish batch."""
    wide = batch_profile(read_table(spark, tables_dir, "publish_batches")).wide()
    return wide.select("batch_id", "target_table", "definition")


def schema_drift(batch_types: DataFrame) -> DataFrame:
    """Columns whose type differs from the type in the target's lowest batch.

    ``batch_types`` has target_table, batch_id, column_name, sql_type. The first
    batch's type is found with a window over each target's batches (small: one row
    per batch and column), never by collecting to the driver."""
    first = Window.partitionBy("target_table", "column_name").orderBy("batch_id")
    typed = batch_types.withColumn("first_type", F.first("sql_type").over(first))
    return (
        typed.where(F.col("sql_type") != F.col("first_type"))
        .select(
            "batch_id",
            "target_table",
            "column_name",
            "first_type",
            F.col("sql_type").alias("batch_type"),
            profiling.type_fits_column(F.col("first_type"), F.col("sql_type")).alias("fits"),
        )
    )


def batch_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch columns whose type differs from the target's first batch."""
    rows = batch_profile(read_table(spark, tables_dir, "publish_batches")).rows()
    return schema_drift(rows.select("target_table", "batch_id", "column_name", "sql_type"))


def summed_batch_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """batch_id, row_no and minutes + share of every publish_batches row."""
    batches = read_table(spark, tables_dir, "publish_batches")
    return batches.select("batch_id", "row_no", add(F.col("minutes"), F.col("share")).alias("total"))


# Statements of the same results in standard SQL over the input tables (DuckDB
# dialect); the tests compare each job with its statement.
SUMMED_BATCH_FIGURES_SQL = "SELECT batch_id, row_no, minutes + share AS total FROM publish_batches"


def _batch_column_sql(position: int, name: str, source_type: str) -> str:
    if source_type == "double":
        missing = f"({name} IS NULL OR isnan({name}))"
        whole = f"COALESCE(bool_and(CASE WHEN NOT {missing} THEN NOT isinf({name}) AND {name} = floor({name}) END), true)"
        fits = f"COALESCE(bool_and(CASE WHEN NOT {missing} THEN {name} BETWEEN -2147483648 AND 2147483647 END), true)"
        sql_type = f"CASE WHEN {whole} AND {fits} THEN 'INT' WHEN {whole} THEN 'BIGINT' ELSE 'DECIMAL(18, 4)' END"
    else:
        missing = f"({name} IS NULL)"
        whole = "false"
        sql_type = "'DATE'" if source_type == "date" else "'VARCHAR(400)'"
    return (
        f"SELECT target_table, batch_id, {position} AS position, '{name}' AS column_name, "
        f"'{source_type}' AS source_type, COALESCE(bool_or({missing}), false) AS has_nulls, "
        f"{whole} AS all_whole, {sql_type} AS sql_type FROM publish_batches GROUP BY target_table, batch_id"
    )


_BATCH_SOURCE_TYPES = ("string", "double", "string", "double", "double", "double", "date", "string")
BATCH_COLUMN_TYPES_SQL = "\nUNION ALL\n".join(
    _batch_column_sql(i + 1, n, t) for i, (n, t) in enumerate(zip(BATCH_FRAME, _BATCH_SOURCE_TYPES))
)
BATCH_PROFILES_SQL = (
    "SELECT batch_id, position, column_name, source_type, has_nulls, all_whole FROM (" + BATCH_COLUMN_TYPES_SQL + ")"
)
BATCH_TABLE_DEFINITIONS_SQL = (
    "SELECT batch_id, target_table, string_agg(column_name || ' ' || sql_type, ', ' ORDER BY position) AS definition "
    "FROM (" + BATCH_COLUMN_TYPES_SQL + ") GROUP BY batch_id, target_table"
)
BATCH_SCHEMA_DRIFT_SQL = """
WITH types AS (""" + BATCH_COLUMN_TYPES_SQL + """),
firsts AS (SELECT target_table, min(batch_id) AS first_batch FROM publish_batches GROUP BY target_table)
SELECT t.batch_id, t.target_table, t.column_name, f.sql_type AS first_type, t.sql_type AS batch_type,
       (t.sql_type = 'INT' AND f.sql_type IN ('BIGINT', 'DECIMAL(18, 4)')) AS fits
FROM types t JOIN firsts USING (target_table)
JOIN types f ON f.target_table = t.target_table AND f.batch_id = firsts.first_batch AND f.column_name = t.column_name
WHERE t.sql_type <> f.sql_type
"""

# Visits columns with their source types, in table order.
VISITS_COLUMNS = (
    ("event_key", "bigint"), ("dt", "string"), ("visit_id", "bigint"), ("destination", "string"),
    ("audience_id", "string"), ("event_ts", "timestamp_ntz"), ("received_ts", "timestamp_ntz"),
    ("page_name", "string"), ("programme_pid", "string"), ("app_type", "string"), ("placement", "string"),
    ("container", "string"), ("attribute", "string"), ("result", "string"), ("playback_seconds", "double"),
)


def visits_column_sql(position: int, name: str, source_type: str, width: int = 400, source: str = "visits", wide: bool = False) -> str:
    """SQL profiling one visits column (used by the SQL statements of results); ``wide``
    types 64-bit integers BIGINT whatever their values."""
    if source_type == "double":
        missing = f"({name} IS NULL OR isnan({name}))"
        whole = f"COALESCE(bool_and(CASE WHEN NOT {missing} THEN NOT isinf({name}) AND {name} = floor({name}) END), true)"
        fits = f"COALESCE(bool_and(CASE WHEN NOT {missing} THEN {name} BETWEEN -2147483648 AND 2147483647 END), true)"
        sql_type = f"CASE WHEN {whole} AND {fits} THEN 'INT' WHEN {whole} THEN 'BIGINT' ELSE 'DECIMAL(18, 4)' END"
    elif source_type == "bigint":
        missing, whole = f"({name} IS NULL)", "true"
        fits = f"COALESCE(bool_and({name} BETWEEN -2147483648 AND 2147483647), true)"
        sql_type = "'BIGINT'" if wide else f"CASE WHEN {fits} THEN 'INT' ELSE 'BIGINT' END"
    else:
        missing, whole = f"({name} IS NULL)", "false"
        sql_type = "'TIMESTAMP'" if source_type == "timestamp_ntz" else f"'VARCHAR({width})'"
    return (
        f"SELECT {position} AS position, '{name}' AS column_name, '{source_type}' AS source_type, "
        f"COALESCE(bool_or({missing}), false) AS has_nulls, {whole} AS all_whole, {sql_type} AS sql_type FROM {source}"
    )


VISITS_PROFILE_SQL = "\nUNION ALL\n".join(visits_column_sql(i + 1, n, t) for i, (n, t) in enumerate(VISITS_COLUMNS))
VISITS_HAS_NULLS_SQL = "SELECT column_name, has_nulls FROM (" + VISITS_PROFILE_SQL + ")"
VISITS_WHOLE_NUMBERS_SQL = "SELECT column_name, all_whole FROM (" + VISITS_PROFILE_SQL + ")"
VISITS_PROFILE_COLUMNS_SQL = (
    "SELECT position, column_name, source_type, has_nulls, all_whole FROM (" + VISITS_PROFILE_SQL + ")"
)
VISITS_WAREHOUSE_TYPES_SQL = "SELECT column_name, sql_type FROM (" + VISITS_PROFILE_SQL + ")"
VISITS_TABLE_DEFINITION_SQL = (
    "SELECT string_agg(column_name || ' ' || sql_type, ', ' ORDER BY position) AS definition FROM ("
    + "\nUNION ALL\n".join(visits_column_sql(i + 1, n, t, wide=True) for i, (n, t) in enumerate(VISITS_COLUMNS)) + ")"
)
_VISITS_TEXT = [n for n, t in VISITS_COLUMNS if t == "string"]
VISITS_WITHOUT_NULL_TOKENS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {n} IN ('NA', '') THEN NULL ELSE {n} END AS {n}" if n in _VISITS_TEXT else n for n, _ in VISITS_COLUMNS
) + " FROM visits"
VISITS_CONFORMED_SQL = "SELECT " + ", ".join(
    "CAST(CASE WHEN isnan(playback_seconds) THEN NULL ELSE playback_seconds END AS DECIMAL(18, 4)) AS playback_seconds"
    if n == "playback_seconds" else n
    for n, _ in VISITS_COLUMNS
) + " FROM visits"
