"""Labelled day extracts from a visits table partitioned by the day key ``dt``.

Filters are plain equalities on ``dt`` and ``destination`` so Catalyst pushes them
into the Parquet scan and prunes ``dt`` partitions. Per-day reductions are partial
aggregates; a destination that holds a third of all rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXTRACT_COLUMNS = ("dt", "visit_id", "date_name")


def day_partition_scan(visits: DataFrame, day: str) -> DataFrame:
    """Every row of one day partition, all columns, duplicates kept."""
    return visits.where(F.col("dt") == F.lit(day))


def filter_destination_day(df: DataFrame, destination: str, day: str) -> DataFrame:
    """Rows whose destination and day equal the arguments exactly; nulls never match."""
    return df.where((F.col("destination") == F.lit(destination)) & (F.col("dt") == F.lit(day)))


def project_labelled(df: DataFrame, columns: Sequence[str] = ("dt", "visit_id"), label: str | None = None) -> DataFrame:
    """Select ``columns`` and, with a label, add it as the text column ``date_name``."""
    cols = [F.col(c) for c in columns]
    if label is not None:
        cols.append(F.lit(label).cast("string").alias("date_name"))
    return df.select(*cols)


def union_labelled_extracts(*extracts: DataFrame) -> DataFrame:
    """Bag union by column name; nothing is made distinct."""
    out = extracts[0]
    for df in extracts[1:]:
        out = out.unionByName(df)
    return out


def lowest_visit_per_day(df: DataFrame, by: Sequence[str] = ("dt",)) -> DataFrame:
    """One row per group with the smallest non-null ``visit_id`` (null if all are null)."""
    return df.groupBy(*by).agg(F.min("visit_id").alias("visit_id"))


def first_row_per_day(visits: DataFrame) -> DataFrame:
    """For every ``dt``: the row first by smallest visit_id (nulls last), then event_key.

    ``min`` over a struct orders field by field and is a partial aggregate, so each
    day is reduced on the map side before the shuffle.
    """
    first = F.min(
        F.struct(
            F.col("visit_id").isNull().alias("no_visit"),
            F.col("visit_id"),
            F.col("event_key"),
            F.col("destination"),
        )
    )
    return visits.groupBy("dt").agg(first.alias("r")).select("dt", "r.visit_id", "r.event_key", "r.destination")


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str] = ("event_key",)) -> DataFrame:
    """A repeatable sample: the first ``n`` rows by ``order_by`` (a per-partition top-n
    followed by one merge, never a global sort)."""
    return df.orderBy(*order_by).limit(n)


# A stored extract statement: the table is bound as an identifier, the values as data.
LABELLED_EXTRACT_SQL = """
SELECT dt, visit_id, CAST(:label AS STRING) AS date_name
FROM IDENTIFIER(:table)
WHERE dt = :run_date AND destination = :destination
"""


def parameterised_query(
    spark: SparkSession,
    table: str,
    run_date: str,
    destination: str,
    label: str,
    statement: str = LABELLED_EXTRACT_SQL,
) -> DataFrame:
    """Run a stored statement with the table, run date, destination and label bound as
    parameters, so quotes or SQL in a value only ever match that exact text."""
    args = {"table": table, "run_date": run_date, "destination": destination, "label": label}
    return spark.sql(statement, args=args)


def daily_extract_rows(visits: DataFrame, destination: str, run_date: str, previous_run_date: str) -> DataFrame:
    """One row per (date, label) pair with matching visits: dt, lowest visit_id, label.

    Both days are read in one pruned scan and reduced per day; the two labels are then
    attached with a join against a two-row table, so equal dates give two rows.
    """
    spark = visits.sparkSession
    wanted = visits.where(
        (F.col("destination") == F.lit(destination)) & F.col("dt").isin(run_date, previous_run_date)
    )
    per_day = lowest_visit_per_day(wanted)
    labels = spark.createDataFrame(
        [(run_date, "run_date"), (previous_run_date, "previous_run_date")], "dt string, date_name string"
    )
    return per_day.join(labels, "dt").select(*EXTRACT_COLUMNS)
