"""Audit of the load log.

Every publish appends one row to a load log. Over time the log collects rows that
deserve a second look: the same row written twice (a rerun that logged again), loads
whose finish precedes their start (a clock or logging fault) and table names written
in different cases. The audit reports, per table loaded (names case-folded), how many
loads were logged, how many rows are exact repeats, how many run backwards, the days
covered, the accounts involved and the total time spent loading.

Exact repeats are counted by grouping on all five columns first; both grouping
steps are partial aggregates, so a row repeated very many times is combined on the
map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import read_table

LOG_COLUMNS = ("job", "updated_by", "updated_date", "started", "finished")


def audit_load_log(log: DataFrame) -> DataFrame:
    """One row per case-folded job: loads, distinct_loads, repeated_rows,
    backwards_loads, first_day, last_day, accounts, load_seconds (summed over distinct
    loads that do not run backwards)."""
    copies = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    micros = F.expr("timestampdiff(MICROSECOND, started, finished)")
    backwards = F.col("finished") < F.col("started")
    return copies.groupBy(F.lower(F.col("job")).alias("job")).agg(
        F.sum("copies").cast("bigint").alias("loads"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_loads"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(backwards).cast("bigint").alias("backwards_loads"),
        F.min("updated_date").alias("first_day"),
        F.max("updated_date").alias("last_day"),
        F.count_distinct("updated_by").cast("bigint").alias("accounts"),
        (F.coalesce(F.sum(F.when(~backwards, micros)), F.lit(0)) / 1e6).alias("load_seconds"),
    )


def load_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the load log table in ``tables_dir``."""
    return audit_load_log(read_table(spark, tables_dir, "load_log"))


# The same result in standard SQL over the input tables (DuckDB dialect); the tests
# compare the job with it.
LOAD_LOG_AUDIT_SQL = """
WITH copies AS (
  SELECT job, updated_by, updated_date, started, finished, count(*) AS copies
  FROM load_log GROUP BY ALL
)
SELECT lower(job) AS job,
       CAST(sum(copies) AS BIGINT) AS loads,
       CAST(count(*) AS BIGINT) AS distinct_loads,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE finished < started) AS BIGINT) AS backwards_loads,
       min(updated_date) AS first_day,
       max(updated_date) AS last_day,
       CAST(count(DISTINCT updated_by) AS BIGINT) AS accounts,
       COALESCE(sum(epoch_us(finished) - epoch_us(started)) FILTER (WHERE finished >= started), 0) / 1e6
         AS load_seconds
FROM copies GROUP BY lower(job)
"""
