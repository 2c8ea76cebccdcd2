"""Publishing staged CSV uploads as they arrive.

Uploads stream in from the staging table. Each micro-batch drops exact repeats with
a batch deduplication (combined map-side, so many copies of one upload never meet in
one task), checks its uploads, and then per target keeps only the rows the permanent
table lacks: it replaces ``<target>_latest`` with the newest of those uploads,
appends them to ``<target>`` and adds one load-log row per upload to
``<target>_history``. Failed uploads are appended to ``staged_upload_failures``.
Permanent tables are stored by the day uploads were staged, so a batch is matched with its own
days alone. Rows carry the upload's identity, its body's hash included, so an upload repeated in a
later batch, or a batch replayed after a restart, finds its rows present and loads nothing
twice; log rows that a stop kept from being written are added then. No streaming state is
kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.streaming.file_sync import DAY, day_of_upload, missing_rows, same_days
from almanac.streaming.sources import read_stream

from almanac.operators.day_table import create_day_table
from almanac.sources import staged_csv
from almanac.sources.staged_csv import FAILURES_DDL, FAILURES_TABLE
from almanac.warehouse import VERSION, Warehouse, for_each_table, load_log_rows

PERMANENT_DDL = (
    "target_table STRING, object_key STRING, staged_at TIMESTAMP_NTZ, record_no INT, dt STRING, visit_id BIGINT, "
    f"destination STRING, minutes DECIMAL(18,4), run_day DATE, note STRING, body_sha STRING, {DAY} STRING"
)
PERMANENT_COLUMNS = [c.split()[0] for c in PERMANENT_DDL.split(", ")]
ROW_KEY = [*staged_csv.UPLOAD_ID, "record_no"]
DEFAULT_USER = "svc_stage_loader"


def unlogged_uploads(warehouse: Warehouse, target: str) -> int:
    """How many uploads in ``target`` lack a log row, as after a stop before the log write."""
    log = f"{target}_history"
    logged = warehouse.read(log).count() if warehouse.exists(log) else 0
    return warehouse.read(target).select(*staged_csv.UPLOAD_ID).distinct().count() - logged


def publish_micro_batch(warehouse: Warehouse, batch: DataFrame, user: str = DEFAULT_USER, clock=dt.datetime.now) -> None:
    """Load one micro-batch of distinct uploads into their targets' tables."""
    started = clock()
    warehouse = warehouse.in_session(batch.sparkSession)
    uploads = staged_csv.checked_uploads(batch).cache()
    try:
        failed = staged_csv.failed_uploads(uploads).select("object_key", "staged_at", "target_table")
        if warehouse.exists(FAILURES_TABLE):
            failed = missing_rows(failed, warehouse.read(FAILURES_TABLE), ["object_key", "staged_at", "target_table"])
        else:
            warehouse.create_with_ddl_if_absent(FAILURES_TABLE, FAILURES_DDL)
        warehouse.append_positional(failed, FAILURES_TABLE)
        loaded = staged_csv.loaded_records(uploads)
        # What needs no records is found once for all targets, from a row for each upload.
        arrived = staged_csv.uploads_with_rows(uploads)
        counts = dict(arrived.groupBy("target_table").count().collect())
        newest = staged_csv.latest_uploads(arrived).checkpoint()

        def log_loads(target: str, loads: DataFrame) -> None:
            warehouse.append_load_log(f"{target}_history", load_log_rows(loads, target, user, started, clock()))

        def load_target(target: str) -> None:
            own = F.col("target_table") == F.lit(target)
            rows = loaded.where(own).withColumn(DAY, day_of_upload()).select(*PERMANENT_COLUMNS)
            if warehouse.exists(target):
                # Materialise what the table lacks before writing, so a replayed batch or
                # a repeated upload neither appends, replaces the latest table nor logs.
                days = arrived.where(own).select(day_of_upload().alias(DAY))
                fresh = missing_rows(rows, same_days(warehouse.read(target), days), ROW_KEY).checkpoint()
                if fresh.isEmpty():
                    log_loads(target, warehouse.spark.range(unlogged_uploads(warehouse, target)))
                    return
                latest = staged_csv.latest_uploads(fresh)
                loads = fresh.select(*staged_csv.UPLOAD_ID).distinct()
            else:
                create_day_table(warehouse, target, rows, DAY)
                fresh = rows
                latest = staged_csv.loaded_records(newest.where(own))
                loads = warehouse.spark.range(counts[target])
            warehouse.replace(latest.select(*staged_csv.STAGED_COLUMNS), f"{target}_latest")
            # Rows of a day are brought together, so that its folder gets few files.
            warehouse.append_positional(fresh.hint("rebalance", DAY), target)
            log_loads(target, loads)

        for_each_table(load_target, sorted(counts))
    finally:
        uploads.unpersist()


def publish_staged_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    warehouse: Warehouse,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the upload stream until the input available now is loaded."""
    uploads = read_stream(spark, source, schema, max_files_per_trigger).select(*staged_csv.UPLOAD_KEY, "body")

    def load(batch: DataFrame, batch_id: int) -> None:
        publish_micro_batch(warehouse, batch)

    query = (
        uploads.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def permanent_contents(warehouse: Warehouse) -> DataFrame | None:
    """All permanent tables written by the stream, as one frame."""
    spark = warehouse.spark
    names = [
        t.name
        for t in spark.catalog.listTables(warehouse.database)
        if not t.isTemporary and not t.name.endswith(("_latest", "_history", VERSION)) and t.name != FAILURES_TABLE
    ]
    out = None
    for name in sorted(names):
        df = warehouse.read(name).drop(DAY)
        out = df if out is None else out.unionByName(df)
    return out
