"""Streaming jobs over the input tables, each run with a new checkpoint and
destination under the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.session import new_run_dir, read_table
from almanac.streaming import extract_stream, file_sync, staged_publish
from almanac.warehouse import Warehouse

DESTINATION = "PS_PLAYER"
LABEL = "run_date"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def staged_file_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged uploads copied to a new append-only dataset by a stream."""
    run = new_run_dir(spark, "file-sync")
    schema = read_table(spark, tables_dir, "staged_objects").schema
    file_sync.sync_uploads(spark, _path(tables_dir, "staged_objects"), schema, f"{run}/uploads", f"{run}/checkpoint")
    return file_sync.synced_uploads(spark, f"{run}/uploads")


def daily_extract_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily extract table kept current by a stream over visits."""
    run = new_run_dir(spark, "extract-stream")
    wh = Warehouse(spark, f"{run}/warehouse")
    schema = read_table(spark, tables_dir, "visits").schema
    extract_stream.keep_extract_current(
        spark, _path(tables_dir, "visits"), schema, wh, "extract_rows", f"{run}/checkpoint", DESTINATION, LABEL
    )
    return wh.read("extract_rows")


def staged_publish_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Permanent tables filled by a stream of staged uploads."""
    run = new_run_dir(spark, "staged-publish")
    wh = Warehouse(spark, f"{run}/warehouse")
    schema = read_table(spark, tables_dir, "staged_objects").schema
    staged_publish.publish_staged_stream(spark, _path(tables_dir, "staged_objects"), schema, wh, f"{run}/checkpoint")
    contents = staged_publish.permanent_contents(wh)
    if contents is None:
        return spark.createDataFrame([], staged_publish.PERMANENT_DDL).drop("body_sha", file_sync.DAY)
    return contents.drop("body_sha")
