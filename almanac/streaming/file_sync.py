"""Incremental, append-only copy of staged uploads.

The upload table is read as a file stream; each micro-batch carries the files not
yet seen, tracked in the checkpoint. Every micro-batch drops exact repeats with a
batch deduplication (a partial aggregate, so many copies of one upload collapse on
the map side) and then appends only the uploads the destination lacks, found by
matching the batch's keys against the destination (the batch is the small side of
both joins). Uploads are stored by the day they were staged, so a batch is matched with its own
days alone, however long the destination's history is. The destination only ever receives new files, and a replayed or rerun
batch finds its uploads already there, so a stop and restart, or a run with no new
input, copies nothing twice and deletes nothing. No streaming state is kept.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.streaming.sources import read_stream

UPLOAD_COLUMNS = ("object_key", "staged_at", "body")
UPLOAD_KEY = ["object_key", "staged_at", "body_sha"]
#: The column that destinations are stored by.
DAY = "staged_day"


#: The schema of a destination.
STORED = f"object_key STRING, staged_at TIMESTAMP_NTZ, body STRING, body_sha STRING, {DAY} STRING"


def distinct_uploads(batch: DataFrame) -> DataFrame:
    """Exact repeats dropped; ``body_sha`` keys an upload without comparing bodies."""
    keyed = batch.select(*UPLOAD_COLUMNS).withColumn("body_sha", F.sha2(F.col("body"), 256))
    return keyed.dropDuplicates(UPLOAD_KEY).withColumn(DAY, day_of_upload())


def day_of_upload() -> Column:
    """The day of staged_at as text; uploads without a time share one day."""
    return F.coalesce(F.date_format("staged_at", "yyyyMMdd"), F.lit("none"))


def same_days(existing: DataFrame | None, rows: DataFrame) -> DataFrame | None:
    """The part of ``existing`` stored under the days of ``rows``. One value for each day of a
    micro-batch reaches the driver, and prunes the folders that are read."""
    if existing is None:
        return None
    return existing.where(F.col(DAY).isin([r[0] for r in rows.select(DAY).distinct().collect()]))


def missing_rows(rows: DataFrame, existing: DataFrame | None, key: list[str]) -> DataFrame:
    """``rows`` whose key ``existing`` lacks. The keys already present are found by a
    semi-join of ``existing`` against the (small) new keys, then removed from the
    rows, so the existing data is scanned on its key columns but never shuffled whole
    or broadcast."""
    if existing is None:
        return rows
    present = existing.select(*key).join(rows.select(*key).distinct(), key, "left_semi").distinct()
    # A join on key names moves the keys first; keep the rows' own column order, which
    # positional inserts rely on.
    return rows.join(present, key, "left_anti").select(*rows.columns)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A destination's dataset, or None when it does not exist yet."""
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException:
        return None


def sync_uploads(
    spark: SparkSession,
    source: str,
    schema: T.StructType | str,
    destination: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Copy the uploads under ``source`` that ``destination`` lacks; returns when all
    input available at the start has been copied. The destination keeps
    ``body_sha`` beside each upload for cheap matching."""
    stream = read_stream(spark, source, schema, max_files_per_trigger)

    def copy_new(batch: DataFrame, batch_id: int) -> None:
        uploads = distinct_uploads(batch)
        existing = same_days(read_if_present(batch.sparkSession, destination), uploads)
        missing_rows(uploads, existing, UPLOAD_KEY).write.mode("append").partitionBy(DAY).parquet(destination)

    query = (
        stream.writeStream.foreachBatch(copy_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def synced_uploads(spark: SparkSession, destination: str) -> DataFrame:
    """The destination's uploads as (object_key, staged_at, body)."""
    return spark.read.parquet(destination).select(*UPLOAD_COLUMNS)


def exchange_uploads(spark: SparkSession, one: str, other: str, checkpoint: str) -> None:
    """Copy uploads both ways between two datasets that `sync_uploads` fills, so that each holds
    those of both. Running it again without new uploads copies nothing."""
    for source, destination, way in ((one, other, "there"), (other, one, "back")):
        sync_uploads(spark, source, STORED, destination, f"{checkpoint}/{way}")
