"""A daily extract kept current as visit rows stream in.

The stream keeps, per day, the destination's lowest visit id in Spark's state store
(a partial ``min``, so a hot day is combined before the shuffle). The state is one
small row per day, so each micro-batch emits the complete per-day result and
``foreachBatch`` replaces the extract table with it: a day's row changes whenever a
lower visit id arrives, late rows for earlier days still count, and replaying a batch
after a failure writes the same table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.streaming.sources import read_stream

from almanac.warehouse import Warehouse


def lowest_visit_by_day(stream: DataFrame, destination: str, label: str) -> DataFrame:
    """Per day, the destination's lowest visit id, labelled."""
    return (
        stream.where(F.col("destination") == F.lit(destination))
        .groupBy("dt")
        .agg(F.min("visit_id").alias("visit_id"))
        .select("dt", F.col("visit_id").cast("bigint").alias("visit_id"), F.lit(label).alias("date_name"))
    )


def keep_extract_current(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    warehouse: Warehouse,
    table: str,
    checkpoint: str,
    destination: str,
    label: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the extract stream until the input available now is processed."""
    stream = read_stream(spark, source, schema, max_files_per_trigger)
    per_day = lowest_visit_by_day(stream, destination, label)

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        warehouse.in_session(batch.sparkSession).replace(batch, table)

    query = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(replace_table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
