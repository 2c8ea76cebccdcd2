"""Streaming file sources."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_stream(spark: SparkSession, source: str, schema: T.StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``source``: a folder that new files arrive in, or one
    file (``<folder>/<table>.parquet``). A single file is named by a brace glob, which
    lets its folder serve as the base path."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = source.rstrip("/")
    if path.endswith(".parquet"):
        folder, name = os.path.split(path)
        reader = reader.option("basePath", folder)
        path = f"{folder}/{{{name}}}"
    return reader.parquet(path)
