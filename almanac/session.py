"""Session helpers: reading the input tables and finding a shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` datasets."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables, staged files and stream checkpoints written by the jobs live below it, so
    every executor can reach them and they outlive a lost executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, object store or NFS)"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder for one run of a job that no earlier run has used."""
    return f"{shared_dir(spark)}/almanac/{label}-{uuid.uuid4().hex[:12]}"
