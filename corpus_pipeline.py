"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is written as
Parquet before the next one reads it, so a stop costs one stage at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from almanac.llm import pipeline_stages
from almanac.session import new_run_dir, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Rows that Spark hands to Python at once. Ten times as many, its default, take over 100 MB more
#: in each Python worker, as texts are long.
ROWS_AT_ONCE = 1_000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in small batches, unless it has a size of its own."""
    if spark.conf.get(_ROWS_SETTING, None) is None:
        spark.conf.set(_ROWS_SETTING, ROWS_AT_ONCE)


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    small_batches(spark)
    return pipeline_stages.readable(docs)


def line_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of repeated line runs from the texts."""
    small_batches(spark)
    return pipeline_stages.without_repeated_lines(docs)


def near_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    small_batches(spark)
    return pipeline_stages.without_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return pipeline_stages.mixed(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    small_batches(spark)
    return pipeline_stages.packed(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language", language_stage),
    ("repeated_lines", line_stage),
    ("near_copies", near_copy_stage),
    ("mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; one row for each packed piece."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
