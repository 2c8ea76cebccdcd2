"""Conversations as numbered turns, however long a conversation is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BEFORE = (Window.unboundedPreceding, -1)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, block, position (from 1), role and text of each row of ``turns``.

    Turns are ordered by turn (null first), then role, then text; a null role or text counts as
    empty and repeated rows count each. Rows without a conv_id are left out, other columns are
    ignored. All rows are sorted once and cut into even blocks, so a conversation of any length
    is numbered by many tasks: inside its blocks, then by the sizes of the blocks before."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ("turn", "role", "text")
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in order[1:]))
    # Written once, as a block's number must not change when a lost task is repeated.
    dealt = filled.repartitionByRange(parts, "conv_id", *order).withColumn("block", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("conv_id", "block").agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_BEFORE))
    own = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(*order))
    placed = dealt.withColumn("_own", own).join(sizes.withColumn("_before", before), ["conv_id", "block"])
    position = (F.col("_own") + F.coalesce("_before", F.lit(0))).alias("position")
    return placed.select("conv_id", "block", position, "role", "text")


def running_xor(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (conv_id, block, position and others) with each of ``columns`` replaced by the
    exclusive or of its values up to that position of the conversation."""
    own = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(*_BEFORE)
    blocks = rows.groupBy("conv_id", "block").agg(*(F.bit_xor(c).alias(f"_{c}") for c in columns))
    before = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns))
    summed = rows.withColumns({c: F.bit_xor(c).over(own) for c in columns}).join(before, ["conv_id", "block"])
    return summed.withColumns({c: F.col(c).bitwiseXOR(F.col(f"_{c}")) for c in columns}).drop(*(f"_{c}" for c in columns))
