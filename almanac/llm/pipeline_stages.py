"""Filters and transformations of a documents table, each keeping its columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm import language, lines, mixing, packing, simhash

#: Packing follows stages that leave executors' memory full, so its workers keep fewer words.
PACKING_CACHE_BYTES = 48 << 20


def readable(documents: DataFrame) -> DataFrame:
    """Documents whose language can be told; null texts and those without letters go. If no
    label says what languages look like, all texts with a letter stay."""
    model = language.fitted(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    guessed = documents.withColumn("_guess", language.guess("text", model))
    return guessed.where(F.col("_guess.lang_pred") != language.UNDETERMINED).drop("_guess")


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without later copies of repeated line runs; those left with no word go."""
    cut = lines.without_repeated_lines(documents, removed="_removed", runs="_runs")
    return cut.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).drop("_removed", "_runs")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return simhash.first_of_each_group(documents)


def mixed(documents: DataFrame) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights. Rows without a doc_id,
    which can't be drawn by it, stay once each."""
    copies = mixing.mix_by_source(documents).select("doc_id", F.col("copies").alias("_copies")).where("_copies > 0").distinct()
    repeated = documents.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*documents.columns).union(documents.where("doc_id is null"))


def packed(documents: DataFrame) -> DataFrame:
    """The documents as pieces placed in training sequences."""
    return packing.pack_texts(documents, PACKING_CACHE_BYTES)
