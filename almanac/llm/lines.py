"""Delete repeated runs of lines, all but their first copy, across a whole corpus.

The corpus is a sequence of line ids, and a run that repeats is a common prefix of several of
its suffixes. Suffixes are grouped by prefix doubling: runs of 2^k lines get their names from
pairs of names of half that length. The name of a run is the place of its first copy, so a
group of equal names, an interval of the suffix array, tells at once which copies are later.
Doubling goes on until no run repeats, however long the runs are."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from almanac.llm.worker_memory import let_go
from almanac.session import read_table

#: A repeated run counts from this many words on, over however many lines. From one word on,
#: each line counts by itself, so later copies of the shortest lines go as well.
RUN_WORDS = 1
#: The rows of equal lines are joined in so many slices.
SLICES = 8
_COPY = "struct<nth int, line int, size int, first_doc long, first_nth int>"
_RUNS = ArrayType(StructType().add("line", "integer").add("lines", "integer").add("first_doc", "long").add("first_nth", "integer"))
_LINES = "doc_id long, nth int, line int, id binary, ahead int, back int, joint boolean"


def line_sequences(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """One row for each line that holds a word: doc_id, nth (among such lines), line (among
    all), id (128-bit hash of the line without outer white space), how many lines the
    shortest run with ``run_words`` words has that starts (ahead) or ends (back) here, 0 if
    none does, and whether such a run of several lines holds this one (joint)."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            doc_ids, ids, numbers = [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                lines = [(i, x, len(x.split())) for i, x in enumerate(map(str.strip, text.split("\n"))) if x]
                if not lines:
                    continue
                at, texts, words = zip(*lines, strict=True)
                total, nth = np.cumsum([0, *words]), np.arange(len(at))
                end = np.searchsorted(total, total[:-1] + run_words)
                start = np.searchsorted(total, total[1:] - run_words, "right") - 1
                ids += [xxhash.xxh3_128_digest(x.encode()) for x in texts]
                ahead = np.where(end < len(total), end - nth, 0)
                back = np.where(start >= 0, nth + 1 - start, 0)
                edges = np.zeros(len(at) + 1, np.int64)
                np.add.at(edges, np.r_[nth[ahead > 1], start[back > 1]], 1)
                np.add.at(edges, np.r_[end[ahead > 1], nth[back > 1] + 1], -1)
                doc_ids += [doc_id] * len(at)
                numbers.append(np.stack([nth, at, ahead, back, np.cumsum(edges[:-1]) > 0]))
            if numbers:
                nth, at, ahead, back, joint = np.concatenate(numbers, axis=1)
                yield pd.DataFrame({"doc_id": doc_ids, "nth": nth, "line": at, "id": ids, "ahead": ahead, "back": back, "joint": joint > 0})

    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    return texts.mapInPandas(number, _LINES)


def repeated_lines(documents: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """doc_id, lines (indexes into the text's lines) and runs of every document with lines to
    delete: those in a run of at least ``run_words`` words that also starts earlier, in a
    document with a smaller id or further up in the same one. Rows that share a doc_id count
    as one document.

    ``runs`` tells where the lines to delete stand first. Each run holds neighbouring lines, from
    the text's line ``line`` on and ``lines`` in number, that also follow each other in the document
    ``first_doc`` from its line ``first_nth`` on; ``lines`` and ``first_nth`` count lines with a word.
    Where a part of a longer copy stands still earlier, the parts can be told one by one."""
    place = F.struct("doc_id", "nth")
    lines = line_sequences(documents, run_words).checkpoint()
    names = lines.groupBy("id").agg(F.min(place).alias("name"), F.count("*").alias("n")).where("n > 1").drop("n")
    level, size = _with_group(lines, names, ["id"]).drop("id").checkpoint(), 1
    later = level.where((F.col("ahead") == 1) & (F.col("name") < place)).select("doc_id", F.array("line").alias("lines"))
    copies = []
    while not level.isEmpty():
        pairs = level.withColumn("next", _further("name", size))
        names = pairs.where("next is not null").groupBy("name", "next").agg(F.min(place).alias("first"), F.count("*").alias("n"))
        named = _with_group(pairs, names.where("n > 1").drop("n"), ["name", "next"], "left").drop("next")
        size *= 2
        # Runs up to the shortest that count are looked up by all their lines, repeated or not.
        stays = F.col("first").isNotNull() | (F.col("joint") & F.lit(size <= run_words))
        named = named.where(stays | (F.col("name") < place)).checkpoint()
        copies.append(named.where((F.col("name") < place) & ~F.coalesce(F.col("first") < place, F.lit(False))).select(
            "doc_id", F.struct("nth", "line", F.lit(size // 2).alias("size"), F.col("name.doc_id").alias("first_doc"), F.col("name.nth").alias("first_nth")).alias("copy")
        ))
        # A run without copies is the first of its kind, so its own place names it.
        level = named.where(stays).select("doc_id", "nth", "line", "ahead", "back", "joint", F.coalesce("first", place).alias("name"))
        for length in range(size, min(2 * size - 1, run_words) + 1):
            later = later.union(_later_copies(level, size, length))
    if not copies:
        copies = [level.select("doc_id", F.lit(None).cast(_COPY).alias("copy"))]
    found = reduce(DataFrame.union, copies)
    if run_words > 1:
        counted = later.select("doc_id", F.explode("lines").alias("line")).distinct()
        found = found.withColumn("line", F.col("copy.line")).join(counted, ["doc_id", "line"], "left_semi")
    per_document = found.groupBy("doc_id").agg(F.array_sort(F.collect_set("copy")).alias("copy"))
    runs = _joined(*(F.col(f"copy.{c}") for c in ("nth", "line", "size", "first_doc", "first_nth")))
    return per_document.select("doc_id", F.array_sort(F.array_distinct("copy.line")).alias("lines"), runs.alias("runs"))


@F.pandas_udf(_RUNS)
def _joined(nth: pd.Series, line: pd.Series, size: pd.Series, first_doc: pd.Series, first_nth: pd.Series) -> pd.Series:
    """One document's copies, in order, joined where they go on in the same earlier text."""

    def runs(nth: np.ndarray, *others: np.ndarray) -> list[dict]:
        found, start, end = [], 0, 0
        # Copies go on past lines that stay, runs don't.
        gaps = np.r_[np.flatnonzero(np.diff(nth) > 1), len(nth) - 1]
        stops = nth[gaps[np.searchsorted(gaps, np.arange(len(nth)))]] + 1
        for at, stop, text_line, size, doc, first in zip(*(c.tolist() for c in (nth, stops, *others)), strict=True):
            last, reach = found[-1] if found else None, min(at + size, stop)
            if last and at <= end and doc == last["first_doc"] and first - at == last["first_nth"] - start:
                end = max(end, reach)
            elif not last or at >= end:
                last, start, end = {"line": text_line, "lines": 0, "first_doc": doc, "first_nth": first}, at, reach
                found.append(last)
            last["lines"] = end - start
        return found

    return pd.Series([runs(*copies) for copies in zip(nth, line, size, first_doc, first_nth, strict=True)], dtype=object)


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with what ``groups`` says of their keys. A very common line's rows are dealt
    over several tasks, and shuffled apart from the groups' own aggregate, so that adaptive
    execution can split them further."""
    slices = groups.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return rows.withColumn("slice", F.pmod(F.hash("doc_id", "nth"), F.lit(SLICES))).join(slices, [*keys, "slice"], how).drop("slice")


def _further(column: str, lines: int) -> Column:
    """The value of ``column`` so many lines further down in the same document."""
    return F.first(column).over(Window.partitionBy("doc_id").orderBy("nth").rangeBetween(lines, lines))


def _later_copies(level: DataFrame, size: int, length: int) -> DataFrame:
    """doc_id and lines of the shortest runs that have ``length`` lines and an earlier copy.
    ``level`` names runs of ``size`` lines; up to twice as many are known by the names of
    their first and their last ``size`` lines."""
    place = F.struct("doc_id", "nth")
    run = Window.partitionBy("doc_id").orderBy("nth").rangeBetween(0, length - 1)
    runs = level.select(
        "doc_id", "nth", "name", "ahead",
        F.collect_list("line").over(run).alias("lines"),
        _further("back", length - 1).alias("back"),
        _further("name", length - size).alias("tail"),
    ).where((F.col("ahead") == length) | (F.col("back") == length))
    if length == size:
        return runs.where(F.col("name") < place).select("doc_id", "lines")
    runs = runs.where("tail is not null")
    first = runs.groupBy("name", "tail").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return _with_group(runs, first, ["name", "tail"]).where(F.col("first") < place).select("doc_id", "lines")


@F.pandas_udf(StringType())
def _cut_lines(texts: pd.Series, lines: pd.Series) -> pd.Series:
    def kept(text: str | None, gone: np.ndarray | None) -> str | None:
        if text is None or gone is None:
            return text
        gone = set(gone.tolist())
        return "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([kept(t, g) for t, g in zip(texts, lines, strict=True)], dtype=object)


# Marked non-deterministic only so the optimizer doesn't copy it into filters on the texts: each
# text would be cut twice, and each task would hold two Python workers at once.
_without_lines = _cut_lines.asNondeterministic()


def without_repeated_lines(documents: DataFrame, run_words: int = RUN_WORDS, removed: str = "lines_removed", runs: str = "runs_removed") -> DataFrame:
    """``documents`` with the later copies of repeated line runs cut from their texts, their
    number in the column ``removed`` and the runs, as `repeated_lines` tells them, in the column
    ``runs``, in place of columns that were so named. Every row stays, with an empty text if all its
    lines are copies; null texts and rows without a doc_id are unchanged."""
    doomed = repeated_lines(documents, run_words).withColumnsRenamed({"lines": removed, "runs": runs})
    others = [c for c in documents.columns if c not in (removed, runs)]
    joined = documents.select(*others).join(doomed, "doc_id", "left")
    columns = [_without_lines("text", removed).alias("text") if c == "text" else F.col(c) for c in others]
    return joined.select(*columns, F.coalesce(F.array_size(removed), F.lit(0)).alias(removed), F.coalesce(runs, F.array().cast(_RUNS)).alias(runs))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line runs."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents)
