"""Remove passages that repeat anywhere in a corpus, all but their first copy.

Every text is factored against the blocks of all text before it. Blocks are cut by content: a word
group whose hash is the smallest of a window is its anchor, and the windows next to each other that
have one anchor make a block, so equal passages are cut alike wherever they stand. Texts are
looked up in the index of anchors, and of those found there each block is one row. A block that
occurs earlier is a factor as a whole. Where a passage begins or ends, blocks differ in part; only
there are windows compared one by one, so that factors end at the right word."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import new_run_dir, read_table

FACTOR_WORDS = 20
#: Words of the groups that anchors are chosen from.
ANCHOR_WORDS = 5
#: Texts whose blocks a Python worker hands on at once.
TEXTS_AT_ONCE = 128
_BASE = 0x9E3779B97F4A7C15
_CUT = "doc_id long, n_words long, factors array<struct<start: int, length: int>>, n_removed long, kept_sha256 string"
_SUMMARY = "doc_id long, n_words long, whole binary, sha256 string, anchors array<long>"


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new table in the shared folder, which takes far less room than a
    checkpoint, and read back."""
    folder = new_run_dir(rows.sparkSession, "passages")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive words, put together from those of 1, 2, 4 ... ."""
    power, done, found, covered = hashes, 1, None, 0
    while True:
        if width & done:
            if found is None:
                found = power
            else:
                size = len(hashes) - covered - done + 1
                found = found[:size] * np.uint64(pow(_BASE, done, 1 << 64)) + power[covered : covered + size]
            covered += done
        if covered == width:
            return found
        power = power[:-done] * np.uint64(pow(_BASE, done, 1 << 64)) + power[done:]
        done *= 2


def word_groups(hashes: np.ndarray) -> np.ndarray:
    """A mixed hash of each group of consecutive words that can be an anchor."""
    groups = rolling(hashes, ANCHOR_WORDS)
    return (groups ^ (groups >> np.uint64(31))) * np.uint64(_BASE)


def window_anchors(groups: np.ndarray, width: int = FACTOR_WORDS) -> np.ndarray:
    """Where the anchor of each window of ``width`` words stands: the first of the word groups in it
    that have the smallest hash."""
    reach, done, at = width - ANCHOR_WORDS + 1, 1, np.arange(len(groups))
    smaller = lambda a, b: np.where(groups[a] <= groups[b], a, b)
    while 2 * done <= reach:
        at, done = smaller(at[:-done], at[done:]), 2 * done
    return smaller(at[: len(at) + done - reach], at[reach - done :])


def run_starts(anchors: np.ndarray) -> np.ndarray:
    """The first window of each block, a run of windows with one anchor."""
    return np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))


def summaries(documents: DataFrame, width: int = FACTOR_WORDS) -> DataFrame:
    """Of every row with a doc_id: the number of words, a hash and the sha256 of all words
    joined by spaces, and the anchors of its windows, twice if they stand in several places."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = text.encode().split()
                joined = b" ".join(words)
                anchors = np.zeros(0, np.uint64)
                if len(words) >= width:
                    groups = word_groups(word_hashes(words))
                    at = window_anchors(groups, width)
                    found, times = np.unique(groups[at[run_starts(at)]], return_counts=True)
                    anchors = np.concatenate([found, found[times > 1]])
                rows.append((doc_id, len(words), xxhash.xxh3_128_digest(joined), hashlib.sha256(joined).hexdigest(), anchors.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "whole", "sha256", "anchors"])

    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(read, _SUMMARY)


def known_blocks(suspects: DataFrame, width: int = FACTOR_WORDS) -> DataFrame:
    """The blocks of the column text whose anchor is among the row's ``anchors``: anchor and block
    (hashes), doc_id, start (its first window), n and windows (a hash of each of the n windows;
    null where the same task has listed a copy before)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            listed: set[int] = set()
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = []
                for doc_id, text, anchors in batch.iloc[first : first + TEXTS_AT_ONCE].itertuples(index=False, name=None):
                    hashes = word_hashes(text.encode().split())
                    groups, windows = word_groups(hashes), rolling(hashes, width)
                    at = window_anchors(groups, width)
                    starts = run_starts(at)
                    ends, own = np.append(starts[1:], len(at)), groups[at[starts]].view(np.int64)
                    # The first and the last window together hold all words of a block.
                    blocks = (windows[starts] * np.uint64(_BASE) ^ windows[ends - 1]).view(np.int64)
                    windows = windows.view(np.int64)
                    for i in np.flatnonzero(np.isin(own, anchors)):
                        block, start, end = blocks[i], starts[i], ends[i]
                        rows.append((own[i], block, doc_id, start, end - start, None if block in listed else windows[start:end]))
                        listed.add(block)
                yield pd.DataFrame(rows, columns=["anchor", "block", "doc_id", "start", "n", "windows"])

    return suspects.select("doc_id", "text", "anchors").mapInPandas(read, "anchor long, block long, doc_id long, start int, n int, windows array<long>")


def repeated_stretches(blocks: DataFrame) -> DataFrame:
    """doc_id, start and n: stretches of n windows next to each other that all start earlier too.

    Copies of a block meet as partial minima only. Windows are compared for the first copy of
    blocks whose anchor other blocks share, which are those at the ends of passages."""
    place = F.struct("doc_id", "start")
    known = blocks.groupBy("anchor", "block").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    known = stored(known)
    copied = known.where("copies > 1").select("anchor", "block", "first")
    whole = blocks.drop("windows").join(copied, ["anchor", "block"]).where(place > F.col("first"))
    ends = known.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1")
    listed = blocks.where("windows is not null").select("anchor", "block", "windows")
    compared = known.join(ends, "anchor").join(listed, ["anchor", "block"]).select("first", F.posexplode("windows").alias("at", "window"))
    windows = stored(compared.select("window", F.col("first.doc_id").alias("doc_id"), (F.col("first.start") + F.col("at")).alias("start")).distinct())
    earliest = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    single = windows.join(earliest, "window").where(place > F.col("first"))
    return whole.select("doc_id", "start", "n").union(single.select("doc_id", "start", F.lit(1)))


def factored(documents: DataFrame, width: int = FACTOR_WORDS) -> DataFrame:
    """What is left of every row with a doc_id: n_words, factors (start and length in words of
    each repeated stretch), n_removed and kept_sha256 of the kept words joined by spaces.

    A word goes if it lies in a window of ``width`` words that also starts earlier: in a
    document with a smaller doc_id, or further up in the same one. Windows are judged on the
    input. Null texts count as empty, and rows that share a doc_id as one document. Whole
    copies are told by their hash and take no further part."""
    read = stored(summaries(documents, width))
    first = read.where(F.col("n_words") >= width).groupBy("whole").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = read.select("doc_id", "whole").join(first.where("n > 1"), "whole").where("doc_id > first").select("doc_id").distinct().checkpoint()
    anchors = read.select("doc_id", "anchors").join(copies, "doc_id", "left_anti").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    texts = documents.where("text is not null").select("doc_id", "text")
    repeated = repeated_stretches(stored(known_blocks(texts.join(wanted, "doc_id"), width)))
    repeats = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("start", "n")).alias("repeats")).checkpoint()
    cut = texts.join(repeats, "doc_id").mapInPandas(_cutter(width), _CUT)
    unchanged = read.join(repeats.select("doc_id").union(copies), "doc_id", "left_anti")
    none = F.array().cast("array<struct<start: int, length: int>>")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("length")))
    gone = read.join(copies, "doc_id", "left_semi").select("doc_id", "n_words", whole, F.col("n_words"), F.sha2(F.lit(""), 256))
    return cut.union(unchanged.select("doc_id", "n_words", none, F.lit(0), "sha256")).union(gone)


def _cutter(width: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, repeats in batch[["doc_id", "text", "repeats"]].itertuples(index=False, name=None):
                words, factors = text.encode().split(), []
                for start, end in sorted((r["start"], r["start"] + r["n"] + width - 1) for r in repeats):
                    if factors and start <= factors[-1][1]:
                        factors[-1][1] = max(end, factors[-1][1])
                    else:
                        factors.append([start, end])
                kept, at = [], 0
                for start, end in factors:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                spans = [{"start": s, "length": e - s} for s, e in factors]
                rows.append((doc_id, len(words), spans, len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "factors", "n_removed", "kept_sha256"])

    return cut


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier text, and a digest of the rest."""
    return factored(read_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256", "factors")
