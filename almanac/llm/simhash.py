"""Near-duplicate documents by SimHash, found with the generalised pigeonhole principle.

The 64 bits are grouped so that bits that go together sit in one partition. Two
fingerprints that differ in at most k bits must, for any thresholds that sum to k + 1 less
the number of partitions, be within the threshold in one partition. So thresholds are dealt
out where they cost the fewest candidates, and candidates are checked on all bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.components import connected
from almanac.llm.worker_memory import let_go
from almanac.session import read_table

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
#: A bucket with more fingerprints than this links them through common neighbours instead
#: of pairs; both ways find the same components.
PAIRED_BUCKET = 48
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a whole text as a signed 64-bit integer: a bit is set if more than
    half of the hashes of its shingles have it. Only A-Z are lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    count, digest = np.zeros(BITS, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(ends), _HASHES_AT_ONCE):
        spans = zip(starts[at : at + _HASHES_AT_ONCE], ends[at : at + _HASHES_AT_ONCE], strict=False)
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans], np.dtype("<u8"))
        count += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * count > len(ends), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and simhash of every row with a doc_id. A text without words, or null, has
    fingerprint zero."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "simhash": [simhash(t, shingle_words) for t in batch["text"]]})

    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(hashed, "doc_id long, simhash long")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have each two bits set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["simhash"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            both += bits.T.astype(np.float64) @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": both.ravel()})

    both = np.zeros(BITS * BITS)
    for pair, n in distinct.select("simhash").mapInPandas(count, "pair int, n double").groupBy("pair").agg(F.sum("n")).collect():
        both[pair] = n
    return distinct.count(), both.reshape(BITS, BITS)


def correlated_partitions(rows: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of about equal size, each grown from one bit by
    adding the bit that correlates most with those it has."""
    share = np.diag(both) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for left in range(parts, 0, -1):
        group = [min(free, key=lambda b: (abs(share[b] - 0.5), b))]
        free.discard(group[0])
        for _ in range(-(-(len(free) + 1) // left) - 1):
            group.append(max(free, key=lambda b: (correlation[b, group].mean(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(rows: int, both: np.ndarray, groups: list[list[int]], distance: int) -> list[int]:
    """How many bits may differ in each partition, -1 for those that needn't be probed: the
    thresholds with the least estimated work, by dynamic programming over partitions."""
    share = np.diag(both) / max(rows, 1)
    cost = []
    for group in groups:
        near = np.zeros(distance + 2)
        near[0] = 1
        for differs in 2 * share[group] * (1 - share[group]):
            near[1:] = near[1:] * (1 - differs) + near[:-1] * differs
            near[0] *= 1 - differs
        buckets = [len(list(combinations(group, t))) for t in range(distance + 1)]
        pairs = [rows * rows / 2 * near[: t + 1].sum() for t in range(distance + 1)]
        cost.append([0.0, *(rows * b + p for b, p in zip(buckets, pairs, strict=True))])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in cost:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for more in range(distance + 2 - spent):
                option = (total + own[more], [*chosen, more - 1])
                reached[spent + more] = min(reached.get(spent + more, option), option)
        best = reached
    return best[distance + 1][1]


def near_links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column simhash) that join exactly those
    that a chain of steps of at most ``distance`` bits joins. ``distance`` is even."""
    if distance % 2:
        raise ValueError("distance must be even")
    rows, both = bit_statistics(distinct)
    groups = correlated_partitions(rows, both, distance + 1)
    masks = [
        sum(1 << b for b in group if b not in free)
        for group, threshold in zip(groups, allocate(rows, both, groups, distance), strict=True)
        for free in combinations(group, max(threshold, 0))
        if threshold >= 0
    ]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("probe"), F.col("simhash").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)))
    probes = distinct.select("simhash", F.inline(keys)).select("simhash", "probe", "part")
    sizes = probes.groupBy("probe", "part").agg(F.count("*").alias("size")).where("size > 1")
    shared = probes.join(sizes, ["probe", "part"]).checkpoint()
    few = shared.where(F.col("size") <= PAIRED_BUCKET)
    pairs = few.select("probe", "part", F.col("simhash").alias("a")).join(few.select("probe", "part", F.col("simhash").alias("b")), ["probe", "part"])
    pairs = pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
    many = shared.where(F.col("size") > PAIRED_BUCKET).select("simhash").distinct()
    return pairs.union(neighbour_links(many, distance // 2))


def neighbour_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints within 2 * ``radius`` bits: two of them are that close if and only
    if some value lies within ``radius`` bits of both. All around one value link to the
    smallest of them, so a crowd of n gives about n links and no pairs."""
    flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
    signed = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in flips))
    around = distinct.select("simhash", F.explode(signed).alias("flip")).select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("near"))
    first = around.groupBy("near").agg(F.min("simhash").alias("first"), F.count("*").alias("n")).where("n > 1")
    return around.join(first, "near").where("simhash <> first").select(F.col("simhash").alias("a"), F.col("first").alias("b"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, simhash and component_id (the smallest doc_id that links lead to, or its own)
    of every row with a doc_id. Copies share a fingerprint and are compared once."""
    hashed = fingerprints(documents, shingle_words).checkpoint()
    distinct = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected(near_links(distinct, distance)).withColumnRenamed("node", "simhash")
    rooted = distinct.join(roots, "simhash", "left").select("simhash", "first", F.coalesce("root", "simhash").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("simhash", "component_id")
    return hashed.join(named, "simhash").select("doc_id", "simhash", "component_id")


def first_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with the smallest doc_id of their near-duplicate group, one row of each.
    Rows without a doc_id all stay, since none of them can be told to be the first."""
    single = one_row_each(documents)
    later = near_duplicates(single, shingle_words, distance).where("doc_id <> component_id").select("doc_id")
    return single.join(later, "doc_id", "left_anti").select(documents.columns)


def one_row_each(documents: DataFrame) -> DataFrame:
    """``documents`` with the smallest row of each repeated doc_id, and all rows without one."""
    repeated = documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return documents
    rows = documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*documents.columns)).alias("row"))
    return documents.join(repeated, "doc_id", "left_anti").select(documents.columns).union(rows.select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
