"""The trie of turns that conversations share from their start.

A prefix is known by two 64-bit hashes: the exclusive or of its turns' hashes, each taken with
the turn's place. So a long conversation's prefixes are worked out by many tasks, and copies
of a conversation are counted once before anything is joined."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.mixing import word_count
from almanac.llm.rollup import SMALL_WEIGHT, subtree_sums
from almanac.llm.turns import numbered_turns, running_xor

_PREFIX = ["depth", "hash_a", "hash_b"]
#: Member ids are put in lists by their value without this many low bits.
_LIST_BITS = 12


class PrefixTrie(NamedTuple):
    """``nodes``: one row for each distinct prefix, named by conv_id (the smallest conversation
    that starts with it) and depth, with its hashes, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves and saved_tokens. ``ends``: each conversation's conv_id with the
    depth and hashes of the node where it ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, small: int = SMALL_WEIGHT) -> PrefixTrie:
    """Build the trie of ``turns`` (conv_id, turn, role, text), in the order of `numbered_turns`.

    ``members`` (conv_id) may name conversations without turns, which end at the root; by
    default all conversations have turns. saved_tokens are the words that need no second
    processing when prefixes are shared: over a subtree, the words of each node's last text for
    every conversation but one. Repeated rows are turns of their own; without conversations the
    trie has no nodes."""
    hashes = [F.xxhash64(F.lit(seed), "position", "role", "text").alias(name) for seed, name in ((1, "hash_a"), (2, "hash_b"))]
    rows = numbered_turns(turns).select("conv_id", "block", "position", word_count(F.col("text")).alias("words"), *hashes)
    prefixes = running_xor(rows, ["hash_a", "hash_b"]).withColumn("depth", F.col("position").cast("long")).checkpoint()
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("_last"))
    known = prefixes.select("conv_id") if members is None else members.select("conv_id").where("conv_id is not null")
    ends = known.distinct().join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"_last.{c}", F.lit(0)).alias(c) for c in _PREFIX))
    ends = ends.checkpoint()

    whole = ends.groupBy(*_PREFIX).agg(F.min("conv_id").alias("path"), F.count("*").alias("copies"))
    whole = whole.select("path", F.col("depth").alias("length"), "copies").checkpoint()
    steps = prefixes.withColumnRenamed("conv_id", "path").join(whole, "path")
    counts = [F.min("path").alias("path"), F.sum("copies").alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("words").alias("words")]
    nodes = steps.groupBy(*_PREFIX).agg(*counts).checkpoint()
    top = whole.withColumns({"depth": F.lit(0).cast("long"), "words": F.lit(0).cast("long")}).agg(*counts).where("path is not null")
    top = top.select(*(F.lit(0).cast("long").alias(c) for c in _PREFIX), "path", "n_convs", "weight", "words").checkpoint()

    places = steps.select("path", *_PREFIX).join(nodes.select(*_PREFIX, F.col("path").alias("node_path")), _PREFIX)
    places = places.select("path", "depth", "node_path").checkpoint()
    root = top.first()
    above = places.select("path", (F.col("depth") + 1).alias("depth"), F.col("node_path").alias("above_path"))
    above_path = F.coalesce("above_path", F.lit(root and root["path"]).cast("long")).alias("above_path")
    ancestors = places.join(above, ["path", "depth"], "left").select("path", "depth", "node_path", above_path).checkpoint()

    nodes = nodes.join(ancestors.select("path", "depth", F.col("above_path").alias("parent_path")), ["path", "depth"])
    nodes = nodes.unionByName(top.withColumn("parent_path", F.lit(None).cast("long")))
    children = nodes.where("depth > 0").groupBy(F.col("parent_path").alias("path"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["path", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))).checkpoint()
    values = [(F.col("n_children") == 0).cast("long").alias("x"), ((F.col("n_convs") - 1) * F.col("words")).alias("y")]
    sums = subtree_sums(nodes.select("path", "depth", "parent_path", "weight", *values), ancestors, small)
    named = [F.col("path").alias("conv_id"), "depth", "hash_a", "hash_b", F.col("parent_path").alias("parent_conv_id")]
    summed = [F.col("x").alias("n_leaves"), F.col("y").alias("saved_tokens")]
    return PrefixTrie(nodes.join(sums, ["path", "depth"]).select(*named, "n_convs", "n_children", *summed), ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 (lower-case hex) of the ids, ascending and joined by commas, of the conversations
    that end at each node: depth, hash_a, hash_b and ends_sha256.

    Ids are first put in sorted lists of neighbours, so what one task hashes for a node where very
    many conversations end is a short run of lists, read as a stream."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            rows = []
            for *key, ids in batch.itertuples(index=False, name=None):
                if key != node:
                    if sha:
                        rows.append((*node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.encode())
            yield pd.DataFrame(rows, columns=[*_PREFIX, "ends_sha256"])
        if sha:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*_PREFIX, "ends_sha256"])

    lists = ends.groupBy(*_PREFIX, F.shiftright("conv_id", _LIST_BITS).alias("_list")).agg(F.sort_array(F.collect_list("conv_id")).alias("_ids"))
    lists = lists.withColumn("_ids", F.array_join(F.col("_ids").cast("array<string>"), ","))
    streamed = lists.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "_list").select(*_PREFIX, "_ids")
    return streamed.mapInPandas(digest, "depth long, hash_a long, hash_b long, ends_sha256 string")


def described_nodes(trie: PrefixTrie) -> DataFrame:
    """The nodes of ``trie`` with ends_sha256, that of an empty text where no conversation ends."""
    none = F.lit(hashlib.sha256().hexdigest())
    joined = trie.nodes.join(member_digests(trie.ends), _PREFIX, "left")
    return joined.withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("hash_a", "hash_b")
