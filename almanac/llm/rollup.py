"""Sums over all subtrees of a tree of any depth and width, by centroid decomposition.

A component's centroid is its deepest node that carries half of its weight or more. The nodes
that carry so much are just the path from the centroid up to the component's top. In each
round every component adds the total at and below its centroid to that path and is split at the
centroid, so components at least halve: the rounds grow with the logarithm of the weight, for
long chains as well as for wide stars. Small components are added up by one task each."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components up to this weight aren't split further.
SMALL_WEIGHT = 5_000
_PART = ["part_path", "part_depth"]
_NODE = ["path", "depth", "parent_path", "weight", "x", "y"]


def subtree_sums(nodes: DataFrame, ancestors: DataFrame, small: int = SMALL_WEIGHT) -> DataFrame:
    """Sum x and y over the subtree of each node, the node itself included.

    ``nodes`` holds one tree: path and depth name a node, whose parent is (parent_path,
    depth - 1); weight is that of its whole subtree, and more than its children's together;
    x and y are whole numbers. ``ancestors`` tells for each path and depth which node lies
    there: node_path, and above_path for its parent. Returns path, depth, x and y; an empty
    tree gives no rows."""
    root = nodes.where("depth = 0").first()
    start = {"part_path": root and root["path"], "part_depth": 0, "total": root and root["weight"], "more_x": 0, "more_y": 0}
    left = nodes.select(*_NODE, *(F.lit(value).cast("long").alias(name) for name, value in start.items()))
    done = []
    while True:
        done.append(_sums_at_once(left.where(F.col("total") <= small)))
        large = left.where(F.col("total") > small)
        if large.isEmpty():
            break
        split = _split(large, ancestors).checkpoint()
        below = split.where("is_below or is_centre").groupBy(*_PART).agg(F.sum("x").alias("_x"), F.sum("y").alias("_y"))
        totals = split.where("not is_centre").groupBy("new_path", "new_depth").agg(F.max("weight").alias("total"))
        more = [F.when(F.col("is_heavy"), F.col(f"more_{c}") + F.col(f"_{c}")).otherwise(F.col(f"more_{c}")).alias(f"more_{c}") for c in "xy"]
        added = split.join(below, _PART).join(totals, ["new_path", "new_depth"], "left")
        parts = [F.col("new_path").alias("part_path"), F.col("new_depth").alias("part_depth")]
        left = added.select(*_NODE, *parts, "total", *more, "is_centre").checkpoint()
        done.append(left.where("is_centre").select("path", "depth", F.col("more_x").alias("x"), F.col("more_y").alias("y")))
        left = left.where("not is_centre").drop("is_centre")
    sums = done[0]
    for part in done[1:]:
        sums = sums.union(part)
    return sums


def _split(large: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Find each component's centroid and name the component that each node will be in."""
    heavy = large.withColumn("is_heavy", 2 * F.col("weight") >= F.col("total"))
    centres = heavy.where("is_heavy").groupBy(*_PART).agg(F.max(F.struct("depth", "path", "weight")).alias("centre"))
    centred = heavy.join(centres, _PART).withColumn("_next", F.col("centre.depth") + 1)
    under = ancestors.select("path", F.col("depth").alias("_next"), "node_path", "above_path")
    found = centred.join(under, ["path", "_next"], "left")
    is_below = (F.col("depth") >= F.col("_next")) & F.coalesce(F.col("above_path") == F.col("centre.path"), F.lit(False))
    is_centre = (F.col("depth") == F.col("centre.depth")) & (F.col("path") == F.col("centre.path"))
    found = found.withColumn("is_below", is_below).withColumn("is_centre", is_centre)
    above = F.col("is_heavy") & ~F.col("is_centre")
    return found.select(
        *(c for c in _NODE if c != "weight"),
        F.when(above, F.col("weight") - F.col("centre.weight")).otherwise(F.col("weight")).alias("weight"),
        *_PART, "more_x", "more_y", "is_heavy", "is_below", "is_centre",
        F.when(F.col("is_below"), F.col("node_path")).otherwise(F.col("part_path")).alias("new_path"),
        F.when(F.col("is_below"), F.col("_next")).otherwise(F.col("part_depth")).alias("new_depth"),
    )


def _sums_at_once(nodes: DataFrame) -> DataFrame:
    """Add up each component from its deepest nodes to its top."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, waiting = None, {}
        for batch in batches:
            rows = []
            for path, depth, parent, x, y, more_x, more_y, *own_part in batch.itertuples(index=False, name=None):
                if own_part != part:
                    part, waiting = own_part, {}
                below_x, below_y = waiting.pop((path, depth), (0, 0))
                x, y = x + below_x, y + below_y
                sum_x, sum_y = waiting.get((parent, depth - 1), (0, 0))
                waiting[parent, depth - 1] = sum_x + x, sum_y + y
                rows.append((path, depth, x + more_x, y + more_y))
            yield pd.DataFrame(rows, columns=["path", "depth", "x", "y"])

    parent = F.coalesce("parent_path", "path").alias("parent_path")
    rows = nodes.repartition(*_PART).sortWithinPartitions(*_PART, F.desc("depth"))
    return rows.select("path", "depth", parent, "x", "y", "more_x", "more_y", *_PART).mapInPandas(add, "path long, depth long, x long, y long")
