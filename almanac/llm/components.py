"""Connected components of a graph of any size and shape, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """From ``links`` (a long, b long; repeats and loops allowed) to one row for each linked
    node: node and root, where the nodes of a component share one root among them.

    In each round every node merges into the first of its neighbours and itself, in an order
    that changes with the round. That shrinks chains as well as stars, so the rounds grow
    with the logarithm of the nodes. A node with very many links only meets partial minima.
    Each round is written to the checkpoint folder."""
    steps: list[DataFrame] = []
    left = _distinct(links.select("a", "b")).checkpoint()
    while not left.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(steps)), node), node.alias("node"))
        ends = left.union(left.select("b", "a"))
        first = F.least(F.min(order(F.col("b"))), order(F.col("a")))
        step = ends.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.col("first.node").alias("root"))
        step = step.checkpoint()
        left = left.join(step.toDF("a", "new_a"), "a").join(step.toDF("b", "new_b"), "b")
        left = _distinct(left.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))).checkpoint()
        steps.append(step)
    if not steps:
        return left.toDF("node", "root")
    roots = steps[0]
    for step in steps[1:]:
        moved = step.toDF("root", "next")
        roots = roots.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
