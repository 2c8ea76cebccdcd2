"""Format reply trees as conversations, one for each chosen path from a root to a leaf.

Paths are enumerated by self-joins that double their reach each time, so a conversation of n
turns takes about log n of them. The template marks every turn and escapes its control
strings inside texts, so a formatted conversation can be read back exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<s>", "</s>"
#: One more backslash after the bracket takes a control string its meaning; reading removes it.
_CONTROL = r"(/?(?:s>|INST\]))"
_ESCAPE, _ESCAPED = (r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3"), (r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def escaped(text: Column) -> Column:
    """``text`` without any working control string."""
    return F.regexp_replace(text, *_ESCAPE)


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, *_ESCAPED)


def leaf_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages on the best paths of reply trees: leaf, node and depth, how far the node
    lies above the leaf.

    ``messages`` has tree, node (unique), parent (null for a root) and score, and keeps its
    rows when read again. A path's score is the sum of its messages' scores. Each tree gives
    its ``branches`` best leaves, ties going to the smaller node; null gives all. Messages
    whose parent is missing count as roots, and those on a ring have no path."""
    parents = messages.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    up = messages.join(parents, "parent", "left").select(
        "tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total")
    )
    leaves = up.select("node").join(up.select(F.col("up").alias("node")), "node", "left_anti")
    steps, reach = [up.checkpoint()], 1
    size = messages.count()
    while reach < size and not steps[-1].where("up is not null").isEmpty():
        far = steps[-1].select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        # Paths that have reached their root stay as they are: joined, they would all meet in one task.
        joined = steps[-1].where("up is not null").join(far, "up", "left")
        longer = joined.select("tree", "node", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))
        steps.append(longer.union(steps[-1].where("up is null")).checkpoint())
        reach *= 2
    best = Window.partitionBy("tree").orderBy(F.desc("total"), "node")
    chosen = steps[-1].where("up is null").join(leaves, "node")
    if branches is not None:
        chosen = chosen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    paths = chosen.select(F.col("node").alias("leaf"), "node", F.lit(0).alias("depth"))
    for k, step in reversed(list(enumerate(steps[:-1]))):
        here, above = F.struct("node", "depth"), F.struct(F.col("up").alias("node"), (F.col("depth") + F.lit(1 << k)).alias("depth"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        paths = paths.join(step.select("node", "up"), "node").select("leaf", F.inline(both))
    return paths


def formatted_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """tree, leaf, formatted and loss of every chosen path. loss lists where the assistant's
    texts lie in formatted: start (from 0) and length, in code points. Null texts and roles
    count as empty. ``messages`` has role and text besides the columns of ``leaf_paths``."""
    role, text = F.coalesce("role", F.lit("")), escaped(F.coalesce("text", F.lit("")))
    mark = F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))
    turns = leaf_paths(messages, branches).join(messages.select("tree", "node", "role", "text"), "node")
    turns = turns.select("tree", "leaf", (-F.col("depth")).alias("at"), (role == "assistant").alias("learn"), mark.alias("mark"), text.alias("text"))
    upto = Window.partitionBy("tree", "leaf").orderBy("at")
    end = F.sum(F.length("mark") + F.length("text") + len(TURN_END)).over(upto) - len(TURN_END)
    turn = F.struct("at", F.concat("mark", "text", F.lit(TURN_END)).alias("piece"), "learn", (F.col("end") - F.length("text")).alias("start"), F.length("text").alias("length"))
    paths = turns.withColumn("end", end).groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return paths.select("tree", "leaf", F.array_join("turns.piece", "").alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda p: p != "")
    part = lambda p, n: F.regexp_extract(p, r"(?s)^<s>([^\n]*)\n(.*)$", n)
    return F.transform(pieces, lambda p: F.struct(F.url_decode(part(p, 1)).alias("role"), unescaped(part(p, 2)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(loss, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Reply-tree messages from rows of conv_id, turn, role and text: each row answers the one
    before it. Rows with equal turns follow each other by role and text; a null turn comes
    first."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.where("conv_id is not null").withColumn("nth", F.row_number().over(order))
    node = lambda nth: F.struct("conv_id", nth.alias("nth"))
    parent = F.when(F.col("nth") > 1, node(F.col("nth") - 1))
    return rows.select(F.col("conv_id").alias("tree"), node(F.col("nth")).alias("node"), parent.alias("parent"), F.lit(0.0).alias("score"), "role", "text")
