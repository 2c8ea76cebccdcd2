"""Mix sources to target weights, with documents that may belong to several sources.

Documents are summed by the set of sources they belong to. A minimum-cost flow routes the
words of each set to the quotas of its sources, where every further repetition of a set
costs more than the last. Documents are then selected in a seeded order until they carry the
words that were routed."""

from __future__ import annotations

import json
from collections import defaultdict, deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.session import read_table

#: No document is taken more often than this.
MOST_COPIES = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
SEED = 20
Source = str | None


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: dict[Source, int], weights: dict[Source, float], copies: int = MOST_COPIES) -> dict[Source, float]:
    """Share the total size out by weight. A source gets at most ``copies`` times its size;
    what it can't take is shared among the others by weight, until none is above."""
    target, open_, left = {}, {s for s in sizes if sizes[s]}, float(sum(sizes.values()))
    while open_:
        rate = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if rate * weights[s] > copies * sizes[s]}
        for s in full or open_:
            target[s] = float(copies * sizes[s]) if full else rate * weights[s]
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return {s: target.get(s, 0.0) for s in sizes}


def route(sizes: dict[str, int], members: dict[str, list[Source]], quotas: dict[Source, float], copies: int = MOST_COPIES) -> dict[str, float]:
    """How many words to take from each set of sources so that quotas are met with the least
    repetition.

    The cost of a word is the number of times its set has been used before. Costs arise only
    where words enter, so the flow is cheapest if each repetition is used as far as it can
    meet a quota, directly or by moving what was routed before, ahead of the next one."""
    flow: dict[tuple[str, Source], float] = defaultdict(float)
    open_, taken = dict(quotas), dict.fromkeys(sizes, 0.0)
    users: dict[Source, set[str]] = defaultdict(set)
    for _ in range(copies):
        for start in sorted(sizes):
            supply = float(sizes[start])
            while supply > 1e-6 and (path := _way(start, members, users, open_)):
                moved = [(path[i + 1], path[i]) for i in range(1, len(path) - 1, 2)]
                amount = min(supply, open_[path[-1]], *(flow[back] for back in moved))
                for i in range(0, len(path), 2):
                    flow[path[i], path[i + 1]] += amount
                    users[path[i + 1]].add(path[i])
                for back in moved:
                    flow[back] -= amount
                    if flow[back] <= 1e-6:
                        users[back[1]].discard(back[0])
                open_[path[-1]] -= amount
                taken[start] += amount
                supply -= amount
    return taken


def _way(start: str, members: dict[str, list[Source]], users: dict[Source, set[str]], open_: dict[Source, float]) -> list:
    """The shortest way set, source, set, ... from ``start`` to a source with an open quota;
    it goes from a source back to sets that already use that source."""
    came, seen, queue = {start: None}, {}, deque([start])
    while queue:
        for source in members[key := queue.popleft()]:
            if source in seen:
                continue
            seen[source] = key
            if open_[source] > 1e-6:
                path = [source]
                while key is not None:
                    path += [key] if came[key] is None else [key, came[key]]
                    key = seen[came[key]] if came[key] is not None else None
                return path[::-1]
            for other in sorted(users[source] - came.keys()):
                came[other] = source
                queue.append(other)
    return []


def _small_table(spark: SparkSession, rows: list[tuple], **columns: pa.DataType) -> DataFrame:
    """``rows`` as a table. By way of Arrow, Spark reads them itself; from a plain list it would
    start Python workers on executors, which keep their memory while idle."""
    schema = pa.schema(columns.items())
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(columns, row, strict=True)) for row in rows], schema))


def mix(documents: DataFrame, quotas: dict[Source, float], copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """doc_id, size and copies (0 to ``copies``) for rows of doc_id, sources (array) and size,
    a table that keeps its rows when read again.

    In each set of sources every document is taken as often as the whole set is, and some
    once more: the first in a seeded order that fit. What is still missing is made up with
    further copies of at most two documents of each power of two in size. Places in that order come from the sums of shares
    of the documents, so a set that holds most of them is ordered by many tasks."""
    spark = documents.sparkSession
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", "size", F.to_json("sources").alias("set"), F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    rows = rows.withColumn("share", F.pmod("draw", F.lit(shares)))
    sums = rows.groupBy("set", "share").agg(F.sum("size").alias("words"))
    sizes = {r["set"]: r["words"] for r in sums.groupBy("set").agg(F.sum("words").alias("words")).collect() if r["words"]}
    taken = route(sizes, {s: json.loads(s) for s in sizes}, quotas, copies)
    whole = {s: int((taken[s] + 0.5) // sizes[s]) for s in sizes}
    rest = {s: max(0, int(taken[s] - whole[s] * sizes[s])) for s in sizes}
    plan = _small_table(spark, [(s, whole[s], rest[s]) for s in sizes], set=pa.string(), whole=pa.int32(), rest=pa.int64())
    earlier = Window.partitionBy("set").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("set", "share", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    own = Window.partitionBy("set", "share").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("size").over(own)).join(before, ["set", "share"]).join(plan, "set", "left")
    placed = placed.withColumn("upto", F.col("upto") + F.col("before")).drop("before", "share").checkpoint()
    fits = F.col("upto") <= F.col("rest")
    used = {r["set"]: r["n"] for r in placed.where(fits).groupBy("set").agg(F.max("upto").alias("n")).collect()}
    spare = placed.where((F.col("size") > 0) & (F.col("rest") > 0)).groupBy("set", fits.alias("in"), F.floor(F.log2("size")))
    added, found = [], spare.agg(F.min(F.struct("draw", "doc_id", "size")).alias("d")).collect()
    for name, inside, _, (_, doc_id, size) in sorted(found, key=lambda r: (r["in"], -r["d"]["size"], r["d"]["doc_id"])):
        if more := min(copies - whole[name] - inside, (rest[name] - used.get(name, 0)) // size):
            used[name] = used.get(name, 0) + more * size
            added.append((name, doc_id, more))
    more = _small_table(spark, added, set=pa.string(), doc_id=pa.int64(), more=pa.int32())
    chosen = placed.join(more, ["set", "doc_id"], "left")
    times = F.coalesce("whole", F.lit(0)) + F.coalesce(fits.cast("int"), F.lit(0)) + F.coalesce("more", F.lit(0))
    return chosen.select("doc_id", "size", times.alias("copies"))


def mix_by_source(documents: DataFrame) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every row with a doc_id, with
    each document in the one source of its source column and the weights above, the null
    source last. Repeated rows of a doc_id are taken equally often."""
    spark = documents.sparkSession
    sized = documents.where("doc_id is not null").select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = weighted_targets(sizes, {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)})
    rows = [(s, sizes[s], targets[s]) for s in ordered]
    named = _small_table(spark, rows, source=pa.string(), source_size=pa.int64(), target=pa.float64())
    chosen = mix(sized.withColumn("sources", F.array("source")), targets).groupBy("doc_id").agg(F.min("copies").alias("copies"))
    joined = sized.join(chosen, "doc_id").join(named.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    return joined.drop("_source")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mix_by_source(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
