"""Exact search for the vectors with the largest inner products.

Vectors are laid out by dimension and searched block by block: after each block of
dimensions, the lengths of what is left of two vectors bound their final product, and
vectors that can't reach any query's best ones are compacted away."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.session import read_table

RESULTS = 20
QUERY_EVERY = 20
#: Dimensions added between two prunings, and queries that share a compacted block.
DIMENSIONS_AT_ONCE = 16
QUERIES_AT_ONCE = 32
#: Most vectors and queries that one task holds at a time.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
_FOUND = "query_id long, vec_id long, score double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as columns, one row for each dimension; short ones end in zeros."""
    out = np.zeros((max(map(len, vectors), default=0), len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def _left(by_dimension: np.ndarray) -> np.ndarray:
    """For each dimension, the length of what follows it, rounded up a little."""
    squares = np.cumsum(by_dimension[::-1] ** 2, axis=0)[::-1]
    return np.sqrt(np.vstack([squares, np.zeros(by_dimension.shape[1])])) * (1 + 1e-9)


def best_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, results: int = RESULTS) -> pd.DataFrame:
    """The best ``results`` of ``vectors`` for each query (both vec_id, vector), its own row
    left out and ties going to the smaller id."""
    wanted, all_ = _matrix(queries["vector"]), _matrix(vectors["vector"])
    size = max(len(wanted), len(all_))
    wanted, all_ = (np.pad(m, ((0, size - len(m)), (0, 0))) for m in (wanted, all_))
    order = np.argsort(-(all_**2).sum(axis=1), kind="stable")
    wanted, all_ = wanted[order], all_[order]
    ids, query_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    left_wanted, left_all, found = _left(wanted), _left(all_), []
    for at in range(0, len(query_ids), QUERIES_AT_ONCE):
        some = slice(at, at + QUERIES_AT_ONCE)
        own = query_ids[some]
        kept, score = np.arange(len(ids)), np.where(own[:, None] == ids, -np.inf, 0.0)
        for d in range(0, size, DIMENSIONS_AT_ONCE):
            end = min(d + DIMENSIONS_AT_ONCE, size)
            score += wanted[d:end, some].T @ all_[d:end, kept]
            if len(kept) > results:
                slack = np.outer(left_wanted[end, some], left_all[end, kept])
                least = np.partition(score - slack, -results, axis=1)[:, [-results]]
                alive = (score + slack >= least).any(axis=0)
                kept, score = kept[alive], score[:, alive]
        if len(kept) > results:
            reach = np.partition(score, -results, axis=1)[:, [-results]]
        else:
            reach = np.full((len(own), 1), -np.inf)
        row, column = np.nonzero((score >= reach) & (score > -np.inf))
        hits = pd.DataFrame({"query_id": own[row], "vec_id": ids[kept[column]], "score": score[row, column]})
        hits = hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        found.append(hits.groupby("query_id").head(results))
    return pd.concat(found)


def search(queries: DataFrame, vectors: DataFrame, results: int = RESULTS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``results`` vectors with the largest
    inner product for each query; all, if there are fewer.

    Both tables have vec_id (unique) and vector, an array of whole doubles without nulls;
    products below 2^53 are exact. Queries and vectors are dealt into blocks by a hash, and
    each pair of blocks is one task's work, so no task holds all of either."""
    spark = vectors.sparkSession
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(min(least, vectors.count() // 1024 + 1), vectors.count() // BLOCK_VECTORS + 1)
    groups = queries.count() // BLOCK_QUERIES + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", block(groups).alias("queries"), every(parts).alias("part"))
    right = vectors.select("vec_id", "vector", block(parts).alias("part"), every(groups).alias("queries"))

    def best(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_in_block(some, others, results)

    keys = ["queries", "part"]
    hits = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(best, _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = hits.withColumn("rank", rank).where(F.col("rank") <= results)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def whole_steps(vector: Column, steps: int = 64) -> Column:
    """Each component times ``steps``, rounded down; null if any is null or not finite."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, scaled)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, by inner product."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select("vec_id", whole_steps(F.col("embedding")).alias("vector")).where("vector is not null")
    return search(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
