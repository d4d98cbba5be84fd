"""Exact top-k search by inner product with a uniform threshold, in three phases.

The score of a vector is a sum over slices of its dimensions. First each slice names its best
vectors, and the k-th best full score among them is a safe cutoff: the true k-th best is no lower.
Then each slice gives all vectors that reach its even share of the cutoff, since a vector below
that in every slice stays below the cutoff. The scores of those are resolved in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
SLICES = 4
#: Vectors, and queries, that meet in one group of a task.
VECTORS_PER_GROUP = 8192
QUERIES_PER_GROUP = 8192
#: Queries scored at once.
QUERIES_AT_ONCE = 256
#: Larger sums of products are not exact in floating point and take the slower integer product.
EXACT = 2 ** 53

FOUND = "query_id long, vec_id long, score long"


def codes(vectors: pd.Series, width: int) -> np.ndarray:
    """Whole numbers in floating point, missing dimensions as 0."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return np.floor(SCALE * out)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < EXACT:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def best(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, among: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of each query among the marked vectors, never the query's own row."""
    q, v = np.nonzero(among & (query_ids[:, None] != ids[None, :]))
    found = pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[v], "score": scores[q, v].astype(np.int64)})
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
    return found[found.groupby("query_id").cumcount() < k]


def search(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """One group: by the queries' cutoffs if they have any, else by the best of each slice."""
    width = max(map(len, [*queries["vector"], *vectors["vector"]]), default=0)
    all_queries, all_vectors = codes(queries["vector"], width), codes(vectors["vector"], width)
    ids = vectors["vec_id"].to_numpy()
    slices = np.array_split(np.arange(width), SLICES)
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        now = slice(first, first + QUERIES_AT_ONCE)
        query_ids = queries["vec_id"].to_numpy()[now]
        partial = [product(all_queries[now][:, s], all_vectors[:, s]) for s in slices]
        among = np.zeros((len(query_ids), len(ids)), bool)
        if "cutoff" in queries:
            # Fewer than k other vectors give no cutoff; then all are wanted.
            cutoff = queries["cutoff"].to_numpy(np.float64, na_value=-np.inf)[now]
            for scores in partial:
                among |= scores >= (cutoff / SLICES)[:, None]
        else:
            few = min(k + 1, len(ids))  # the query may be one of them
            for scores in partial:
                np.put_along_axis(among, np.argpartition(-scores, few - 1, axis=1)[:, :few], True, axis=1)
        yield best(query_ids, ids, sum(partial), among, k)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query among the other rows: query_id, rank from 1, vec_id, score.

    Both tables have vec_id and vector. A component x counts as floor(256 * x); the score is the
    inner product, a missing dimension counting as 0. Ties go to the smaller vec_id. Rows whose
    id or vector is null, or whose vector holds a null or a number that isn't finite, take no part.
    Queries of the same vec_id count once, with the smallest of their vectors.
    """
    def valid(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))

    vectors, queries = valid(vectors), valid(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    groups = 1 + vectors.count() // VECTORS_PER_GROUP
    blocks = 1 + queries.count() // QUERIES_PER_GROUP
    # Each group of vectors meets each block of queries once; ids spread equal vectors evenly.
    group, block = F.pmod(F.xxhash64("vec_id"), F.lit(groups)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    spread = vectors.withColumn("group", group).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def found(asked: DataFrame) -> DataFrame:
        asked = asked.withColumn("block", block).withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")))

        def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            if left.empty or right.empty:
                return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
            return pd.concat(search(left, right, k))

        return asked.groupBy("group", "block").cogroup(spread.groupBy("group", "block")).applyInPandas(run, FOUND)

    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    first = found(queries).withColumn("rank", F.row_number().over(order))
    cutoffs = first.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    return (found(queries.join(cutoffs, "vec_id", "left")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
