"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into blocks. A block keeps one list per dimension, sorted by
value. A query reads all lists from the end that suits the sign of its own
component, a stretch at a time, and scores every vector it meets. The values
reached in the lists bound what an unseen vector can score; once that bound is
below the k-th best score the query is done with the block. The best of each
block are merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm.tables import read_corpus

VECTORS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 4_000
_EXACT = float(1 << 53)


class SortedLists:
    """Integer vectors of one length with their per-dimension order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.floats = self.vectors.astype(np.float64)
        self.order = np.argsort(self.vectors.T, axis=1, kind="stable")  # one list per row
        self.values = np.take_along_axis(self.vectors.T, self.order, axis=1)
        self.largest = float(np.abs(self.values[:, [0, -1]]).max())

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products; in floating point only where that is exact."""
        if self.largest * float(np.abs(query).max()) * len(query) < _EXACT:
            return (self.floats[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def top(self, own_id: int, query: np.ndarray, k: int, stretch: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the ``k`` best other vectors, ties to the smaller id."""
        n = len(self.ids)
        down = query > 0
        seen = np.zeros(n, dtype=bool)
        best_rows, best_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth = 0
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(down)
        used = np.flatnonzero(query)  # a component of 0 adds nothing, whatever the vector holds
        while depth < n and not seen.all():
            until = min(depth + stretch, n) if len(used) else n
            before = seen.copy()
            if len(used):
                seen[self.order[falling, n - until : n - depth]] = True
                seen[self.order[rising, depth:until]] = True
            else:
                seen[:] = True  # all score 0
            new = np.flatnonzero(seen & ~before)
            depth, stretch = until, stretch * 2
            rows = np.concatenate([best_rows, new[self.ids[new] != own_id]])
            scores = np.concatenate([best_scores, self.scores(rows[len(best_rows) :], query)])
            keep = np.lexsort((self.ids[rows], -scores))[:k]
            best_rows, best_scores = rows[keep], scores[keep]
            if depth < n and len(keep) == k:
                next_values = np.where(down, self.values[:, n - depth - 1], self.values[:, depth])
                if sum(int(a) * int(b) for a, b in zip(next_values[used], query[used], strict=True)) < best_scores[-1]:
                    break
        return self.ids[best_rows], best_scores


def _usable(vector: Column) -> Column:
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: F.coalesce(bad(x), F.lit(True)))


def _one_of(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")


def _each_of(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best-scored vectors for each query.

    Both tables hold (vec_id, vector array<long>). A query isn't matched with
    vectors of its own id, nor with those of another length; scores must fit
    a 64-bit integer. Ties go to the smaller id. Fewer than ``k`` others give
    fewer rows, none gives no row. Rows with a null id, null vector or null component are left out; of rows
    with the same id, all are candidates, and a repeated query is answered once.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(whole).select("vec_id", "vector", F.size("vector").alias("width"))
    queries = queries.where(whole).dropDuplicates(["vec_id"]).select("vec_id", "vector", F.size("vector").alias("width"))
    blocks = max(1, -(-vectors.count() // VECTORS_PER_BLOCK))
    chunks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    items = vectors.withColumn("block", _one_of(blocks)).withColumn("chunk", _each_of(chunks))
    asked = queries.withColumn("chunk", _one_of(chunks)).withColumn("block", _each_of(blocks))

    def search(items: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(items) and len(asked):
            lists = SortedLists(items["vec_id"].to_numpy(), np.stack(items["vector"].to_numpy()).astype(np.int64))
            for query_id, query in zip(asked["vec_id"], asked["vector"], strict=True):
                ids, scores = lists.top(query_id, np.asarray(query, dtype=np.int64), k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["width", "block", "chunk"]
    best = items.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, in steps of 1/256 per component."""
    rows = read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding").where(_usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select("vec_id", steps.alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
