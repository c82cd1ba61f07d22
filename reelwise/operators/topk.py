"""Exact top-k by inner product, as a blocked matrix product.

Scoring every query (a user, a searched poster) against every candidate
item is a dense matrix product. Rows are never paired one by one: queries
are hashed into ``bq`` blocks and items into ``bi`` blocks, each block is
copied to the cells of its row or column of the ``bq x bi`` grid, and each
cell is one cogroup task that multiplies its two small matrices with NumPy
and keeps only the k best items per query. A final ranking window per query
sees at most ``k * bi`` rows. Excluded pairs (already rated movies, the query
itself) travel with the query rows, split by item block, so a cell removes
them before ranking and no over-fetch is needed.

Block sizes bound each task's memory: a cell holds at most
``q_block_rows`` query vectors, ``i_block_rows`` item vectors and the
exclusions of its queries that fall in its item block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.session import checkpointed


def _cell_schema(q_type: T.DataType, i_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("_q", q_type),
        T.StructField("_i", i_type),
        T.StructField("score", T.DoubleType()),
        T.StructField("_by", T.DoubleType()),
    ])

# Work at most this many scores (float64) per NumPy product inside a cell.
_SCORES_PER_CHUNK = 1_000_000
_ITEMS_AT_ONCE = 2048


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors.values])


def _excluded_places(excluded: list, item_ids: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) of every excluded item that is in the block, ordered by place.

    ``item_ids`` ascend and ``place`` tells where each of them is scored.
    """
    rows = [r for r, ex in enumerate(excluded) if ex is not None and len(ex)]
    if not rows:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    ids = np.concatenate([np.asarray(excluded[r], dtype=item_ids.dtype) for r in rows])
    row = np.repeat(rows, [len(excluded[r]) for r in rows])
    at = np.minimum(np.searchsorted(item_ids, ids), len(item_ids) - 1)
    held = item_ids[at] == ids
    row, at = row[held], place[at[held]]
    order = np.argsort(at, kind="stable")
    return row[order], at[order]


def _first_k(found: list[np.ndarray], k: int | None) -> list[np.ndarray]:
    """Of (row, item, score, by) the ``k`` first per row: greatest ``by``, then smallest item."""
    order = np.lexsort((found[1], -found[3], found[0]))
    found = [x[order] for x in found]
    if k is None or not len(order):
        return found
    first = np.r_[True, np.diff(found[0]) != 0]
    starts = np.flatnonzero(first)
    return [x[np.arange(len(order)) - starts[np.cumsum(first) - 1] < k] for x in found]


def _search(queries: np.ndarray, excluded: list, items: np.ndarray, item_ids: np.ndarray, k: int | None, decimals: int | None):
    """(row, place in ``item_ids``, score, by) of the best items per row of ``queries``.

    Items are scored longest vector first. No product exceeds that of the two
    lengths, so a query is done once this can't reach its k-th best score.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        length, q_length = np.linalg.norm(items, axis=1), np.linalg.norm(queries, axis=1)
    finite = np.isfinite(length).all() and np.isfinite(q_length).all()
    longest = np.argsort(-np.nan_to_num(length, nan=np.inf), kind="stable")
    place = np.empty_like(longest)
    place[longest] = np.arange(len(longest))
    items, length = items[longest], length[longest]
    ex_row, ex_place = _excluded_places(excluded, item_ids, place)
    slack = 1e-9 if decimals is None else 10.0**-decimals
    limit = np.full(len(queries), -np.inf)
    best = [np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(0)]
    width = max(_ITEMS_AT_ONCE, k or 0)
    for left in range(0, len(items), width):
        with np.errstate(over="ignore", invalid="ignore"):
            reach = q_length * length[left]
            rows = np.flatnonzero(~(reach + slack * (1 + np.abs(reach)) < limit))
            if not len(rows):
                break
            scores = queries[rows] @ items[left : left + width].T
        if not finite:
            scores[~np.isfinite(scores)] = -np.inf
        a, b = np.searchsorted(ex_place, (left, left + width))
        at = np.minimum(np.searchsorted(rows, ex_row[a:b]), len(rows) - 1)
        asked = rows[at] == ex_row[a:b]
        scores[at[asked], ex_place[a:b][asked] - left] = -np.inf
        by = scores if decimals is None else np.round(scores, decimals)
        least = limit[rows]
        if k is not None and left == 0 and by.shape[1] > k:
            least = np.partition(by, by.shape[1] - k, axis=1)[:, by.shape[1] - k]
        r, c = np.divmod(np.flatnonzero(by >= least[:, None]), by.shape[1])
        held = by[r, c] > -np.inf
        r, c = r[held], c[held]
        if not len(r):
            continue
        new = [rows[r], longest[left + c], scores[r, c], by[r, c]]
        touched = np.zeros(len(queries), dtype=bool)
        touched[new[0]] = True
        touched = touched[best[0]]
        new = _first_k([np.concatenate((x[touched], y)) for x, y in zip(best, new, strict=True)], k)
        best = [np.concatenate((x[~touched], y)) for x, y in zip(best, new, strict=True)]
        if k is not None:
            row, start, held = np.unique(new[0], return_index=True, return_counts=True)
            full = held == k
            limit[row[full]] = new[3][start[full] + k - 1]
    return best


def _cell_scorer(k: int | None, decimals: int | None):
    def score_cell(qdf: pd.DataFrame, idf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or idf.empty:
            return pd.DataFrame({"_q": qdf["_q"].iloc[:0], "_i": idf["_i"].iloc[:0], "score": np.zeros(0), "_by": np.zeros(0)})
        idf = idf.sort_values("_i", kind="stable")
        item_ids = idf["_i"].to_numpy()
        items = _stack(idf["_v"])
        q_ids = qdf["_q"].to_numpy()
        queries = _stack(qdf["_v"])
        excluded = qdf["_ex"].tolist() if "_ex" in qdf.columns else [None] * len(q_ids)
        chunk = max(1, _SCORES_PER_CHUNK // min(len(items), max(_ITEMS_AT_ONCE, k or 0)))
        found = []
        for start in range(0, len(q_ids), chunk):
            part = slice(start, start + chunk)
            row, item, score, by = _search(queries[part], excluded[part], items, item_ids, k, decimals)
            found.append((q_ids[part][row], item_ids[item], score, by))
        columns = (np.concatenate(x) for x in zip(*found, strict=True))
        return pd.DataFrame(dict(zip(("_q", "_i", "score", "_by"), columns, strict=True)))

    return score_cell


def _blocks(n: int, block_rows: int, floor: int = 1) -> int:
    return max(floor, math.ceil(n / max(block_rows, 1)), 1)


def normalized(vec):
    """Vector divided by its Euclidean norm (null for a zero or null vector)."""
    v = vec.cast("array<double>")
    n = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(n > 0, F.transform(v, lambda x: x / n))


def top_k_inner_product(
    queries: DataFrame,
    items: DataFrame,
    k: int | None,
    *,
    query_key: str,
    item_key: str,
    vector: str = "vec",
    exclude: DataFrame | None = None,
    exclude_self: bool = False,
    q_block_rows: int = 32768,
    i_block_rows: int = 65536,
    min_cells: int | None = None,
    decimals: int | None = None,
) -> DataFrame:
    """Per query, the ``k`` items with the largest inner product (``k=None``: all).

    ``queries`` has ``query_key`` and ``vector``; ``items`` has ``item_key``
    and ``vector`` (same length). ``exclude`` holds ``(query_key, item_key)``
    pairs that must not be returned. Output: ``(query_key, rank, item_key,
    score)`` with rank 1.. by score descending, ties by item key ascending.
    With ``decimals``, scores that round to the same number count as ties.
    """
    spark = queries.sparkSession
    q = queries.select(F.col(query_key).alias("_q"), F.col(vector).cast("array<double>").alias("_v"))
    i = items.select(F.col(item_key).alias("_i"), F.col(vector).cast("array<double>").alias("_v"))
    q_type, i_type = q.schema["_q"].dataType, i.schema["_i"].dataType
    # Both sides are read twice (sizing, then scoring): store them once, which
    # also cuts their lineage before the wide cogroup.
    q, i = checkpointed(q), checkpointed(i)
    n_q, n_i = q.count(), i.count()
    parallel = min_cells or spark.sparkContext.defaultParallelism
    bi = _blocks(n_i, i_block_rows)
    bq = _blocks(n_q, q_block_rows, floor=min(math.ceil(parallel / bi), max(1, math.ceil(n_q / 256))))

    # Both sides' block numbers need the same type: equal numbers of different types are shuffled apart.
    q = q.withColumn("_qb", F.pmod(F.xxhash64("_q"), F.lit(bq)).cast("int")).withColumn(
        "_ib", F.explode(F.sequence(F.lit(0), F.lit(bi - 1)))
    )
    ex = None
    if exclude is not None:
        ex = exclude.select(F.col(query_key).cast(q_type).alias("_q"), F.col(item_key).cast(i_type).alias("_i"))
    if exclude_self:
        own = q.select("_q", F.col("_q").alias("_i")).distinct()
        ex = own if ex is None else ex.unionByName(own)
    if ex is not None:
        grouped = (
            ex.withColumn("_ib", F.pmod(F.xxhash64("_i"), F.lit(bi)).cast("int"))
            .groupBy("_q", "_ib")
            .agg(F.collect_set("_i").alias("_ex"))
        )
        q = q.join(grouped, ["_q", "_ib"], "left")
    else:
        q = q.withColumn("_ex", F.lit(None).cast(T.ArrayType(i_type)))
    i = i.withColumn("_ib", F.pmod(F.xxhash64("_i"), F.lit(bi)).cast("int")).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))
    )
    cells = (
        q.select("_qb", "_ib", "_q", "_v", "_ex")
        .groupBy("_qb", "_ib")
        .cogroup(i.select("_qb", "_ib", "_i", "_v").groupBy("_qb", "_ib"))
        .applyInPandas(_cell_scorer(k, decimals), schema=_cell_schema(q_type, i_type))
    )
    w = Window.partitionBy("_q").orderBy(F.col("_by").desc(), F.col("_i").asc())
    ranked = cells.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select(
        F.col("_q").alias(query_key), "rank", F.col("_i").alias(item_key), "score"
    )


def all_scores(
    queries: DataFrame, items: DataFrame, *, query_key: str, item_key: str, vector: str = "vec",
    q_block_rows: int = 8192, i_block_rows: int = 16384,
) -> DataFrame:
    """Every query with every item: (query_key, item_key, dot, cosine), cosine null for a zero vector.

    Tasks hold two blocks of vectors and hand their scores on in pieces, which
    are neither kept nor shuffled, however many there are.
    """
    q = checkpointed(queries.select(F.col(query_key).alias("_q"), F.col(vector).cast("array<double>").alias("_v")))
    i = checkpointed(items.select(F.col(item_key).alias("_i"), F.col(vector).cast("array<double>").alias("_v")))
    bi = _blocks(i.count(), i_block_rows)
    bq = _blocks(q.count(), q_block_rows, floor=math.ceil(q.sparkSession.sparkContext.defaultParallelism / bi))

    def block(key: str, n: int) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    def each(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = q.select(block("_q", bq).alias("_qb"), each(bi).alias("_ib"), "_q", "_v").unionByName(
        i.select(each(bq).alias("_qb"), block("_i", bi).alias("_ib"), "_i", "_v"), allowMissingColumns=True
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(batches)
        asked, offered = cell.filter(cell["_q"].is_valid()), cell.filter(cell["_i"].is_valid())
        if not asked.num_rows or not offered.num_rows:
            return
        q_ids, i_ids = asked["_q"].combine_chunks(), offered["_i"].combine_chunks()
        a, b = (np.vstack(side["_v"].to_pandas().to_numpy()) for side in (asked, offered))
        a_length, b_length = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
        few = max(1, _SCORES_PER_CHUNK // 4 // len(b))
        for start in range(0, len(a), few):
            dot = a[start : start + few] @ b.T
            lengths = np.outer(a_length[start : start + few], b_length)
            cosine = np.divide(dot, lengths, out=np.zeros_like(dot), where=lengths != 0)
            n = len(dot)
            yield pa.RecordBatch.from_arrays([
                q_ids.take(pa.array(np.repeat(np.arange(start, start + n), len(b)))),
                i_ids.take(pa.array(np.tile(np.arange(len(b)), n))),
                pa.array(dot.ravel()),
                pa.array(cosine.ravel(), mask=(lengths == 0).ravel()),
            ], names=[query_key, item_key, "dot", "cosine"])

    schema = T.StructType([
        T.StructField(query_key, q.schema["_q"].dataType), T.StructField(item_key, i.schema["_i"].dataType),
        T.StructField("dot", T.DoubleType()), T.StructField("cosine", T.DoubleType()),
    ])
    return rows.groupBy("_qb", "_ib").applyInArrow(score, schema)
