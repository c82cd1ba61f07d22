"""Best catalog match per free-text query by shared words, as blocked scoring.

Joining query words to movie words on the word would pair every query that
holds a common word (say "the") with every movie holding it, inside one
shuffle partition. Instead queries and movies are hashed into blocks, each
block pair meets in one cogroup task, and the task counts shared words for
its queries with posting lists of its own movies (NumPy ``bincount``), then
keeps only each query's best movie. Memory per task is bounded by the block
sizes; only one row per query and block leaves a task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CELL = T.StructType([
    T.StructField("query", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("shared", T.IntegerType()),
    T.StructField("n_name", T.IntegerType()),
])


def _best_in_cell(qdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
    empty = pd.DataFrame({"query": pd.Series([], dtype=object), "movie_id": pd.Series([], dtype="int64"),
                          "shared": pd.Series([], dtype="int32"), "n_name": pd.Series([], dtype="int32")})
    if qdf.empty or mdf.empty:
        return empty
    movie_ids = mdf["movie_id"].to_numpy(dtype=np.int64)
    n_name = mdf["n_name"].to_numpy(dtype=np.int64)
    postings: dict[str, list[int]] = {}
    for row, toks in enumerate(mdf["toks"]):
        for t in toks:
            postings.setdefault(t, []).append(row)
    arrays = {t: np.asarray(rows, dtype=np.int64) for t, rows in postings.items()}
    out_q, out_m, out_s, out_n = [], [], [], []
    for query, toks in zip(qdf["query"], qdf["toks"]):
        hits = [arrays[t] for t in toks if t in arrays]
        if not hits:
            continue
        counts = np.bincount(np.concatenate(hits), minlength=len(movie_ids))
        top = counts.max()
        rows = np.flatnonzero(counts == top)
        best = rows[np.lexsort((movie_ids[rows], n_name[rows]))[0]]
        out_q.append(query)
        out_m.append(movie_ids[best])
        out_s.append(int(top))
        out_n.append(int(n_name[best]))
    if not out_q:
        return empty
    return pd.DataFrame({"query": out_q, "movie_id": np.asarray(out_m, dtype=np.int64),
                         "shared": np.asarray(out_s, dtype=np.int32), "n_name": np.asarray(out_n, dtype=np.int32)})


def best_word_match(
    queries: DataFrame,
    movies: DataFrame,
    *,
    q_block_rows: int = 4096,
    m_block_rows: int = 50_000,
) -> DataFrame:
    """(query, movie_id, shared) for queries with at least one shared word.

    ``queries`` has ``query`` and ``toks`` (distinct words); ``movies`` has
    ``movie_id`` and ``toks``. The best movie shares the most words; ties go
    to fewer distinct name words, then the smaller id.
    """
    spark = queries.sparkSession
    n_q, n_m = queries.count(), movies.count()
    bm = max(1, math.ceil(n_m / m_block_rows))
    parallel = spark.sparkContext.defaultParallelism
    bq = max(1, math.ceil(n_q / q_block_rows), min(math.ceil(parallel / bm), max(1, math.ceil(n_q / 64))))
    q = queries.select("query", "toks").withColumn("_qb", F.pmod(F.xxhash64("query"), F.lit(bq)).cast("int")).withColumn(
        "_mb", F.explode(F.sequence(F.lit(0), F.lit(bm - 1)))
    )
    m = movies.select("movie_id", "toks", F.size("toks").alias("n_name")).withColumn(
        "_mb", F.pmod(F.xxhash64("movie_id"), F.lit(bm)).cast("int")
    ).withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))
    cells = (
        q.groupBy("_qb", "_mb")
        .cogroup(m.groupBy("_qb", "_mb"))
        .applyInPandas(_best_in_cell, _CELL)
    )
    key = F.struct(F.col("shared"), (-F.col("n_name")).alias("neg_n"), (-F.col("movie_id")).alias("neg_id"))
    return cells.groupBy("query").agg(F.max(key).alias("b")).select(
        "query", (-F.col("b.neg_id")).alias("movie_id"), F.col("b.shared").cast("int").alias("shared")
    )
