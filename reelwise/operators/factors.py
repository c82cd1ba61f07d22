"""Matrix-factorisation models: Spark ML ALS fits and least-squares solves.

Training uses ``pyspark.ml.recommendation.ALS`` (explicit feedback,
regularisation scaled by each user's and movie's row count). Its ids must be
32-bit ints, while ours are 64-bit, so ids go through dense indexes on the
way in and come back unchanged on the way out.

Fold-in and extra sweeps against fixed factors solve, per entity,
``(sum y y^T + reg * n * I) x = sum r y``. The sums are plain grouped
aggregates (partial aggregation on the map side, so an entity with a huge
share of the rows never lands in one task) and the small ``rank x rank``
systems are solved in batches with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.functions.vectors import dot
from reelwise.operators.indexing import INT32_MAX, dense_index


@dataclass
class FactorModel:
    """User and item factors keyed by the original 64-bit ids."""

    user_factors: DataFrame  # user_id, factors array<float>
    item_factors: DataFrame  # movie_id, factors array<float>
    model: ALSModel | None = None
    rank: int = 8

    def as_table(self) -> DataFrame:
        """(kind, entity_id, factors) rows, kind 'user' or 'item'."""
        users = self.user_factors.select(F.lit("user").alias("kind"), F.col("user_id").alias("entity_id"), "factors")
        items = self.item_factors.select(F.lit("item").alias("kind"), F.col("movie_id").alias("entity_id"), "factors")
        return users.unionByName(items)


def fit_als(
    ratings: DataFrame,
    rank: int = 8,
    max_iter: int = 10,
    reg: float = 0.25,
    seed: int = 5,
    nonnegative: bool = False,
    num_blocks: int = 16,
    item_blocks: int = 8,
    checkpoint_interval: int = 3,
) -> FactorModel:
    """Fit explicit ALS on ``(user_id, movie_id, rating)`` rows (64-bit ids).

    The factors depend slightly on ``num_blocks``, so it doesn't follow the
    cluster: raise it for many more ratings than a few hundred million.
    Each iteration sends a user's factors to every item block that holds one
    of their movies, which is most of what a fit shuffles; so there are fewer
    ``item_blocks``. Every ``checkpoint_interval`` iterations the (small) item
    factors are stored, and the shuffle files up to there deleted.
    """
    users = dense_index(ratings, "user_id", "u")
    items = dense_index(ratings, "movie_id", "i")
    train = (
        ratings.join(users, "user_id")
        .join(items, "movie_id")
        .select(F.col("u").cast("int"), F.col("i").cast("int"), F.col("rating").cast("float"))
    )
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        seed=seed,
        nonnegative=nonnegative,
        implicitPrefs=False,
        userCol="u",
        itemCol="i",
        ratingCol="rating",
        coldStartStrategy="drop",
        checkpointInterval=checkpoint_interval,
    )
    als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(item_blocks)
    n_users = users.count()
    n_items = items.count()
    if max(n_users, n_items) > INT32_MAX:
        raise ValueError("too many distinct ids for 32-bit factorisation indexes")
    model = als.fit(train)
    uf = model.userFactors.join(users, F.col("id") == F.col("u")).select(
        "user_id", F.col("features").alias("factors")
    )
    itf = model.itemFactors.join(items, F.col("id") == F.col("i")).select(
        "movie_id", F.col("features").alias("factors")
    )
    return FactorModel(uf, itf, model, rank)


def saved_factors(model_factors: DataFrame, run_id: str) -> FactorModel:
    """Factors of one stored run, keyed by user_id and movie_id."""
    run = model_factors.where(F.col("run_id") == run_id)
    uf = run.where(F.col("kind") == "user").select(F.col("entity_id").alias("user_id"), "factors")
    itf = run.where(F.col("kind") == "item").select(F.col("entity_id").alias("movie_id"), "factors")
    return FactorModel(uf, itf)


def score_rows(rows: DataFrame, fm: FactorModel) -> DataFrame:
    """Rows whose user and movie both have factors, with ``prediction`` (dot in double)."""
    u = fm.user_factors.select("user_id", F.col("factors").alias("_uf"))
    i = fm.item_factors.select("movie_id", F.col("factors").alias("_if"))
    return rows.join(u, "user_id").join(i, "movie_id").withColumn(
        "prediction", dot(F.col("_uf"), F.col("_if"))
    ).drop("_uf", "_if")


def rmse_report(rows: DataFrame, fm: FactorModel, train_mean: float | None = None) -> dict:
    """RMSE over rows the model can score, with scored and dropped counts.

    Each row occurrence is scored once. ``baseline_rmse`` is the RMSE of
    predicting ``train_mean`` on the same scored rows.
    """
    total = rows.count()
    scored = score_rows(rows, fm)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    ]
    if train_mean is not None:
        aggs.append(F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(train_mean), 2))).alias("base"))
    r = scored.agg(*aggs).first()
    out = {"rmse": r["rmse"], "n_scored": int(r["n"]), "n_dropped": int(total - r["n"])}
    if train_mean is not None:
        out["baseline_rmse"] = r["base"]
    return out


# ----------------------------------------------------------------- least squares
def _pairs(rank: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(rank) for b in range(a, rank)]


def normal_equations(rows: DataFrame, key: str, rank: int) -> DataFrame:
    """Per ``key``: upper triangle of sum y y^T, sum r y, and the row count.

    ``rows`` has ``key``, ``y`` (the other side's factors) and ``rating``.
    """
    y = F.col("y")
    aggs = [F.sum(y[a] * y[b]).alias(f"a_{a}_{b}") for a, b in _pairs(rank)]
    aggs += [F.sum(F.col("rating") * y[a]).alias(f"b_{a}") for a in range(rank)]
    aggs.append(F.count(F.lit(1)).alias("n"))
    return rows.select(key, F.col("y").cast("array<double>").alias("y"), "rating").groupBy(key).agg(*aggs)


def solve_normal_equations(sums: DataFrame, key: str, rank: int, reg: float) -> DataFrame:
    """x = (A + reg * n * I)^-1 b per row of :func:`normal_equations`, batched in NumPy."""
    pairs = _pairs(rank)
    schema = T.StructType([
        T.StructField(key, T.LongType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ])

    def solve(batches):
        for pdf in batches:
            m = len(pdf)
            if m == 0:
                continue
            a = np.zeros((m, rank, rank))
            for p, q in pairs:
                col = pdf[f"a_{p}_{q}"].to_numpy(dtype=np.float64)
                a[:, p, q] = col
                a[:, q, p] = col
            n = pdf["n"].to_numpy(dtype=np.float64)
            a += reg * n[:, None, None] * np.eye(rank)[None, :, :]
            b = np.stack([pdf[f"b_{p}"].to_numpy(dtype=np.float64) for p in range(rank)], axis=1)
            x = np.linalg.solve(a, b[:, :, None])[:, :, 0]
            yield pd.DataFrame({key: pdf[key].to_numpy(dtype=np.int64), "factors": list(x), "n": pdf["n"].to_numpy(dtype=np.int64)})

    return sums.mapInPandas(solve, schema)


def least_squares_factors(rows: DataFrame, key: str, rank: int, reg: float) -> DataFrame:
    """Regularised least-squares factors per ``key`` against fixed ``y`` factors."""
    return solve_normal_equations(normal_equations(rows, key, rank), key, rank, reg)
