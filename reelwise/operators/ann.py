"""Approximate nearest neighbours by cosine with an inverted-file index.

Vectors are normalised and clustered with Spark ML k-means into ``n_lists``
lists (about the square root of the row count). Every vector lives in the
list of its nearest centroid; every query probes its ``n_probe`` nearest
lists and is scored exactly against the vectors found there, so work per
query drops from all vectors to roughly ``n_probe / n_lists`` of them.

Lists are uneven, and one may hold a large share of all vectors, so each
list is cut into sub-blocks of at most ``block_rows`` vectors; a query that
probes a list is copied once per sub-block. Each (list, sub-block) cell is
one cogroup task scored with the same NumPy kernel as the exact search.
The centroid table sent to the probe step is ``n_lists x dim`` doubles, and
``n_lists`` is capped, so its size has a fixed bound.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.operators.topk import _cell_schema, _cell_scorer, normalized, top_k_inner_product
from reelwise.session import checkpointed

N_PROBE = 24


def _probe_lists(centroids: np.ndarray, n_probe: int):
    def probe(batches):
        for pdf in batches:
            vecs = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vec"]]) if len(pdf) else np.zeros((0, centroids.shape[1]))
            sims = vecs @ centroids.T
            order = np.argsort(-sims, axis=1, kind="stable")[:, :n_probe]
            yield pd.DataFrame({"key": pdf["key"].to_numpy(), "lists": [row.astype(np.int32) for row in order]})

    return probe


def approximate_cosine_neighbors(
    vectors: DataFrame,
    k: int = 10,
    *,
    key: str = "ext_id",
    vector: str = "features",
    n_lists: int | None = None,
    n_probe: int | None = None,
    block_rows: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """(key, rank, neighbor_key, score): k approximate nearest others by cosine per vector.

    Scores are exact cosines of the returned pairs; only the candidate set is
    approximate. ``n_lists`` defaults to the square root of the rows, and each
    query reads the ``n_probe`` nearest lists (default ``N_PROBE``), so its share of
    the table falls as the table grows; raise it for recall, lower it for
    speed. At most about ``block_rows`` vectors and as many queries meet in one group.
    """
    spark = vectors.sparkSession
    base = checkpointed(
        vectors.select(F.col(key).alias("key"), normalized(F.col(vector)).alias("vec")).where(F.col("vec").isNotNull())
    )
    n = base.count()
    out_schema = T.StructType([
        T.StructField(key, base.schema["key"].dataType),
        T.StructField("rank", T.IntegerType()),
        T.StructField(f"neighbor_{key}", base.schema["key"].dataType),
        T.StructField("score", T.DoubleType()),
    ])
    if n < 2:
        return spark.createDataFrame([], out_schema)
    lists = n_lists or max(1, int(round(math.sqrt(n))))
    probes = min(lists, n_probe or N_PROBE)
    model = KMeans(k=lists, seed=seed, maxIter=20, featuresCol="features", predictionCol="home").fit(
        base.select(array_to_vector("vec").alias("features"))
    )
    centroids = np.array([c for c in model.clusterCenters()], dtype=np.float64)
    norms = np.linalg.norm(centroids, axis=1, keepdims=True)
    centroids = centroids / np.where(norms > 0, norms, 1.0)
    lists = centroids.shape[0]

    probe_schema = T.StructType([
        T.StructField("key", base.schema["key"].dataType),
        T.StructField("lists", T.ArrayType(T.IntegerType())),
    ])
    probed = base.mapInPandas(_probe_lists(centroids, probes), probe_schema)
    home = probed.select("key", F.col("lists")[0].alias("list"))
    sizes = {r["list"]: r["n"] for r in home.groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()}
    asked = probed.select(F.explode("lists").alias("list")).groupBy("list").agg(F.count(F.lit(1)).alias("n")).collect()
    # One row per list: how many parts its vectors and its queries are cut into.
    subs = spark.createDataFrame(
        [(int(r["list"]), max(1, math.ceil(sizes.get(r["list"], 0) / block_rows)), math.ceil(r["n"] / block_rows))
         for r in asked],
        "list int, n_sub int, n_part int",
    )
    items = (
        base.join(home, "key")
        .join(F.broadcast(subs), "list")
        .select(
            "list",
            F.pmod(F.xxhash64("key"), F.col("n_sub")).cast("int").alias("sub"),
            F.explode(F.sequence(F.lit(0), F.col("n_part") - 1)).alias("part"),
            F.col("key").alias("_i"),
            F.col("vec").alias("_v"),
        )
    )
    queries = (
        base.join(probed, "key")
        .select("key", "vec", F.explode("lists").alias("list"))
        .join(F.broadcast(subs), "list")
        .select(
            "list",
            F.explode(F.sequence(F.lit(0), F.col("n_sub") - 1)).alias("sub"),
            F.pmod(F.xxhash64("key"), F.col("n_part")).cast("int").alias("part"),
            F.col("key").alias("_q"),
            F.col("vec").alias("_v"),
            F.array(F.col("key")).alias("_ex"),
        )
    )
    key_type = base.schema["key"].dataType
    cells = (
        queries.groupBy("list", "sub", "part")
        .cogroup(items.groupBy("list", "sub", "part"))
        .applyInPandas(_cell_scorer(k, None), _cell_schema(key_type, key_type))
    )
    w = Window.partitionBy("_q").orderBy(F.col("score").desc(), F.col("_i").asc())
    ranked = checkpointed(
        cells.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(F.col("_q").alias("key"), "rank", F.col("_i").alias("neighbor"), "score")
    )
    # A vector whose probed lists hold fewer than k others gets an exact search.
    want = min(k, n - 1)
    short = (
        base.select("key")
        .join(ranked.groupBy("key").agg(F.count(F.lit(1)).alias("got")), "key", "left")
        .where(F.coalesce(F.col("got"), F.lit(0)) < want)
        .select("key")
    )
    if want > 0 and short.count() > 0:
        exact = top_k_inner_product(
            base.join(short, "key", "left_semi"), base.select(F.col("key").alias("neighbor"), "vec"), k,
            query_key="key", item_key="neighbor", exclude=short.select("key", F.col("key").alias("neighbor")),
        )
        ranked = ranked.join(short, "key", "left_anti").unionByName(exact.select("key", "rank", "neighbor", "score"))
    return ranked.select(
        F.col("key").alias(key), "rank", F.col("neighbor").alias(f"neighbor_{key}"), "score"
    )
