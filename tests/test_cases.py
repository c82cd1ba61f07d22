"""Hand-sized cases: each pins one behaviour on a few made-up rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from reelwise.operators import analytics as A
from reelwise.operators.factors import FactorModel, rmse_report
from reelwise.operators.topk import normalized, top_k_inner_product


def _catalog(spark):
    movies = spark.createDataFrame(
        [(1, "Lantern, The (1999)", "Drama|Comedy"), (2, 'Say "Hi", Bob (2001)', "Comedy"),
         (3, "Café Nord (2010)", "Drama"), (4, "Café Nord (2010)", "Horror")],
        "movie_id long, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (1, 2, 0.5), (2, 1, 5.0), (2, 3, 4.0), (3, 1, 3.0), (3, 9, 2.0)],
        "user_id long, movie_id long, rating double",
    ).withColumn("rated_at", F.lit(None).cast("timestamp"))
    links = spark.createDataFrame([(i, 1000 + i, 2000 + i) for i in (1, 2, 3, 4)], "movie_id long, ext_id long, meta_id long")
    return movies, ratings, links


def test_orphan_rating_leaves_the_join_and_shares(spark):
    movies, ratings, links = _catalog(spark)
    assert A.reviews(ratings, movies, links).count() == 5
    shares = {r.rating: r.share for r in A.rating_distribution(ratings, movies, links).collect()}
    assert shares == {4.0: 0.4, 0.5: 0.2, 3.0: 0.2, 5.0: 0.2}
    genres = {r.genre: (r.n, r.share) for r in A.genre_distribution(ratings, movies, links).collect()}
    assert genres == {"Drama": (4, 0.5), "Comedy": (4, 0.5)}


def test_minimum_support_is_inclusive(spark):
    movies, ratings, _ = _catalog(spark)
    rows = A.well_supported_movies(ratings, movies, min_support=3).collect()
    assert [(r.movie_id, r.n_ratings, r.avg_rating) for r in rows] == [(1, 3, 4.0)]


def test_rmse_counts_dropped_rows(spark):
    fm = FactorModel(
        spark.createDataFrame([(1, [1.0])], "user_id long, factors array<float>"),
        spark.createDataFrame([(10, [3.0]), (11, [5.0])], "movie_id long, factors array<float>"),
    )
    rows = spark.createDataFrame([(1, 10, 4.0), (1, 11, 2.0), (1, 12, 1.0)], "user_id long, movie_id long, rating double")
    r = rmse_report(rows, fm)
    assert math.isclose(r["rmse"], math.sqrt(5)) and (r["n_scored"], r["n_dropped"]) == (2, 1)
    none = rmse_report(rows.where("movie_id = 12"), fm)
    assert none["rmse"] is None and none["n_dropped"] == 1


def test_dot_and_cosine_rank_differently(spark):
    items = spark.createDataFrame([(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [2.0, 1.0])], "item long, vec array<double>")
    query = spark.createDataFrame([(0, [1.0, 0.0])], "q long, vec array<double>")
    dot = top_k_inner_product(query, items, 3, query_key="q", item_key="item").orderBy("rank").collect()
    assert [r.item for r in dot] == [2, 3, 1]

    def norm(df):
        return df.select(df.columns[0], normalized(F.col("vec")).alias("vec"))

    cos = top_k_inner_product(norm(query), norm(items), 3, query_key="q", item_key="item").orderBy("rank").collect()
    assert [r.item for r in cos] == [1, 3, 2]
    as_query = items.where("item = 1").withColumnRenamed("item", "q")
    excl = spark.createDataFrame([(1, 1)], "q long, item long")
    top2 = top_k_inner_product(as_query, items, 2, query_key="q", item_key="item", exclude=excl).orderBy("rank").collect()
    assert [r.item for r in top2] == [2, 3]
