"""Ratings analytics over the catalog join.

The rating table is by far the largest input and one movie may hold a large
share of it, so every aggregate below is computed on the ratings first
(partial aggregation before the shuffle) and only the per-movie results
meet the catalog. Join multiplicities are carried as counts, so results equal
those of the row-level inner join even if a catalog key were repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.functions.ratings import on_half_star_grid, valid_ratings
from reelwise.functions.text import split_genres


def catalog_multiplicity(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(movie_id, mult): how many review rows one rating of the movie yields."""
    m = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_m"))
    k = links.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_k"))
    return m.join(k, "movie_id").select("movie_id", (F.col("_m") * F.col("_k")).alias("mult"))


def reviews(ratings: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """The wide review rows: valid ratings joined to the catalog and its links.

    The catalog side is put together first, so ratings meet it in one join whose
    hot movies Spark can split.
    """
    return (
        valid_ratings(ratings)
        .join(movies.join(links, "movie_id"), "movie_id")
        .select("user_id", "movie_id", "rating", "rated_at", "title", "genres", "ext_id", "meta_id")
    )


def _share_and_order(counts: DataFrame, key: str, ascending: bool) -> DataFrame:
    """Add share of the total and a 1-based order to a small aggregated table.

    ``counts`` holds one row per distinct rating value or genre token, so the
    single window partition here is bounded by that vocabulary, not the data.
    """
    everything = Window.partitionBy()
    n_order = F.col("n").asc() if ascending else F.col("n").desc()
    return counts.select(
        key,
        "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(n_order, F.col(key).asc())).cast("int").alias("ord"),
    )


def rating_distribution(ratings: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Count and share of each rating value over the reviews, rarest first."""
    per_movie = valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    joined = per_movie.join(catalog_multiplicity(movies, links), "movie_id")
    counts = joined.groupBy("rating").agg(F.sum(F.col("c") * F.col("mult")).alias("n"))
    return _share_and_order(counts, "rating", ascending=True).orderBy("ord")


def genre_distribution(ratings: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """Genre counts over the reviews: each review counts once per genre of its movie."""
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    link_count = links.groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"))
    weighted = (
        per_movie.join(movies.select("movie_id", "genres"), "movie_id")
        .join(link_count, "movie_id")
        .select(F.explode(split_genres(F.col("genres"))).alias("genre"), (F.col("c") * F.col("k")).alias("w"))
    )
    counts = weighted.groupBy("genre").agg(F.sum("w").alias("n"))
    return _share_and_order(counts, "genre", ascending=False).orderBy("ord")


def catalog_genre_distribution(movies: DataFrame) -> DataFrame:
    """Genre counts per catalog movie, commonest first."""
    counts = (
        movies.select(F.explode(split_genres(F.col("genres"))).alias("genre"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _share_and_order(counts, "genre", ascending=False).orderBy("ord")


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """(movie_id, n_ratings, avg_rating) over valid rows; catalog not required."""
    return valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def well_supported_movies(ratings: DataFrame, movies: DataFrame, min_support: int = 25) -> DataFrame:
    """Catalog movies with at least ``min_support`` valid ratings (the bound is inclusive)."""
    stats = movie_rating_stats(ratings).where(F.col("n_ratings") >= min_support)
    return movies.select("movie_id", "title").join(stats, "movie_id").select(
        "movie_id", "title", "n_ratings", "avg_rating"
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id missing from the catalog: all its rows and distinct users."""
    missing = ratings.where(F.col("movie_id").isNotNull()).join(movies.select("movie_id"), "movie_id", "left_anti")
    per_user = missing.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_user.groupBy("movie_id").agg(
        F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_users")
    )


def table_counts(ratings: DataFrame, movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row of headline sizes from a single pass over the ratings.

    Per-movie counts of all and of valid rows are aggregated first; the
    catalog join then only sees one row per movie.
    """
    valid = F.col("movie_id").isNotNull() & on_half_star_grid(F.col("rating"))
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid")
    )
    joined = per_movie.join(catalog_multiplicity(movies, links), "movie_id", "left")
    sizes = joined.agg(
        F.sum("rows").alias("n_rating_rows"),
        F.sum("valid").alias("n_valid"),
        F.sum(F.col("valid") * F.coalesce(F.col("mult"), F.lit(0))).alias("n_reviews"),
    )
    n_movies = movies.agg(F.count(F.lit(1)).alias("n_movies"))
    cols = ["n_movies", "n_rating_rows", "n_valid", "n_reviews"]
    # two one-row aggregates become one row through a union and a max, not a join
    stacked = n_movies.unionByName(sizes, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in cols])


def duplicate_external_ids(links: DataFrame) -> DataFrame:
    """External ids shared by two or more link rows, with their movie ids ascending."""
    return (
        links.groupBy("ext_id")
        .agg(F.count(F.lit(1)).alias("n_movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_movies") >= 2)
    )
