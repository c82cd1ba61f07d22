"""Recommendations that follow ratings as they arrive, against a saved model.

Nothing is retrained. A user's factors are the least-squares fit of their own
current ratings to the model's fixed movie factors, so a batch only concerns the
users in it. Their ratings, the movies they have seen and their lists lie in
tables bucketed by user: a batch reads and rewrites its users' buckets only. A
changed user is fitted anew from all their current ratings, so an older rating
leaves no trace and batch boundaries make no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelwise.functions.ratings import is_valid_rating, newest_first_key
from reelwise.operators.analytics import movie_rating_stats
from reelwise.operators.buckets import BucketTable
from reelwise.operators.factors import FactorModel, least_squares_factors, saved_factors
from reelwise.operators.recommend import recommend, seen_pairs, supported_candidates
from reelwise.operators.stored import fingerprint
from reelwise.plans.common import tables
from reelwise.plans.recommend import CURRENT_RUN
from reelwise.session import checkpointed, job_path
from reelwise.sources.tables import table_path
from reelwise.streaming.ratings import follow, rating_stream

PAIRS = T.StructType().add("user_id", "long").add("movie_id", "long")
RATINGS = T.StructType([*PAIRS.fields]).add("rating", "double").add("rated_at", "timestamp")
LISTS = (
    T.StructType().add("user_id", "long").add("rank", "integer").add("movie_id", "long").add("title", "string")
    .add("prediction", "double").add("n_ratings", "long")
)


def newest_usable(rows: DataFrame) -> DataFrame:
    """One row per user and movie: the newest rating on the half-star grid, or nulls if there is none."""
    key = newest_first_key(F.col("rating").alias("r"), F.struct("rating", "rated_at").alias("row"))
    usable = F.when(is_valid_rating(F.col("movie_id"), F.col("rating")), key)
    best = rows.groupBy("user_id", "movie_id").agg(F.max(usable).alias("_best"))
    return best.select("user_id", "movie_id", "_best.row.rating", "_best.row.rated_at")


def stream_recommend_profiles(
    spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None,
    model_run: str = CURRENT_RUN, k: int = 25, min_support: int = 25, reg: float = 0.25, rank: int = 8,
) -> DataFrame:
    """The current k best unseen, well-supported movies of every profile user the saved model can fit.

    Run it again to take in ratings that arrived since. The state is kept per
    content of the fixed tables (model, base ratings, catalog): when one of them
    is replaced, the next run starts over with all profile ratings.
    """
    factors, base, movies = tables(spark, data_dir, "model_factors", "movie_ratings", "movies")
    fixed = fingerprint(spark, *(table_path(data_dir, t) for t in ("model_factors", "movie_ratings", "movies")))
    home = root or job_path(spark, "stream_recommend_profiles", table_path(data_dir, "profile_ratings"))
    home = f"{home}/{fixed}-{model_run}-{k}-{min_support}-{reg}"
    ratings = BucketTable(spark, f"{home}/ratings", "user_id", RATINGS)
    lists = BucketTable(spark, f"{home}/lists", "user_id", LISTS)
    watched = BucketTable(spark, f"{home}/watched", "user_id", PAIRS)
    if watched.version() is None:
        watched.replace(seen_pairs(base).distinct())
    items = checkpointed(saved_factors(factors, model_run).item_factors)
    stats = movie_rating_stats(base)
    offered = checkpointed(
        supported_candidates(movies, stats, min_support).join(stats, "movie_id").join(movies.select("movie_id", "title"), "movie_id")
        .select("movie_id", "title", "n_ratings")
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        changes = checkpointed(newest_usable(batch))
        touched = ratings.update(changes, lambda old, new: newest_usable(old.unionByName(new)), batch_id)
        users = changes.select("user_id").distinct()
        theirs = ratings.read(touched).join(users, "user_id", "left_semi")
        known = theirs.where("rating IS NOT NULL").join(items.withColumnRenamed("factors", "y"), "movie_id")
        model = FactorModel(least_squares_factors(known, "user_id", rank, reg), items)
        seen = seen_pairs(theirs, watched.read(touched).join(users, "user_id", "left_semi"))
        best = recommend(model, users, offered, seen, k, decimals=9).join(offered, "movie_id").select(*LISTS.names)
        others = lists.read(touched, batch_id).join(users, "user_id", "left_anti")
        lists.replace(others.unionByName(best), touched, batch_id)

    stream = rating_stream(spark, table_path(data_dir, "profile_ratings"), "profile_ratings", max_files_per_trigger)
    follow(stream.where("movie_id IS NOT NULL").writeStream.foreachBatch(refresh), f"{home}/checkpoint")
    return lists.read()
