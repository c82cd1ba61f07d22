"""Recommendation jobs: refit-and-recommend, batch top-N from a saved model, scoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.ids import pad_ext_id
from reelwise.functions.ratings import on_half_star_grid, valid_ratings
from reelwise.functions.text import split_genres
from reelwise.operators import ingest as I
from reelwise.operators.analytics import movie_rating_stats
from reelwise.operators.factors import (
    FactorModel,
    least_squares_factors,
    saved_factors,
    score_rows,
)
from reelwise.operators.recommend import (
    recommend,
    seen_pairs,
    supported_candidates,
    with_titles_and_support,
)
from reelwise.operators.stored import fingerprint
from reelwise.plans.catalog import watched_titles_of
from reelwise.plans.common import VALID_RATINGS_CTE, tables
from reelwise.plans.ingest import draw_profiles
from reelwise.plans.models import stored_fit
from reelwise.session import checkpointed, output_path
from reelwise.sources.tables import table_path

CURRENT_RUN = "als-r8-20261115"
RECOMMENDATION_COLUMNS = ["user_id", "rank", "movie_id", "title", "prediction", "n_ratings", "avg_rating"]


def _fp(spark, data_dir, *names):
    return fingerprint(spark, *(table_path(data_dir, n) for n in names))


# ---------------------------------------------------------------- recommend_new_user
def recommend_new_user(
    spark: SparkSession, data_dir: str, user_id: int = 0, k: int = 25, min_support: int = 25,
    run_id: str | None = None,
) -> DataFrame:
    """Retrain with one user's profile and list their k best unseen, well-supported movies.

    Training rows are the valid base ratings plus the user's profile rows on
    the half-star grid. Candidates are catalog movies with at least
    ``min_support`` valid base ratings that the user never rated and the
    model knows. The titles the user rated are written beside the result.
    """
    ratings, profiles, movies = tables(spark, data_dir, "movie_ratings", "profile_ratings", "movies")
    mine = profiles.where(F.col("user_id") == user_id)
    base = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    train = base.unionByName(mine.where(on_half_star_grid(F.col("rating"))).select("user_id", "movie_id", "rating"))
    fm = stored_fit(spark, ["new_user", _fp(spark, data_dir, "movie_ratings", "profile_ratings"), f"user={user_id}"], train)
    user = spark.range(1).select(F.lit(user_id).cast("long").alias("user_id"))
    seen = seen_pairs(mine, ratings.where(F.col("user_id") == user_id))
    stats = movie_rating_stats(ratings)
    recs = recommend(fm, user, supported_candidates(movies, stats, min_support), seen, k)
    out = output_path(spark, "recommend_new_user", run_id)
    watched_titles_of(mine, movies).write.parquet(f"{out}/watched_titles")
    with_titles_and_support(recs, movies, stats).write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations").select(*RECOMMENDATION_COLUMNS)


# ---------------------------------------------------------------- recommend_sampled_profile
def recommend_sampled_profile(
    spark: SparkSession, data_dir: str, user_id: int = 0, n: int = 20, seed: int = 0,
    k: int = 25, min_support: int = 25, run_id: str | None = None,
) -> DataFrame:
    """Draw a seeded random profile for a user, retrain, and list the k best unseen movies."""
    ratings, movies = tables(spark, data_dir, "movie_ratings", "movies")
    out = output_path(spark, "recommend_sampled_profile", run_id)
    user = spark.range(1).select(F.lit(user_id).cast("long").alias("user_id"))
    draw_profiles(user, movies, n, seed).write.parquet(f"{out}/profile")
    profile = spark.read.parquet(f"{out}/profile")
    base = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    train = base.unionByName(profile.select("user_id", "movie_id", "rating"))
    fm = stored_fit(
        spark, ["sampled_profile", _fp(spark, data_dir, "movie_ratings", "movies"), f"user={user_id}", f"n={n}", f"seed={seed}"],
        train,
    )
    seen = seen_pairs(profile, ratings.where(F.col("user_id") == user_id))
    stats = movie_rating_stats(ratings)
    recs = recommend(fm, user, supported_candidates(movies, stats, min_support), seen, k)
    watched_titles_of(profile, movies).write.parquet(f"{out}/watched_titles")
    with_titles_and_support(recs, movies, stats).write.parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations").select(*RECOMMENDATION_COLUMNS)


# ---------------------------------------------------------------- recommend_for_profiles
def recommend_for_profiles(
    spark: SparkSession, data_dir: str, k: int = 25, min_support: int = 25, run_id: str | None = None,
) -> DataFrame:
    """One refit on base plus all profile ratings, then k unseen movies per profile user.

    Written partitioned by run date so nightly runs accumulate side by side.
    """
    ratings, profiles, movies = tables(spark, data_dir, "movie_ratings", "profile_ratings", "movies")
    base = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    prof = (
        profiles.where(on_half_star_grid(F.col("rating")))
        .join(movies.select("movie_id").distinct(), "movie_id")
        .select("user_id", "movie_id", "rating")
    )
    fm = stored_fit(spark, ["profiles_batch", _fp(spark, data_dir, "movie_ratings", "profile_ratings", "movies")],
                    base.unionByName(prof))
    users = profiles.select("user_id").distinct()
    seen = seen_pairs(profiles, ratings.join(users, "user_id", "left_semi"))
    stats = movie_rating_stats(ratings)
    recs = recommend(fm, users, supported_candidates(movies, stats, min_support), seen, k)
    out = output_path(spark, "recommend_for_profiles", run_id)
    lists = with_titles_and_support(recs, movies, stats).withColumn("run_date", F.current_date())
    lists.write.partitionBy("run_date").parquet(out)
    return spark.read.schema(lists.schema).parquet(out).select(*RECOMMENDATION_COLUMNS)


# ---------------------------------------------------------------- top_movies_fixed_model
def top_movies_for(
    users: DataFrame | None, ratings: DataFrame, profiles: DataFrame, movies: DataFrame,
    fm: FactorModel, k: int = 25, min_support: int = 25,
) -> DataFrame:
    """Top-k unseen, well-supported movies per user of a saved model."""
    users = users if users is not None else fm.user_factors.select("user_id")
    seen = seen_pairs(ratings, profiles)
    stats = movie_rating_stats(ratings)
    recs = recommend(fm, users, supported_candidates(movies, stats, min_support), seen, k)
    return with_titles_and_support(recs, movies, stats)


def top_movies_fixed_model(
    spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN, k: int = 25,
    min_support: int = 25, run_id: str | None = None,
) -> DataFrame:
    """Nightly batch: every user of the saved model, their k best unseen movies; stored by run."""
    mf, ratings, profiles, movies = tables(spark, data_dir, "model_factors", "movie_ratings", "profile_ratings", "movies")
    fm = saved_factors(mf, model_run)
    out = output_path(spark, "top_movies_fixed_model", run_id)
    lists = top_movies_for(None, ratings, profiles, movies, fm, k, min_support).withColumn("model_run", F.lit(model_run))
    lists.write.partitionBy("model_run").parquet(out)
    # Without a row there is no file to take the columns from.
    return spark.read.schema(lists.schema).parquet(out).select(*RECOMMENDATION_COLUMNS)


def recommended_external_ids(spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN) -> DataFrame:
    """External ids of recommended movies, matched by movie id so rank survives."""
    links = tables(spark, data_dir, "movie_links")[0]
    recs = top_movies_fixed_model(spark, data_dir, model_run)
    return recs.join(links.select("movie_id", "ext_id"), "movie_id").select(
        "user_id", "rank", "movie_id", "ext_id", pad_ext_id(F.col("ext_id")).alias("ext_key")
    )


# ---------------------------------------------------------------- unrated_candidates
UNRATED_CANDIDATES_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM profile_ratings),
s AS (SELECT user_id, movie_id FROM profile_ratings UNION SELECT user_id, movie_id FROM movie_ratings)
SELECT u.user_id, m.movie_id FROM u, movies m
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.user_id = u.user_id AND s.movie_id = m.movie_id)
"""


def unrated_candidates(spark: SparkSession, data_dir: str, movies_per_block: int = 50_000) -> DataFrame:
    """Every profile user paired with each catalog movie they have not rated anywhere.

    The output is users x catalog by definition. Movies come in blocks of ids;
    a user's seen movies are taken off each block before it is spread into
    rows, so the pairs themselves are never shuffled. Repeats of a movie row are
    in blocks of their own. Users are split into groups, and every group and
    block has its own partition: these hold little until they are spread into
    rows, so Spark would put them all into one task.
    """
    profiles, ratings, movies = tables(spark, data_dir, "profile_ratings", "movie_ratings", "movies")
    users = profiles.select("user_id").distinct()
    parallel = spark.sparkContext.defaultParallelism
    blocks = max(parallel, math.ceil(movies.count() / movies_per_block))
    groups = math.ceil(16 * parallel / blocks)

    def block(df: DataFrame) -> DataFrame:
        return df.withColumn("_b", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)))

    repeat = F.row_number().over(Window.partitionBy("movie_id").orderBy("movie_id"))
    rows = F.collect_list(F.struct("movie_id"))  # collecting bare ids would drop a null one
    ids = block(movies.select("movie_id", repeat.alias("_repeat"))).groupBy("_b", "_repeat").agg(
        F.transform(rows, lambda x: x["movie_id"]).alias("_ids")
    )
    seen = block(seen_pairs(profiles, ratings.join(users, "user_id", "left_semi")))
    seen = seen.groupBy("user_id", "_b").agg(F.collect_set("movie_id").alias("_seen"))

    def each(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    asked = users.withColumn("_b", each(blocks)).join(seen, ["user_id", "_b"], "left")
    asked = asked.withColumn("_g", F.pmod(F.xxhash64("user_id"), F.lit(groups))).repartition(blocks * groups, "_b", "_g")
    left = F.array_except("_ids", F.coalesce("_seen", F.array().cast("array<long>")))
    return asked.join(ids.withColumn("_g", each(groups)), ["_b", "_g"]).select("user_id", F.explode(left).alias("movie_id"))


# ---------------------------------------------------------------- saved-model scoring
def _run_factors_sql(kind: str, alias: str) -> str:
    return f"(SELECT entity_id, factors FROM model_factors WHERE run_id = 'als-r8-20261115' AND kind = '{kind}') {alias}"


PREDICT_PAIRS_FIXED_MODEL_SQL = f"""
WITH {VALID_RATINGS_CTE},
p AS (SELECT DISTINCT user_id, movie_id FROM valid)
SELECT p.user_id, p.movie_id,
       list_sum(list_transform(list_zip(u.factors, i.factors), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) AS prediction
FROM p JOIN {_run_factors_sql('user', 'u')} ON u.entity_id = p.user_id
       JOIN {_run_factors_sql('item', 'i')} ON i.entity_id = p.movie_id
"""


def predict_pairs_fixed_model(spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN) -> DataFrame:
    """Score every distinct rated pair with the saved model; unknown pairs give no row."""
    ratings, mf = tables(spark, data_dir, "movie_ratings", "model_factors")
    pairs = valid_ratings(ratings).select("user_id", "movie_id").distinct()
    return score_rows(pairs, saved_factors(mf, model_run)).select("user_id", "movie_id", "prediction")


FIXED_MODEL_RMSE_SQL = f"""
WITH {VALID_RATINGS_CTE},
runs AS (SELECT DISTINCT run_id FROM model_factors),
n AS (SELECT count(*) AS n_valid FROM valid),
s AS (SELECT u.run_id, v.rating,
             list_sum(list_transform(list_zip(u.factors, i.factors), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) AS p
      FROM valid v JOIN model_factors u ON u.kind = 'user' AND u.entity_id = v.user_id
                   JOIN model_factors i ON i.kind = 'item' AND i.entity_id = v.movie_id AND i.run_id = u.run_id),
a AS (SELECT run_id, sqrt(avg((rating - p) * (rating - p))) AS rmse, count(*) AS n_scored FROM s GROUP BY run_id)
SELECT r.run_id, a.rmse, coalesce(a.n_scored, 0) AS n_scored, n.n_valid - coalesce(a.n_scored, 0) AS n_dropped
FROM runs r CROSS JOIN n LEFT JOIN a ON a.run_id = r.run_id
"""


def fixed_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of every saved run on the valid ratings, with rows it could not score."""
    ratings, mf = tables(spark, data_dir, "movie_ratings", "model_factors")
    valid = valid_ratings(ratings).select("user_id", "movie_id", "rating")
    uf = mf.where(F.col("kind") == "user").select("run_id", F.col("entity_id").alias("user_id"), F.col("factors").alias("_u"))
    itf = mf.where(F.col("kind") == "item").select("run_id", F.col("entity_id").alias("movie_id"), F.col("factors").alias("_i"))
    from reelwise.functions.vectors import dot

    scored = valid.join(uf, "user_id").join(itf, ["run_id", "movie_id"]).select(
        "run_id", (F.col("rating") - dot(F.col("_u"), F.col("_i"))).alias("err")
    )
    per_run = scored.groupBy("run_id").agg(
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"), F.count(F.lit(1)).alias("n_scored")
    )
    n_valid = valid.count()
    runs = mf.select("run_id").distinct()
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "rmse",
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        (F.lit(n_valid) - F.coalesce(F.col("n_scored"), F.lit(0))).cast("long").alias("n_dropped"),
    )


MODEL_COVERAGE_SQL = """
WITH ids AS (
  SELECT 'user' AS kind, user_id AS id FROM movie_ratings UNION SELECT 'user', user_id FROM profile_ratings
  UNION SELECT 'item', movie_id FROM movie_ratings WHERE movie_id IS NOT NULL
  UNION SELECT 'item', movie_id FROM profile_ratings WHERE movie_id IS NOT NULL),
f AS (SELECT run_id, kind, count(*) AS n_factors FROM model_factors GROUP BY run_id, kind),
k AS (SELECT m.run_id, m.kind, count(*) AS n_known FROM model_factors m JOIN ids ON ids.kind = m.kind AND ids.id = m.entity_id
      GROUP BY m.run_id, m.kind),
t AS (SELECT kind, count(*) AS n_ids FROM ids GROUP BY kind)
SELECT f.run_id, f.kind, f.n_factors, coalesce(k.n_known, 0) AS n_known, t.n_ids - coalesce(k.n_known, 0) AS n_cold
FROM f LEFT JOIN k ON k.run_id = f.run_id AND k.kind = f.kind JOIN t ON t.kind = f.kind
"""


def model_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved run and kind: factor rows, and known and cold ids of the current data."""
    mf, ratings, profiles = tables(spark, data_dir, "model_factors", "movie_ratings", "profile_ratings")
    users = ratings.select(F.col("user_id").alias("id")).unionByName(profiles.select(F.col("user_id").alias("id")))
    items = ratings.select(F.col("movie_id").alias("id")).unionByName(profiles.select(F.col("movie_id").alias("id")))
    ids = (
        users.where(F.col("id").isNotNull()).distinct().withColumn("kind", F.lit("user"))
        .unionByName(items.where(F.col("id").isNotNull()).distinct().withColumn("kind", F.lit("item")))
    )
    n_ids = ids.groupBy("kind").agg(F.count(F.lit(1)).alias("n_ids"))
    n_factors = mf.groupBy("run_id", "kind").agg(F.count(F.lit(1)).alias("n_factors"))
    known = (
        mf.select("run_id", "kind", F.col("entity_id").alias("id"))
        .join(ids, ["kind", "id"])
        .groupBy("run_id", "kind")
        .agg(F.count(F.lit(1)).alias("n_known"))
    )
    return (
        n_factors.join(known, ["run_id", "kind"], "left")
        .join(n_ids, "kind", "left")
        .select(
            "run_id",
            "kind",
            "n_factors",
            F.coalesce(F.col("n_known"), F.lit(0)).cast("long").alias("n_known"),
            (F.coalesce(F.col("n_ids"), F.lit(0)) - F.coalesce(F.col("n_known"), F.lit(0))).cast("long").alias("n_cold"),
        )
    )


# ---------------------------------------------------------------- fold-in and extra sweeps
def latest_profile_rows(profiles: DataFrame) -> DataFrame:
    """Newest grid rating per profile user and movie (higher rating on equal times)."""
    return I.latest_per_pair(I.profile_rows_on_grid(profiles), "rating")


def fold_in_profile_users(
    spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN, reg: float = 0.25, rank: int = 8
) -> DataFrame:
    """Profile users' factors against the saved movie factors by regularised least squares."""
    profiles, mf = tables(spark, data_dir, "profile_ratings", "model_factors")
    fm = saved_factors(mf, model_run)
    rows = latest_profile_rows(profiles).join(
        fm.item_factors.select("movie_id", F.col("factors").alias("y")), "movie_id"
    )
    return least_squares_factors(rows, "user_id", rank, reg).select(
        "user_id", "factors", F.col("n").alias("n_used")
    )


def als_sweeps_from_model(
    spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN, sweeps: int = 2,
    reg: float = 0.25, rank: int = 8,
) -> DataFrame:
    """Continue the saved model for ``sweeps`` alternating least-squares sweeps.

    Each half sweep joins the ratings to one side's current factors and
    solves the other side; its result is checkpointed so the next step (and a
    recovery after a lost executor) starts from stored factors.
    """
    ratings, mf = tables(spark, data_dir, "movie_ratings", "model_factors")
    fm = saved_factors(mf, model_run)
    users = fm.user_factors.select("user_id", F.col("factors").cast("array<double>").alias("factors"))
    items = fm.item_factors.select("movie_id", F.col("factors").cast("array<double>").alias("factors"))
    rows = checkpointed(
        I.latest_ratings(ratings)
        .join(users.select("user_id"), "user_id", "left_semi")
        .join(items.select("movie_id"), "movie_id", "left_semi")
        .select("user_id", "movie_id", "rating")
    )
    for _ in range(sweeps):
        users = checkpointed(least_squares_factors(
            rows.join(items.select("movie_id", F.col("factors").alias("y")), "movie_id"), "user_id", rank, reg
        ).select("user_id", "factors"))
        items = checkpointed(least_squares_factors(
            rows.join(users.select("user_id", F.col("factors").alias("y")), "user_id"), "movie_id", rank, reg
        ).select("movie_id", "factors"))
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("entity_id"), "factors").unionByName(
        items.select(F.lit("item").alias("kind"), F.col("movie_id").alias("entity_id"), "factors")
    )


# ---------------------------------------------------------------- recommended_posters
def recommended_posters(spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN, k: int = 25) -> DataFrame:
    """Returning profile users' top k from the saved model, with padded external id and poster URL.

    Rows are matched to links by movie id, never by title; a movie without a
    link keeps its row with a null key and URL.
    """
    from reelwise.sources.replies import poster_urls

    mf, ratings, profiles, movies, links, lookups = tables(
        spark, data_dir, "model_factors", "movie_ratings", "profile_ratings", "movies", "movie_links", "poster_lookups"
    )
    fm = saved_factors(mf, model_run)
    users = profiles.select("user_id").distinct().join(fm.user_factors.select("user_id"), "user_id")
    recs = top_movies_for(users, ratings, profiles, movies, fm, k)
    linked = links.select("movie_id", "ext_id").join(poster_urls(lookups).select("ext_id", "poster_url"), "ext_id", "left")
    return recs.join(linked, "movie_id", "left").select(
        "user_id", "rank", "movie_id", "title", pad_ext_id(F.col("ext_id")).alias("ext_key"), "poster_url"
    )


TOP_MOVIES_FIXED_MODEL_SQL = f"""
WITH {VALID_RATINGS_CTE},
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id),
u AS (SELECT entity_id AS user_id, factors FROM model_factors WHERE run_id = 'als-r8-20261115' AND kind = 'user'),
i AS (SELECT entity_id AS movie_id, factors FROM model_factors WHERE run_id = 'als-r8-20261115' AND kind = 'item'),
cand AS (SELECT i.movie_id, i.factors FROM i JOIN stats s ON s.movie_id = i.movie_id
         WHERE s.n_ratings >= 25 AND i.movie_id IN (SELECT movie_id FROM movies)),
seen AS (SELECT user_id, movie_id FROM movie_ratings UNION SELECT user_id, movie_id FROM profile_ratings),
scored AS (SELECT u.user_id, c.movie_id,
                  list_sum(list_transform(list_zip(u.factors, c.factors), lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) AS prediction
           FROM u, cand c
           WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = u.user_id AND seen.movie_id = c.movie_id)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id) AS INTEGER) AS rank
           FROM scored)
SELECT r.user_id, r.rank, r.movie_id, m.title, r.prediction, s.n_ratings, s.avg_rating
FROM ranked r JOIN movies m ON m.movie_id = r.movie_id JOIN stats s ON s.movie_id = r.movie_id
WHERE r.rank <= 25
"""

RECOMMENDED_EXTERNAL_IDS_SQL = f"""
WITH t AS ({TOP_MOVIES_FIXED_MODEL_SQL})
SELECT t.user_id, t.rank, t.movie_id, l.ext_id,
       CASE WHEN length(CAST(l.ext_id AS VARCHAR)) >= 7 THEN CAST(l.ext_id AS VARCHAR)
            ELSE lpad(CAST(l.ext_id AS VARCHAR), 7, '0') END AS ext_key
FROM t JOIN movie_links l ON l.movie_id = t.movie_id
"""


# ---------------------------------------------------------------- recommendation_diversity
def recommendation_diversity(
    spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN, k: int = 25, min_support: int = 25
) -> DataFrame:
    """How varied the nightly top-k of a saved model is across users.

    One row: users served, recommendation rows, distinct movies recommended,
    the share of eligible movies that reach anyone's list, the largest share
    of users given one same movie, and distinct genres among recommended
    movies. A falling coverage or rising top share flags popularity collapse.
    """
    mf, ratings, profiles, movies = tables(spark, data_dir, "model_factors", "movie_ratings", "profile_ratings", "movies")
    fm = saved_factors(mf, model_run)
    recs = top_movies_for(None, ratings, profiles, movies, fm, k, min_support).select("user_id", "movie_id")
    per_movie = recs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"))
    eligible = supported_candidates(movies, movie_rating_stats(ratings), min_support).join(
        fm.item_factors.select("movie_id"), "movie_id", "left_semi"
    )
    genres = (
        per_movie.join(movies.select("movie_id", "genres"), "movie_id")
        .select(F.explode(split_genres(F.col("genres"))).alias("genre"))
        .agg(F.countDistinct("genre").alias("n_genres"))
    )
    served = recs.agg(F.countDistinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_rows"))
    spread = per_movie.agg(F.count(F.lit(1)).alias("n_movies"), F.max("n_users").alias("top_users"))
    n_eligible = eligible.select("movie_id").distinct().agg(F.count(F.lit(1)).alias("n_eligible"))
    parts = [served, spread, genres, n_eligible]
    row = parts[0]
    for p in parts[1:]:
        row = row.unionByName(p, allowMissingColumns=True)
    one = row.agg(*[F.max(c).alias(c) for c in ("n_users", "n_rows", "n_movies", "top_users", "n_genres", "n_eligible")])
    return one.select(
        F.lit(model_run).alias("model_run"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_movies", F.lit(0)).cast("long").alias("n_movies"),
        (F.col("n_movies") / F.col("n_eligible")).alias("coverage"),
        (F.col("top_users") / F.col("n_users")).alias("top_share"),
        F.coalesce("n_genres", F.lit(0)).cast("long").alias("n_genres"),
    )


def _recommended_posters_sql() -> str:
    from reelwise.plans.metadata import POSTER_URLS_SQL

    return f"""
WITH t AS ({TOP_MOVIES_FIXED_MODEL_SQL}),
pu AS (SELECT DISTINCT user_id FROM profile_ratings),
u AS ({POSTER_URLS_SQL})
SELECT t.user_id, t.rank, t.movie_id, t.title,
       CASE WHEN l.ext_id IS NULL THEN NULL
            WHEN length(CAST(l.ext_id AS VARCHAR)) >= 7 THEN CAST(l.ext_id AS VARCHAR)
            ELSE lpad(CAST(l.ext_id AS VARCHAR), 7, '0') END AS ext_key,
       u.poster_url
FROM t JOIN pu ON pu.user_id = t.user_id
LEFT JOIN movie_links l ON l.movie_id = t.movie_id
LEFT JOIN u ON u.ext_id = l.ext_id
"""


RECOMMENDED_POSTERS_SQL = _recommended_posters_sql()


# ---------------------------------------------------------------- popular_fallback_for_cold_users
def popular_fallback_for_cold_users(
    spark: SparkSession, data_dir: str, model_run: str = CURRENT_RUN, k: int = 25, min_support: int = 25
) -> DataFrame:
    """Lists for profile users the saved model cannot score: best-rated unseen movies.

    Candidates are catalog movies with at least ``min_support`` valid ratings,
    ranked by mean rating (ties: smaller movie id), minus anything the user
    rated. It is the same blocked top-k as the model path, with a
    one-dimensional score, so seen movies are removed exactly.
    """
    mf, ratings, profiles, movies = tables(spark, data_dir, "model_factors", "movie_ratings", "profile_ratings", "movies")
    fm = saved_factors(mf, model_run)
    cold = profiles.select("user_id").distinct().join(fm.user_factors.select("user_id"), "user_id", "left_anti")
    stats = movie_rating_stats(ratings)
    candidates = supported_candidates(movies, stats, min_support)
    scores = FactorModel(
        cold.select("user_id", F.array(F.lit(1.0)).alias("factors")),
        stats.join(candidates, "movie_id", "left_semi").select("movie_id", F.array("avg_rating").alias("factors")),
    )
    seen = seen_pairs(profiles, ratings.join(cold, "user_id", "left_semi"))
    recs = recommend(scores, cold, candidates, seen, k).withColumnRenamed("prediction", "score")
    return recs.join(movies.select("movie_id", "title"), "movie_id").join(stats, "movie_id").select(
        "user_id", "rank", "movie_id", "title", "n_ratings", "avg_rating"
    )


POPULAR_FALLBACK_FOR_COLD_USERS_SQL = f"""
WITH {VALID_RATINGS_CTE},
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id),
cold AS (SELECT DISTINCT user_id FROM profile_ratings
         WHERE user_id NOT IN (SELECT entity_id FROM model_factors WHERE run_id = 'als-r8-20261115' AND kind = 'user')),
cand AS (SELECT s.* FROM stats s WHERE s.n_ratings >= 25 AND s.movie_id IN (SELECT movie_id FROM movies)),
seen AS (SELECT user_id, movie_id FROM movie_ratings UNION SELECT user_id, movie_id FROM profile_ratings),
r AS (SELECT c.user_id, d.movie_id, d.n_ratings, d.avg_rating,
             CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY d.avg_rating DESC, d.movie_id) AS INTEGER) AS rank
      FROM cold c, cand d
      WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.user_id = c.user_id AND seen.movie_id = d.movie_id))
SELECT r.user_id, r.rank, r.movie_id, m.title, r.n_ratings, r.avg_rating
FROM r JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 25
"""
