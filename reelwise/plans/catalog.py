"""Catalog and ratings-analytics jobs.

Each ``*_SQL`` constant states the job's result as plain SQL over the tables;
the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.functions.ids import pad_ext_id
from reelwise.functions.ratings import valid_ratings
from reelwise.functions.text import ascii_only, genre_list, split_genres
from reelwise.operators import analytics as A
from reelwise.operators.indexing import dense_index
from reelwise.plans.common import REVIEWS_CTE, VALID_RATINGS_CTE, tables
from reelwise.session import checkpointed, output_path

# ---------------------------------------------------------------- rating_distribution
RATING_DISTRIBUTION_SQL = f"""
WITH {REVIEWS_CTE},
c AS (SELECT rating, count(*) AS n FROM reviews GROUP BY rating)
SELECT rating, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n, rating) AS INTEGER) AS ord
FROM c
"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each rating value over the reviews, rarest first."""
    ratings, movies, links = tables(spark, data_dir, "movie_ratings", "movies", "movie_links")
    return A.rating_distribution(ratings, movies, links)


# ---------------------------------------------------------------- genre_distribution
GENRE_DISTRIBUTION_SQL = f"""
WITH {REVIEWS_CTE},
g AS (SELECT unnest(string_split(genres, '|')) AS genre FROM reviews),
c AS (SELECT genre, count(*) AS n FROM g GROUP BY genre)
SELECT genre, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS ord
FROM c
"""


def genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts over reviews, each review once per genre of its movie."""
    ratings, movies, links = tables(spark, data_dir, "movie_ratings", "movies", "movie_links")
    return A.genre_distribution(ratings, movies, links)


# ---------------------------------------------------------------- catalog_genre_distribution
CATALOG_GENRE_DISTRIBUTION_SQL = """
WITH g AS (SELECT unnest(string_split(genres, '|')) AS genre FROM movies),
c AS (SELECT genre, count(*) AS n FROM g GROUP BY genre)
SELECT genre, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, genre) AS INTEGER) AS ord
FROM c
"""


def catalog_genre_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre counts per catalog movie, commonest first."""
    (movies,) = tables(spark, data_dir, "movies")
    return A.catalog_genre_distribution(movies)


# ---------------------------------------------------------------- movie_rating_stats
MOVIE_RATING_STATS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id
"""


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per movie: the support figures for recommendations."""
    (ratings,) = tables(spark, data_dir, "movie_ratings")
    return A.movie_rating_stats(ratings)


# ---------------------------------------------------------------- well_supported_movies
WELL_SUPPORTED_MOVIES_SQL = f"""
WITH {VALID_RATINGS_CTE},
s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM valid GROUP BY movie_id)
SELECT m.movie_id, m.title, s.n_ratings, s.avg_rating
FROM movies m JOIN s ON m.movie_id = s.movie_id WHERE s.n_ratings >= 25
"""


def well_supported_movies(spark: SparkSession, data_dir: str, min_support: int = 25) -> DataFrame:
    """Catalog movies with at least ``min_support`` valid ratings."""
    ratings, movies = tables(spark, data_dir, "movie_ratings", "movies")
    return A.well_supported_movies(ratings, movies, min_support)


# ---------------------------------------------------------------- table_counts
TABLE_COUNTS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT (SELECT count(*) FROM movies) AS n_movies,
       (SELECT count(*) FROM movie_ratings) AS n_rating_rows,
       (SELECT count(*) FROM valid) AS n_valid,
       (SELECT count(*) FROM reviews) AS n_reviews
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline sizes: catalog movies, rating rows read, valid rows, joined reviews."""
    ratings, movies, links = tables(spark, data_dir, "movie_ratings", "movies", "movie_links")
    return A.table_counts(ratings, movies, links)


# ---------------------------------------------------------------- wide_reviews
WIDE_REVIEWS_SQL = f"""
WITH {REVIEWS_CTE}
SELECT * FROM reviews ORDER BY user_id, movie_id, rated_at NULLS FIRST, rating
"""


def wide_reviews_order():
    return [
        F.col("user_id").asc(),
        F.col("movie_id").asc(),
        F.col("rated_at").asc_nulls_first(),
        F.col("rating").asc(),
    ]


def wide_reviews(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The wide review table, written sorted by user and returned in that order.

    ``orderBy`` range-partitions on the whole sort key, so one very active
    user is spread over several output files instead of one. The sorted rows are
    checkpointed, which keeps their order, so the table is sorted once.
    """
    ratings, movies, links = tables(spark, data_dir, "movie_ratings", "movies", "movie_links")
    out = output_path(spark, "wide_reviews", run_id)
    ordered = checkpointed(A.reviews(ratings, movies, links).orderBy(*wide_reviews_order()))
    ordered.write.parquet(out)
    return ordered


# ---------------------------------------------------------------- orphan_ratings
ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM movie_ratings r
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose movie is missing from the catalog, per missing movie id."""
    ratings, movies = tables(spark, data_dir, "movie_ratings", "movies")
    return A.orphan_ratings(ratings, movies)


# ---------------------------------------------------------------- duplicate_external_ids
DUPLICATE_EXTERNAL_IDS_SQL = """
SELECT ext_id, count(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids
FROM movie_links GROUP BY ext_id HAVING count(*) >= 2
"""


def duplicate_external_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """External ids that map to more than one catalog movie."""
    (links,) = tables(spark, data_dir, "movie_links")
    return A.duplicate_external_ids(links)


# ---------------------------------------------------------------- load_catalog
_YEAR_SUFFIX = r"^(.*) \(([0-9]{4})(?:-[0-9]{4})?\)$"
_OUTER_SPACE = r"(?U)^\s+|\s+$"

LOAD_CATALOG_SQL = r"""
WITH t AS (SELECT movie_id, title, genres,
                  regexp_replace(title, '^\s+|\s+$', '', 'g') AS t FROM movies)
SELECT movie_id, title,
       CASE WHEN regexp_matches(t, '^(.*) \(([0-9]{4})(-[0-9]{4})?\)$')
            THEN regexp_replace(regexp_extract(t, '^(.*) \(([0-9]{4})(-[0-9]{4})?\)$', 1), '^\s+|\s+$', '', 'g')
            ELSE t END AS name,
       CASE WHEN regexp_matches(t, '^(.*) \(([0-9]{4})(-[0-9]{4})?\)$')
            THEN CAST(regexp_extract(t, '^(.*) \(([0-9]{4})(-[0-9]{4})?\)$', 2) AS INTEGER) END AS year,
       CASE WHEN genres = '(no genres listed)' THEN []::VARCHAR[] ELSE string_split(genres, '|') END AS genres_list
FROM t
"""


def parse_catalog(movies: DataFrame) -> DataFrame:
    """Typed catalog: display name without the year suffix, year, genre list."""
    t = F.regexp_replace(F.col("title"), _OUTER_SPACE, "")
    has_year = t.rlike(_YEAR_SUFFIX)
    return movies.select(
        "movie_id",
        "title",
        F.when(has_year, F.regexp_replace(F.regexp_extract(t, _YEAR_SUFFIX, 1), _OUTER_SPACE, ""))
        .otherwise(t)
        .alias("name"),
        F.when(has_year, F.regexp_extract(t, _YEAR_SUFFIX, 2).cast("int")).alias("year"),
        genre_list(F.col("genres")).alias("genres_list"),
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog read: title, display name, release year and genre list."""
    (movies,) = tables(spark, data_dir, "movies")
    return parse_catalog(movies)


# ---------------------------------------------------------------- ascii_titles
ASCII_TITLES_SQL = r"""
SELECT movie_id, regexp_replace(title, '[^\x00-\x7F]', '', 'g') AS ascii_title FROM movies
"""


def ascii_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles with every non-ASCII character deleted."""
    (movies,) = tables(spark, data_dir, "movies")
    return movies.select("movie_id", ascii_only(F.col("title")).alias("ascii_title"))


# ---------------------------------------------------------------- validate_links
PAD_SQL = "CASE WHEN length(CAST({c} AS VARCHAR)) >= 7 THEN CAST({c} AS VARCHAR) ELSE lpad(CAST({c} AS VARCHAR), 7, '0') END"

VALIDATE_LINKS_SQL = f"""
SELECT l.movie_id, l.ext_id, {PAD_SQL.format(c='l.ext_id')} AS ext_key, l.meta_id,
       EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = l.movie_id) AS in_catalog,
       (SELECT count(*) FROM movie_links o WHERE o.ext_id = l.ext_id) > 1 AS ext_shared,
       l.meta_id IS NOT NULL AS has_meta
FROM movie_links l
"""


def validate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the id cross-reference: padded key, catalog membership, shared external ids."""
    links, movies = tables(spark, data_dir, "movie_links", "movies")
    known = movies.select("movie_id").distinct().withColumn("_in", F.lit(True))
    shared = links.groupBy("ext_id").agg((F.count(F.lit(1)) > 1).alias("ext_shared"))
    return (
        links.join(known, "movie_id", "left")
        .join(shared, "ext_id", "left")
        .select(
            "movie_id",
            "ext_id",
            pad_ext_id(F.col("ext_id")).alias("ext_key"),
            "meta_id",
            F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog"),
            F.coalesce(F.col("ext_shared"), F.lit(False)).alias("ext_shared"),
            F.col("meta_id").isNotNull().alias("has_meta"),
        )
    )


# ---------------------------------------------------------------- dense indexes
DENSE_MOVIE_INDEX_SQL = """
SELECT movie_id, CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL)
"""


def dense_movie_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based index of catalog movie ids in ascending order."""
    (movies,) = tables(spark, data_dir, "movies")
    return dense_index(movies, "movie_id").select("movie_id", F.col("idx").cast("int"))


DENSE_USER_INDEX_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY user_id) - 1 AS INTEGER) AS idx
FROM (SELECT user_id FROM movie_ratings UNION SELECT user_id FROM profile_ratings) u
WHERE user_id IS NOT NULL
"""


def dense_user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free 0-based index of every user id in ratings and profiles."""
    ratings, profiles = tables(spark, data_dir, "movie_ratings", "profile_ratings")
    ids = ratings.select("user_id").unionByName(profiles.select("user_id"))
    return dense_index(ids, "user_id").select("user_id", F.col("idx").cast("int"))


# ---------------------------------------------------------------- watched_titles
WATCHED_TITLES_SQL = """
SELECT p.user_id, p.movie_id, m.title
FROM (SELECT DISTINCT user_id, movie_id FROM profile_ratings) p JOIN movies m ON p.movie_id = m.movie_id
"""


def watched_titles_of(profiles: DataFrame, movies: DataFrame) -> DataFrame:
    seen = profiles.select("user_id", "movie_id").distinct()
    return seen.join(movies.select("movie_id", "title"), "movie_id").select("user_id", "movie_id", "title")


def watched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each profile user, the titles they rated, once per movie."""
    profiles, movies = tables(spark, data_dir, "profile_ratings", "movies")
    return watched_titles_of(profiles, movies)


# ---------------------------------------------------------------- genre_rating_stats
GENRE_RATING_STATS_SQL = f"""
WITH {REVIEWS_CTE},
g AS (SELECT unnest(string_split(genres, '|')) AS genre, rating FROM reviews)
SELECT genre, count(*) AS n_reviews, avg(rating) AS avg_rating FROM g GROUP BY genre
"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: reviews counted once per genre of their movie, and their mean rating.

    Set beside genre_distribution, it separates how often a genre is rated
    from how well it is rated. Ratings are summed per movie before the
    catalog join, so only one row per movie is exploded into genres.
    """
    ratings, movies, links = tables(spark, data_dir, "movie_ratings", "movies", "movie_links")
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )
    link_count = links.groupBy("movie_id").agg(F.count(F.lit(1)).alias("k"))
    weighted = (
        per_movie.join(movies.select("movie_id", "genres"), "movie_id")
        .join(link_count, "movie_id")
        .select(
            F.explode(split_genres(F.col("genres"))).alias("genre"),
            (F.col("c") * F.col("k")).alias("n"),
            (F.col("s") * F.col("k")).alias("s"),
        )
    )
    return weighted.groupBy("genre").agg(
        F.sum("n").alias("n_reviews"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


# ---------------------------------------------------------------- user_activity
USER_ACTIVITY_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM valid GROUP BY user_id
"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: valid ratings, distinct movies, mean rating, first and last rating time.

    The figures behind cold-start thresholds (how many ratings make a user
    "known") and behind spotting very heavy raters.
    """
    (ratings,) = tables(spark, data_dir, "movie_ratings")
    per_pair = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"),
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last"),
    )
    return per_pair.groupBy("user_id").agg(
        F.sum("c").alias("n_ratings"),
        F.count(F.lit(1)).alias("n_movies"),
        (F.sum("s") / F.sum("c")).alias("avg_rating"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )


# ---------------------------------------------------------------- ratings_by_release_year
RATINGS_BY_RELEASE_YEAR_SQL = f"""
WITH {REVIEWS_CTE},
c AS ({LOAD_CATALOG_SQL})
SELECT c.year, count(*) AS n_reviews, count(DISTINCT r.movie_id) AS n_movies, avg(r.rating) AS avg_rating
FROM reviews r JOIN c ON c.movie_id = r.movie_id
GROUP BY c.year
"""


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, rated movies and mean rating per release year (null: no year in the title)."""
    ratings, movies, links = tables(spark, data_dir, "movie_ratings", "movies", "movie_links")
    per_movie = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )
    mult = A.catalog_multiplicity(movies, links)
    years = parse_catalog(movies).select("movie_id", "year")
    rows = per_movie.join(mult, "movie_id").join(years, "movie_id")
    return rows.groupBy("year").agg(
        F.sum(F.col("c") * F.col("mult")).alias("n_reviews"),
        F.countDistinct("movie_id").alias("n_movies"),
        (F.sum(F.col("s") * F.col("mult")) / F.sum(F.col("c") * F.col("mult"))).alias("avg_rating"),
    )


# ---------------------------------------------------------------- user_genre_affinity
USER_GENRE_AFFINITY_SQL = f"""
WITH {VALID_RATINGS_CTE},
r AS (SELECT v.user_id, v.rating, m.genres FROM valid v JOIN movies m ON m.movie_id = v.movie_id),
t AS (SELECT user_id, count(*) AS n_user FROM r GROUP BY user_id),
g AS (SELECT user_id, unnest(string_split(genres, '|')) AS genre, rating FROM r)
SELECT g.user_id, g.genre, count(*) AS n, count(*) / max(t.n_user) AS share, avg(g.rating) AS avg_rating
FROM g JOIN t ON t.user_id = g.user_id GROUP BY g.user_id, g.genre
"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: ratings, their share of the user's catalog ratings, mean rating.

    An explainable taste profile beside the factor model. Each rating also counts
    once under the null genre, which gives the user's total in the same
    aggregation; the window then sees one row per genre and user.
    """
    ratings, movies = tables(spark, data_dir, "movie_ratings", "movies")
    per_pair = valid_ratings(ratings).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s")
    )
    genres = F.concat(F.coalesce(split_genres(F.col("genres")), F.array()), F.array(F.lit(None).cast("string")))
    by_genre = (
        per_pair.join(movies.select("movie_id", genres.alias("genres")), "movie_id")
        .select("user_id", "c", "s", F.explode("genres").alias("genre"))
        .groupBy("user_id", "genre")
        .agg(F.sum("c").alias("n"), F.sum("s").alias("s"))
    )
    user_total = F.max(F.when(F.col("genre").isNull(), F.col("n"))).over(Window.partitionBy("user_id"))
    return by_genre.withColumn("n_user", user_total).where("genre IS NOT NULL").select(
        "user_id", "genre", "n", (F.col("n") / F.col("n_user")).alias("share"), (F.col("s") / F.col("n")).alias("avg_rating")
    )


# ---------------------------------------------------------------- rating_drift_by_year
RATING_DRIFT_BY_YEAR_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT CAST(year(rated_at) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM valid GROUP BY year(rated_at)
"""


def rating_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, mean rating and share of half stars per calendar year of the rating (UTC).

    Shows whether the rating scale drifts over time and where the whole-star
    era ends; rows without a time form the null year.
    """
    (ratings,) = tables(spark, data_dir, "movie_ratings")
    half = F.when(F.col("rating") != F.floor("rating"), F.lit(1.0)).otherwise(F.lit(0.0))
    # the wall-clock time in UTC, whatever the session time zone
    session_tz = spark.conf.get("spark.sql.session.timeZone")
    year = F.year(F.convert_timezone(F.lit(session_tz), F.lit("UTC"), F.col("rated_at").cast("timestamp_ntz")))
    return (
        valid_ratings(ratings)
        .groupBy(year.cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"), F.avg(half).alias("half_star_share"))
    )
