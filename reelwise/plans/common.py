"""Shared SQL fragments and table access for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.tables import read_table

# A usable star rating: non-null movie and a half star from 0.5 to 5.0.
VALID_RATING_SQL = (
    "movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) "
    "AND rating BETWEEN 0.5 AND 5.0 AND rating * 2 = floor(rating * 2)"
)

VALID_RATINGS_CTE = f"valid AS (SELECT * FROM movie_ratings WHERE {VALID_RATING_SQL})"

REVIEWS_CTE = (
    VALID_RATINGS_CTE
    + ", reviews AS (SELECT v.user_id, v.movie_id, v.rating, v.rated_at, m.title, m.genres, "
    "l.ext_id, l.meta_id FROM valid v JOIN movies m ON v.movie_id = m.movie_id "
    "JOIN movie_links l ON v.movie_id = l.movie_id)"
)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
