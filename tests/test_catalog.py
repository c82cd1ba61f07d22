"""Catalog and analytics jobs against their SQL statements, on small and odd data."""

from __future__ import annotations

import pytest

from reelwise.plans import catalog as C
from tests.conftest import assert_matches_sql

CASES = [
    (C.rating_distribution, C.RATING_DISTRIBUTION_SQL),
    (C.genre_distribution, C.GENRE_DISTRIBUTION_SQL),
    (C.catalog_genre_distribution, C.CATALOG_GENRE_DISTRIBUTION_SQL),
    (C.movie_rating_stats, C.MOVIE_RATING_STATS_SQL),
    (C.well_supported_movies, C.WELL_SUPPORTED_MOVIES_SQL),
    (C.table_counts, C.TABLE_COUNTS_SQL),
    (C.orphan_ratings, C.ORPHAN_RATINGS_SQL),
    (C.duplicate_external_ids, C.DUPLICATE_EXTERNAL_IDS_SQL),
    (C.load_catalog, C.LOAD_CATALOG_SQL),
    (C.ascii_titles, C.ASCII_TITLES_SQL),
    (C.validate_links, C.VALIDATE_LINKS_SQL),
    (C.dense_movie_index, C.DENSE_MOVIE_INDEX_SQL),
    (C.dense_user_index, C.DENSE_USER_INDEX_SQL),
    (C.watched_titles, C.WATCHED_TITLES_SQL),
    (C.wide_reviews, C.WIDE_REVIEWS_SQL),
    (C.genre_rating_stats, C.GENRE_RATING_STATS_SQL),
    (C.user_activity, C.USER_ACTIVITY_SQL),
    (C.ratings_by_release_year, C.RATINGS_BY_RELEASE_YEAR_SQL),
    (C.user_genre_affinity, C.USER_GENRE_AFFINITY_SQL),
    (C.rating_drift_by_year, C.RATING_DRIFT_BY_YEAR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_wide_reviews_is_sorted(spark, sf001):
    rows = C.wide_reviews(spark, sf001).collect()
    keys = [(r.user_id, r.movie_id, r.rated_at is not None, r.rated_at, r.rating) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2], k[3] or 0, k[4]))


def test_shares_sum_to_one(spark, sf001):
    for job in (C.rating_distribution, C.genre_distribution, C.catalog_genre_distribution):
        total = sum(r.share for r in job(spark, sf001).collect())
        assert abs(total - 1.0) < 1e-9
