"""Related movies and model-free recommendations against SQL and brute-force versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators import corated


def test_blocks_do_not_change_sums(spark, monkeypatch):
    rng = random.Random(1)
    pairs = {(u, m) for u in range(60) for m in rng.sample(range(40), rng.choice([3, 12, 40]))}
    rows = [(u, m * 10**11, rng.randint(1, 10)) for u, m in pairs] + [(u, -1, 4) for u in range(60)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, stars long")
    by_movie: dict[int, dict[int, int]] = {}
    for u, m, stars in rows:
        by_movie.setdefault(m, {})[u] = stars
    want = set()
    for a in by_movie:
        for b in by_movie:
            both = sorted(by_movie[a].keys() & by_movie[b].keys())
            if a < b and len(both) >= 5:
                x, y = (np.array([by_movie[m][u] for u in both]) for m in (a, b))
                want.add((a, b, len(both), *(int(s) for s in (x.sum(), y.sum(), x @ x, y @ y, x @ y))))
    monkeypatch.setattr(corated, "_PAIRS_PER_CHUNK", 50)
    for blocks in ({}, {"movies_per_block": 7}, {"movies_per_block": 7, "ratings_per_task": 40}):
        assert {tuple(r) for r in corated.co_rated_sums(df, 5, **blocks).collect()} == want
    alike = corated.most_alike(df, min_users=5).collect()
    found = {(r.movie_id, r.similar_movie_id): r.similarity for r in alike}
    assert all(-1 not in pair for pair in found)
    for (a, b), similarity in found.items():
        both = sorted(by_movie[a].keys() & by_movie[b].keys())
        assert similarity == pytest.approx(np.corrcoef(*([by_movie[m][u] for u in both] for m in (a, b)))[0, 1], abs=2e-9)
    assert corated.most_alike(df.limit(0)).count() == 0


def test_ratings_move_only_to_movies_of_the_same_user(spark):
    # 50 groups that share no user and no movie: ten times the groups must move ten times the ratings.
    rows = [(g * 10 + u, g * 10 + m, 4 + m) for g in range(50) for u in range(6) for m in range(4)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, stars long")
    places = df.select("movie_id", F.col("movie_id").alias("place")).distinct()
    lists = corated._user_lists(df, places)
    for blocks in (7, 500):
        moved = corated._deal(lists, blocks).agg(F.sum(F.size("list") - F.col("first") + 1)).first()[0]
        assert moved <= 300 * (4 + 3 + 2)
    assert corated.co_rated_sums(df, 6, movies_per_block=1).count() == 50 * 6
