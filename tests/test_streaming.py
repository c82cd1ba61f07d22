"""Streaming jobs equal their batch results whatever the batch boundaries, and after a restart."""

from __future__ import annotations

import collections
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators.buckets import BucketTable
from reelwise.plans import catalog as C
from reelwise.plans import recommend as R
from reelwise.streaming import ratings as S
from reelwise.streaming.recommend import stream_recommend_profiles
from tests.conftest import rows_of


def _split_into_files(spark, src, folder, parts):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(f"pmod(hash(user_id, rated_at), {parts}) = {i}").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def _stage(spark, parts, target, upto):
    """Copy the first ``upto`` part files into the watched folder (one file each)."""
    os.makedirs(target, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        name = f"{target}/part-{i}.parquet"
        if not os.path.exists(name):
            (f,) = [x for x in os.listdir(p) if x.endswith(".parquet")]
            with open(os.path.join(p, f), "rb") as src, open(name, "wb") as dst:
                dst.write(src.read())


def test_stream_stats_match_batch_with_restart(spark, sf001, tmp_path):
    parts = _split_into_files(spark, f"{sf001}/movie_ratings.parquet", str(tmp_path / "parts"), 4)
    watched = str(tmp_path / "incoming" / "movie_ratings.parquet")
    _stage(spark, parts, watched, 2)
    root = str(tmp_path / "stats")
    S.stream_movie_rating_stats(spark, str(tmp_path / "incoming"), root=root, max_files_per_trigger=1)
    _stage(spark, parts, watched, 4)  # more files arrive; the query restarts from its checkpoint
    got = S.stream_movie_rating_stats(spark, str(tmp_path / "incoming"), root=root, max_files_per_trigger=1)
    assert rows_of(got) == rows_of(C.movie_rating_stats(spark, sf001))


def test_stream_profile_upserts_match_batch(spark, odd, tmp_path):
    root = str(tmp_path / "upserts")
    first = S.stream_profile_upserts(spark, odd, root=root)
    again = S.stream_profile_upserts(spark, odd, root=root)
    expected = R.latest_profile_rows(spark.read.parquet(f"{odd}/profile_ratings.parquet"))
    assert rows_of(first) == rows_of(expected.select(first.columns)) == rows_of(again)


def test_stream_profile_upserts_across_batches_and_restart(spark, odd, tmp_path):
    parts = _split_into_files(spark, f"{odd}/profile_ratings.parquet", str(tmp_path / "parts"), 3)
    watched = str(tmp_path / "incoming" / "profile_ratings.parquet")
    root = str(tmp_path / "upserts")
    _stage(spark, parts, watched, 1)
    S.stream_profile_upserts(spark, str(tmp_path / "incoming"), root=root, max_files_per_trigger=1)
    _stage(spark, parts, watched, 3)
    got = S.stream_profile_upserts(spark, str(tmp_path / "incoming"), root=root, max_files_per_trigger=1)
    expected = R.latest_profile_rows(spark.read.parquet(f"{odd}/profile_ratings.parquet"))
    assert rows_of(got) == rows_of(expected.select(got.columns))


def test_profile_upserts_match_sql(spark, odd, tmp_path):
    from tests.conftest import assert_matches_sql

    got = S.stream_profile_upserts(spark, odd, root=str(tmp_path / "u"))
    assert_matches_sql(got, odd, S.PROFILE_UPSERTS_SQL)


def _expected_lists(spark, folder, profiles):
    """Each profile user's best unseen movies, computed one user at a time from whole tables."""
    factors = {
        r.entity_id: np.array(r.factors, dtype=float)
        for r in spark.read.parquet(f"{folder}/model_factors.parquet").collect() if r.kind == "item" and r.run_id == R.CURRENT_RUN
    }
    base = spark.read.parquet(f"{folder}/movie_ratings.parquet").collect()
    titles = {r.movie_id: r.title for r in spark.read.parquet(f"{folder}/movies.parquet").collect()}
    grid = {x / 2 for x in range(1, 11)}
    support = collections.Counter(r.movie_id for r in base if r.rating in grid)
    seen, newest = collections.defaultdict(set), {}
    for r in [*base, *profiles]:
        seen[r.user_id].add(r.movie_id)
    for r in profiles:
        if r.rating in grid:
            old = newest.get((r.user_id, r.movie_id))
            newest[r.user_id, r.movie_id] = max(old, (r.rated_at, r.rating)) if old else (r.rated_at, r.rating)
    want = {}
    for user in {u for u, _ in newest}:
        own = [(factors[m], rating) for (u, m), (_, rating) in newest.items() if u == user and m in factors]
        if own:
            y, r = np.array([f for f, _ in own]), np.array([x for _, x in own])
            x = np.linalg.solve(y.T @ y + 0.25 * len(own) * np.eye(8), y.T @ r)
            scores = [(-round(float(x @ factors[m]), 9), m) for m in titles if m in factors and support[m] >= 25 and m not in seen[user]]
            want |= {(user, i): (m, titles[m], -s, support[m]) for i, (s, m) in enumerate(sorted(scores)[:25], 1)}
    return want


def _assert_lists(got, want):
    found = {(r.user_id, r.rank): r for r in got.collect()}
    assert found.keys() == want.keys() and len(found) == got.count()
    for key, (movie, title, prediction, n) in want.items():
        row = found[key]
        assert (row.movie_id, row.title, row.n_ratings) == (movie, title, n)
        assert abs(row.prediction - prediction) < 1e-8


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_streamed_lists_match_batch(spark, request, tmp_path, folder):
    folder = request.getfixturevalue(folder)
    profiles = spark.read.parquet(f"{folder}/profile_ratings.parquet").collect()
    got = stream_recommend_profiles(spark, folder, root=str(tmp_path / "lists"))
    _assert_lists(got, _expected_lists(spark, folder, profiles))


def test_streamed_lists_follow_late_and_repeated_rows_and_restarts(spark, sf01, tmp_path):
    data = tmp_path / "data"
    data.mkdir()
    for name in ("model_factors", "movie_ratings", "movies"):
        shutil.copyfile(f"{sf01}/{name}.parquet", data / f"{name}.parquet")
    parts = _split_into_files(spark, f"{sf01}/profile_ratings.parquet", str(tmp_path / "parts"), 4)
    parts.append(parts[0])  # a file that arrives again
    watched, root = str(data / "profile_ratings.parquet"), str(tmp_path / "lists")
    _stage(spark, parts, watched, 2)
    stream_recommend_profiles(spark, str(data), root=root, max_files_per_trigger=1)
    _stage(spark, parts, watched, 5)
    got = stream_recommend_profiles(spark, str(data), root=root, max_files_per_trigger=1)
    profiles = spark.read.parquet(f"{sf01}/profile_ratings.parquet").collect()
    _assert_lists(got, _expected_lists(spark, sf01, profiles))


def test_updates_rewrite_touched_buckets_only(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id AS user_id", "id % 7 AS n")
    table = BucketTable(spark, str(tmp_path / "table"), "user_id", rows.schema, buckets=16)
    assert table.read().count() == 0 and table.version() is None
    table.replace(rows)
    before = table.folders()

    def newer(old, new):
        return old.join(new, "user_id", "left_anti").unionByName(new)

    change = spark.createDataFrame([(5, 100), (2000, 1)], rows.schema)
    touched = table.update(change, newer)
    after = table.folders()
    assert len(before) == 16 and {b for b in after if after[b] != before[b]} == set(touched) and len(touched) <= 2
    assert sorted(r.user_id for r in table.read().where("n >= 7 OR user_id >= 1000").collect()) == [5, 2000]
    assert table.read().count() == 1001
    # An update that fails on the way changes nothing, and one that is repeated is not applied twice.
    with pytest.raises(Exception, match="made up"):
        table.update(change, lambda old, new: old.select("user_id", F.raise_error(F.lit("made up")).cast("long").alias("n")))
    assert table.folders() == after
    table.update(change, lambda old, new: old.unionByName(new), version=7)
    table.update(change, lambda old, new: old.unionByName(new), version=7)
    assert table.read().count() == 1003
