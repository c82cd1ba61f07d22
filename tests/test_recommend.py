"""Top-k scoring, saved-model recommendations and factor-model checks."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwise.operators.topk import top_k_inner_product
from reelwise.plans import recommend as R
from tests.conftest import assert_matches_sql, rows_of


def _brute_top_k(q, items, k, exclude):
    out = []
    for qid, qv in q.items():
        scored = [(-float(np.dot(qv, iv)), iid) for iid, iv in items.items() if (qid, iid) not in exclude]
        for rank, (neg, iid) in enumerate(sorted(scored)[:k], start=1):
            out.append((qid, rank, iid, round(-neg, 6)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("q_block,i_block", [(4096, 65536), (3, 5)])
def test_top_k_matches_brute_force_with_ties_and_exclusions(spark, q_block, i_block):
    rng = np.random.default_rng(3)
    # made-up factors on a coarse grid so exact ties occur
    q = {int(i): rng.integers(-2, 3, size=4).astype(float) / 4 for i in range(1, 23)}
    items = {int(i) * 7: rng.integers(-2, 3, size=4).astype(float) / 4 for i in range(1, 31)}
    exclude = {(u, m) for u in q for m in items if (u * 13 + m) % 5 == 0}
    qdf = spark.createDataFrame([(k, v.tolist()) for k, v in q.items()], "user_id long, vec array<double>")
    idf = spark.createDataFrame([(k, v.tolist()) for k, v in items.items()], "movie_id long, vec array<double>")
    edf = spark.createDataFrame(sorted(exclude), "user_id long, movie_id long")
    got = top_k_inner_product(qdf, idf, 4, query_key="user_id", item_key="movie_id", exclude=edf,
                              q_block_rows=q_block, i_block_rows=i_block)
    assert rows_of(got.select("user_id", "rank", "movie_id", "score")) == _brute_top_k(q, items, 4, exclude)


@pytest.fixture
def uncoalesced(spark):
    """Shuffles keep all their partitions, as those of large tables do."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_blocks_meet_when_partitions_stay_apart(spark, uncoalesced, monkeypatch):
    from reelwise.operators import topk
    from reelwise.operators.textmatch import best_word_match

    monkeypatch.setattr(topk, "_ITEMS_AT_ONCE", 7)
    rng = np.random.default_rng(5)
    q = {i: (rng.integers(-2, 3, size=3) * rng.integers(1, 9)).astype(float) for i in range(40)}
    items = {i: (rng.integers(-2, 3, size=3) * rng.integers(1, 9)).astype(float) for i in range(60)}
    exclude = {(a, b) for a in q for b in items if (a + b) % 4 == 0}
    got = top_k_inner_product(
        spark.createDataFrame([(a, v.tolist()) for a, v in q.items()], "u long, vec array<double>"),
        spark.createDataFrame([(b, v.tolist()) for b, v in items.items()], "m long, vec array<double>"),
        3, query_key="u", item_key="m", exclude=spark.createDataFrame(sorted(exclude), "u long, m long"),
        q_block_rows=9, i_block_rows=40,
    )
    assert rows_of(got.select("u", "rank", "m", "score")) == _brute_top_k(q, items, 3, exclude)

    words = spark.createDataFrame([(f"w{i}", [f"w{i}"]) for i in range(30)], "query string, toks array<string>")
    names = spark.createDataFrame([(i, [f"w{i}", "film"]) for i in range(30)], "movie_id long, toks array<string>")
    matched = best_word_match(words, names, q_block_rows=7, m_block_rows=9)
    assert rows_of(matched) == sorted(((f"w{i}", i, 1) for i in range(30)), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_movies_fixed_model_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(R.top_movies_fixed_model(spark, data_dir), data_dir, R.TOP_MOVIES_FIXED_MODEL_SQL)


def test_model_run_without_rows_gives_no_external_ids(spark, sf001):
    assert R.recommended_external_ids(spark, sf001, model_run="never-saved").collect() == []


def test_recommended_external_ids_matches_sql(spark, sf001):
    assert_matches_sql(R.recommended_external_ids(spark, sf001), sf001, R.RECOMMENDED_EXTERNAL_IDS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recommended_posters_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(R.recommended_posters(spark, data_dir), data_dir, R.RECOMMENDED_POSTERS_SQL)


def test_recommended_posters_keep_rank_and_rows(spark, sf001):
    posters = R.recommended_posters(spark, sf001).collect()
    keys = [(r.user_id, r.rank) for r in posters]
    assert len(keys) == len(set(keys))
    top = {(r.user_id, r.rank): r.movie_id for r in R.top_movies_fixed_model(spark, sf001).collect()}
    for r in posters:
        assert top[(r.user_id, r.rank)] == r.movie_id


def _numpy_solve(rows, factors, reg):
    a = sum(np.outer(factors[m], factors[m]) for m, _ in rows) + reg * len(rows) * np.eye(8)
    b = sum(r * factors[m] for m, r in rows)
    return np.linalg.solve(a, b)


def test_fold_in_matches_numpy(spark, sf001):
    got = {r.user_id: (np.array(r.factors), r.n_used) for r in R.fold_in_profile_users(spark, sf001).collect()}
    mf = spark.read.parquet(f"{sf001}/model_factors.parquet")
    items = {r.entity_id: np.array(r.factors, dtype=np.float64) for r in
             mf.where("run_id = 'als-r8-20261115' AND kind = 'item'").collect()}
    latest = R.latest_profile_rows(spark.read.parquet(f"{sf001}/profile_ratings.parquet")).collect()
    per_user = {}
    for r in latest:
        if r.movie_id in items:
            per_user.setdefault(r.user_id, []).append((r.movie_id, r.rating))
    assert set(got) == set(per_user)
    for u, rows in per_user.items():
        x, n = got[u]
        assert n == len(rows)
        assert np.allclose(x, _numpy_solve(rows, items, 0.25), atol=1e-9)


def test_recommend_new_user_invariants(spark, sf001):
    recs = R.recommend_new_user(spark, sf001).collect()
    assert 0 < len(recs) <= 25
    ordered = sorted(recs, key=lambda r: r.rank)
    assert [r.rank for r in ordered] == list(range(1, len(ordered) + 1))
    preds = [(-r.prediction, r.movie_id) for r in ordered]
    assert preds == sorted(preds)
    seen = {r.movie_id for r in spark.read.parquet(f"{sf001}/profile_ratings.parquet").where("user_id = 0").collect()}
    assert not seen & {r.movie_id for r in recs}
    assert all(r.n_ratings >= 25 for r in recs)


def test_recommend_for_profiles_and_sampled_profile(spark, sf001):
    batch = R.recommend_for_profiles(spark, sf001).collect()
    profiles = spark.read.parquet(f"{sf001}/profile_ratings.parquet")
    ratings = spark.read.parquet(f"{sf001}/movie_ratings.parquet")
    seen = {(r.user_id, r.movie_id) for r in profiles.unionByName(ratings).select("user_id", "movie_id").collect()}
    assert batch and not any((r.user_id, r.movie_id) in seen for r in batch)
    assert all(r.n_ratings >= 25 and 1 <= r.rank <= 25 for r in batch)
    sampled = R.recommend_sampled_profile(spark, sf001, user_id=0, n=20, seed=3).collect()
    assert 0 < len(sampled) <= 25 and all(r.n_ratings >= 25 for r in sampled)


def test_unrated_candidates_excludes_seen(spark, sf001):
    pairs = R.unrated_candidates(spark, sf001)
    assert pairs.groupBy("user_id", "movie_id").count().where(F.col("count") > 1).count() == 0


def test_unrated_candidates_come_from_many_tasks(spark, tmp_path):
    rated = "user_id long, movie_id long, rating double, rated_at timestamp"
    tables = {
        "movies": spark.range(300).selectExpr("id AS movie_id", "'A (2000)' AS title", "'Drama' AS genres"),
        "profile_ratings": spark.createDataFrame([(u, u, 4.0, None) for u in range(40)], rated),
        "movie_ratings": spark.createDataFrame([(u, u + 1, 3.0, None) for u in range(80)], rated),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    pairs = R.unrated_candidates(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((p.user_id, p.movie_id) for p in pairs) == [(u, m) for u in range(40) for m in range(300) if m not in (u, u + 1)]
    sizes = Counter(p.task for p in pairs)
    assert len(sizes) >= 16 and max(sizes.values()) < len(pairs) / 4


def test_recommendation_diversity_matches_the_lists(spark, sf001):
    (d,) = R.recommendation_diversity(spark, sf001).collect()
    recs = R.top_movies_fixed_model(spark, sf001).collect()
    users = {r.user_id for r in recs}
    per_movie = {}
    for r in recs:
        per_movie[r.movie_id] = per_movie.get(r.movie_id, 0) + 1
    movies = {r.movie_id: r.genres for r in spark.read.parquet(f"{sf001}/movies.parquet").collect()}
    genres = {g for m in per_movie for g in movies[m].split("|")}
    assert (d.n_users, d.n_rows, d.n_movies, d.n_genres) == (len(users), len(recs), len(per_movie), len(genres))
    assert abs(d.top_share - max(per_movie.values()) / len(users)) < 1e-12
    assert 0 < d.coverage <= 1


def test_top_k_property_random_shapes(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    @settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
    @given(
        n_q=st.integers(1, 12), n_i=st.integers(1, 15), dim=st.integers(1, 3), k=st.integers(1, 6),
        q_block=st.integers(1, 8), i_block=st.integers(1, 8), seed=st.integers(0, 10_000),
    )
    def check(n_q, n_i, dim, k, q_block, i_block, seed):
        rng = np.random.default_rng(seed)
        # made-up small vectors on a coarse grid so ties are common
        q = {i: rng.integers(-2, 3, size=dim).astype(float) for i in range(n_q)}
        items = {100 + i: rng.integers(-2, 3, size=dim).astype(float) for i in range(n_i)}
        exclude = {(a, b) for a in q for b in items if rng.random() < 0.3}
        qdf = spark.createDataFrame([(a, v.tolist()) for a, v in q.items()], "u long, vec array<double>")
        idf = spark.createDataFrame([(b, v.tolist()) for b, v in items.items()], "m long, vec array<double>")
        edf = spark.createDataFrame(sorted(exclude) or [(-1, -1)], "u long, m long")
        got = top_k_inner_product(qdf, idf, k, query_key="u", item_key="m", exclude=edf,
                                  q_block_rows=q_block, i_block_rows=i_block)
        assert rows_of(got.select("u", "rank", "m", "score")) == _brute_top_k(q, items, k, exclude)

    check()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_popular_fallback_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(R.popular_fallback_for_cold_users(spark, data_dir), data_dir,
                       R.POPULAR_FALLBACK_FOR_COLD_USERS_SQL)
