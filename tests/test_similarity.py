"""Poster neighbour jobs against NumPy brute force."""

from __future__ import annotations

import numpy as np
import pytest

from reelwise.plans import posters as P


def _latest(spark, data_dir):
    rows = P.latest_poster_vectors(spark, data_dir).collect()
    return {r.ext_id: np.array(r.features, dtype=np.float64) for r in rows}


def _top(scores, k):
    return sorted(scores, key=lambda t: (-t[1], t[0]))[:k]


def test_all_scores_come_in_pieces(spark, monkeypatch):
    from reelwise.operators import topk

    monkeypatch.setattr(topk, "_SCORES_PER_CHUNK", 40)
    rng = np.random.default_rng(2)
    q, items = rng.normal(size=(30, 3)), rng.normal(size=(50, 3))
    items[7] = 0
    got = topk.all_scores(
        spark.createDataFrame([(f"q{i}", v.tolist()) for i, v in enumerate(q)], "query string, vec array<double>"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "ext_id long, vec array<double>"),
        query_key="query", item_key="ext_id", q_block_rows=11, i_block_rows=20,
    ).collect()
    assert {(r.query, r.ext_id) for r in got} == {(f"q{a}", b) for a in range(30) for b in range(50)} and len(got) == 1500
    for r in got:
        one, two = q[int(r.query[1:])], items[r.ext_id]
        assert r.dot == pytest.approx(one @ two)
        assert r.cosine == (None if r.ext_id == 7 else pytest.approx(one @ two / np.linalg.norm(one) / np.linalg.norm(two)))


def test_approximate_neighbours_of_tiny_tables(spark):
    from reelwise.operators.ann import approximate_cosine_neighbors

    empty = spark.createDataFrame([], "ext_id long, features array<float>")
    assert approximate_cosine_neighbors(empty).count() == 0
    one = spark.createDataFrame([(1, [1.0, 2.0])], "ext_id long, features array<float>")
    assert approximate_cosine_neighbors(one).count() == 0
    three = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "ext_id long, features array<float>")
    got = {(r.ext_id, r.rank): r.neighbor_ext_id for r in approximate_cosine_neighbors(three).collect()}
    assert got[(1, 1)] == 3 and got[(2, 1)] == 3 and len(got) == 6
