"""Vector operators against brute force on small made-up vectors."""

from __future__ import annotations

import numpy as np

from reelwise.llm.embedding_dedup import fit_codes, link_vectors
from reelwise.llm.graph import connected_components
from reelwise.llm.topk_search import SortedLists, top_inner_products


def test_top_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 5))
    vectors[:5] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([*rows, (900, None), (901, [1, None, 1, 1, 1]), (902, [5])], "vec_id long, vector array<long>")
    got = top_inner_products(df, df.where("vec_id % 50 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 400, 50):
        scores = vectors @ vectors[q]
        others = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(others)]
    assert [tuple(r) for r in got] == expected
    assert top_inner_products(df.limit(0), df, k=5).count() == 0


def test_linked_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:20] + 0.02 * rng.normal(size=(20, 16)), base[:10], base[:1] * 2])
    labels = [i % 3 for i in range(60)] + [i % 3 for i in range(20)] + [i % 3 for i in range(10)] + [1]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, base[0].tolist(), None), (204, [None] * 16, 1)]
    rows = [(i, v.tolist(), c) for i, (v, c) in enumerate(zip(vectors, labels, strict=True))]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    for i in range(len(vectors)):
        assert got[i] == (near[i].sum() - 1, int(np.flatnonzero(near[i])[0]))
    assert all(got[i] == (0, i) for i in range(200, 205))


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_search_stops_once_no_other_can_win():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.pareto(1.5, (5000, 4)) * 100).astype(np.int64) * rng.choice([-1, 1], (5000, 4))
    lists = SortedLists(np.arange(5000), vectors)
    scored, plain = [], lists.scores
    lists.scores = lambda rows, query: scored.append(len(rows)) or plain(rows, query)
    for q in range(40):
        ids, found = lists.top(q, vectors[q], 5)
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(5000), -scores)) if i != q][:5]
        assert ids.tolist() == best and found.tolist() == scores[best].tolist()
    assert sum(scored) < 40 * 5000 / 4
    assert lists.top(7, np.zeros(4, dtype=np.int64), 3)[0].tolist() == [0, 1, 2]


def test_codes_find_pairs_of_vectors_that_lean_one_way():
    rng = np.random.default_rng(5)
    width, n = 64, 6000
    common = np.zeros(width)
    common[0] = np.sqrt(0.75)
    sample = common + rng.standard_normal((n, width)) * np.sqrt(0.25 / width)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    codes, bits, tables = fit_codes(sample[:4000], 1_000_000, 0.98, 0.995, seed=3)
    assert bits > 8  # buckets stay small
    away = rng.standard_normal((2000, width))
    one = sample[4000:]
    away -= (away * one).sum(axis=1, keepdims=True) * one
    two = 0.98 * one + np.sqrt(1 - 0.98**2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    found, per_code = np.zeros(len(one), dtype=bool), width // bits
    for t in range(tables):
        mean, projection = codes[t // per_code]
        piece = slice(t % per_code * bits, (t % per_code + 1) * bits)
        found |= (((one - mean) @ projection >= 0) == ((two - mean) @ projection >= 0))[:, piece].all(axis=1)
    assert found.mean() >= 0.99
