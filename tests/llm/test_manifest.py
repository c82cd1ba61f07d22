"""Merkle manifests against a tree built in one list. All rows are made up for these tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelwise.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of a list of digests, and per digest its neighbours before and after on each level."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for i, place in enumerate(places):
            places[i], own = divmod(place, 8)
            ways[i].append((runs[places[i]][:own], runs[places[i]][own + 1 :]))
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], ways


def expected(leaves: list[tuple]) -> list[tuple]:
    """Sorted (tree, key, leaf, subroot, root, proof digest) of rows (tree, key, leaf)."""
    trees: dict = {}
    for tree, key, leaf in leaves:
        trees.setdefault(tree, []).append((key is not None, key, leaf))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: climb([leaf for *_, leaf in sorted(trees[t])]) for t in names}
    root, tops = climb([built[t][0] for t in names])
    out = []
    for t, top in zip(names, tops, strict=True):
        for (_, key, leaf), way in zip(sorted(trees[t]), built[t][1], strict=True):
            proof = "".join("".join(before + after) for before, after in way + top)
            out.append((str(t), str(key), leaf, built[t][0], root, digest(proof)))
    return sorted(out)


@pytest.mark.parametrize("height", [1, 2, 4])
def test_proofs_equal_plain_tree(spark, height):
    rng = random.Random(height)
    sizes = {None: 9, "": 1, "a": 70, "é": 8, "B": 65, "long": 600}
    leaves = [(t, k * 3, digest(f"{t}{k}")) for t, n in sizes.items() for k in range(n)]
    leaves += [("twice", 5, digest("x")), ("twice", 5, digest("x"))]
    rng.shuffle(leaves)
    df = spark.createDataFrame([(*r, r[2]) for r in leaves], "tree string, key long, leaf string, claimed string")
    rows = manifest.prove_rows(df.repartition(5), height=height).collect()
    got = sorted((str(r.tree), str(r.key), r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows)
    assert got == expected(leaves)
    assert all(r.folded_root == r.root == manifest.fold_proof(r.leaf, r.before, r.after) for r in rows)


def test_changed_leaf_fails(spark):
    df = spark.range(100).select(
        F.lit("t").alias("tree"), F.col("id").alias("key"), manifest.leaf_digest("id").alias("leaf"),
        manifest.leaf_digest(F.when(F.col("id") == 42, -1).otherwise(F.col("id"))).alias("claimed"),
    )
    rows = manifest.prove_rows(df, neighbours=False).collect()
    assert [r.key for r in rows if r.folded_root != r.root] == [42]


def test_leaves_tell_rows_apart(spark):
    rows = [(None, ""), ("", None), ("", ""), ("a", "b"), ("ab", ""), ("-", None), (None, "-"), ("é", "x" * 100_000)]
    df = spark.createDataFrame(rows, "a string, b string").select(manifest.leaf_digest("a", "b").alias("leaf"))
    leaves = [r.leaf for r in df.collect()]
    assert len(set(leaves)) == len(rows)
    assert leaves[0] == digest("-0:") and leaves[7] == digest("2:é100000:" + "x" * 100_000)


def test_no_leaves(spark):
    empty = spark.createDataFrame([], "tree string, key long, leaf string, claimed string")
    assert manifest.prove_rows(empty).count() == 0


def test_document_manifest(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = manifest.document_manifest(spark, sf001).collect()
    assert len(rows) == len(docs) and len({r.root for r in rows}) == 1
    values = ((i, d.source, d.lang, d.n_chars, d.text) for i, d in docs.items())
    texts = {v[0]: "".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in v) for v in values}
    want = expected([(docs[i].lang, i, digest(t)) for i, t in texts.items()])
    assert sorted((str(docs[r.doc_id].lang), str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in rows) == want
    changed = [r for r in rows if not r.verified]
    assert changed and all(any("A" <= c <= "Z" for c in docs[r.doc_id].text) for r in changed)
