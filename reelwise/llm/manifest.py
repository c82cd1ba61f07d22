"""A Merkle tree over a corpus: one digest for all of it, and a proof per document.

Each group of documents (a language, say) has a tree of its own, and the roots
of these form the tree of the corpus. A node is the SHA-256 of up to eight
neighbours below it, all as hexadecimal text. Whoever holds the root can check
one document from its proof, the neighbours on its way up, without the others.

Neighbours are taken in blocks of ``8 ** height``. Going up, each block shrinks
to one node, and the nodes of all blocks form the next, much shorter list. Going
down, each block is cogrouped with the few outer nodes on its way to the root,
so one function call rebuilds the block's inside, joins both parts of the proofs
and folds them. No call sees more than a block, however long a group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm.tables import fold, read_corpus, stored

WIDTH = 8
HEIGHT = 4  # levels per block: 4,096 nodes

# The outer part of a proof, from the block to the root: the neighbours before and after each node on the way.
_OUTER = "tree string, block long, subroot string, root string, before array<string>, after array<string>"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: per column the length in bytes, a colon and the value, or a dash for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and its neighbours on each level, as joined text."""
    for left, right in zip(before, after, strict=True):
        leaf = _digest(left + leaf + right)
    return leaf


def _levels(nodes: list[str], size: int, height: int) -> Iterator[list[str]]:
    """The joined runs of each level above ``nodes``, a block of a list of ``size`` nodes."""
    for _ in range(height):
        if size == 1:
            break
        runs = ["".join(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
        yield runs
        nodes, size = [_digest(run) for run in runs], -(-size // WIDTH)


def number_nodes(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``place``, the position within ``tree`` by ``order``, and ``size``, the tree's length.

    Rows are sorted across partitions and stored; then only the number of rows
    per tree and partition is needed to continue the count from one to the next.
    """
    row = F.monotonically_increasing_id()  # partition in the upper bits, row in the lower 33
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = stored(ordered.withColumn("_row", row), "manifest_nodes").withColumn("_part", F.shiftright("_row", 33))
    parts = ordered.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        "tree", "_part", "_first", F.coalesce(earlier, F.lit(0)).alias("_earlier"), F.sum("_rows").over(tree).alias("size")
    )
    parts = stored(parts, "manifest_parts")  # one row per partition and tree in it; Spark joins by the size it finds
    place = F.col("_earlier") + F.col("_row") - F.col("_first")
    return ordered.join(parts, ["tree", "_part"]).withColumn("place", place).drop("_row", "_part", "_first", "_earlier")


def _shrink(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each block of ``nodes`` (tree, place, size, node), as nodes of the next list."""
    width = WIDTH**height

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        size = int(block["size"].iloc[0])
        top = block["node"].iloc[0]
        for runs in _levels(block["node"].tolist(), size, height):
            top = _digest(runs[0])
        return pd.DataFrame({"tree": block["tree"].iloc[:1], "place": block["block"].iloc[0], "size": -(-size // width), "node": top})

    blocks = nodes.select("tree", F.expr(f"place div {width}").alias("block"), "place", "size", "node")
    tops = blocks.groupBy("tree", "block").applyInPandas(reduce, "tree string, place long, size long, node string")
    return stored(tops, "manifest_nodes")


def _exchange(nodes: DataFrame, outer: DataFrame, height: int, finish, schema: str) -> DataFrame:
    """Cogroup blocks of ``nodes`` with the way from each block to the root, and ``finish`` both together.

    ``finish`` gets the block's rows in order, their neighbours (before, after) on
    every level up to the root, and the row of ``outer``.
    """

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = list(_levels(block["node"].tolist(), int(block["size"].iloc[0]), height))
        before = [[] for _ in range(len(block))]
        after = [[] for _ in range(len(block))]
        for i in range(len(block)):
            at = i
            for runs in levels:
                at, own = divmod(at, WIDTH)
                before[i].append(runs[at][: 64 * own])
                after[i].append(runs[at][64 * own + 64 :])
            before[i].extend(above["before"])
            after[i].extend(above["after"])
        return finish(block, before, after, above)

    blocks = nodes.withColumn("block", F.expr(f"place div {WIDTH**height}"))
    return blocks.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def _climb(nodes: DataFrame, height: int) -> DataFrame:
    """For each node of the lists ``nodes`` its way to its tree's root, in the form of ``_OUTER``."""
    if nodes.agg(F.max("size")).first()[0] in (None, 1):
        none = F.array().cast("array<string>")
        return nodes.select(
            "tree", F.col("place").alias("block"), F.col("node").alias("subroot"), F.col("node").alias("root"),
            none.alias("before"), none.alias("after"),
        )

    def finish(block: pd.DataFrame, before: list, after: list, above: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "tree": block["tree"], "block": block["place"], "subroot": above["subroot"], "root": above["root"],
            "before": before, "after": after,
        })

    return stored(_exchange(nodes, _climb(_shrink(nodes, height), height), height, finish, _OUTER), "manifest_ways")


def prove_rows(leaves: DataFrame, neighbours: bool = True, height: int = HEIGHT) -> DataFrame:
    """The manifest of ``leaves`` (tree, key, leaf, claimed): each row's proof, and whether a claim passes it.

    Trees are ordered by name, null first; within one, rows by ``key``, null
    first, and rows with the same key by ``leaf``. ``before`` and ``after`` hold
    the neighbours on each level up to ``root``, which :func:`fold_proof` takes; they
    are left out without ``neighbours``. ``proof_sha256`` is the digest of them
    in their order, and ``folded_root`` what ``claimed``, a leaf digest that
    someone presents for the row, leads to. No leaves, no rows.
    """
    # A name that sorts before all others stands for null, which joins would lose.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    nodes = number_nodes(named.withColumnRenamed("leaf", "node"), "key", "node")
    tops = _shrink(nodes, height)
    ways = _climb(tops, height)
    subroots = ways.groupBy("tree").agg(F.first("root").alias("node"))
    crown = number_nodes(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    names = crown.select(F.col("name").alias("tree"), F.col("place").alias("_place"))
    top = _climb(crown.drop("name"), height).select(
        F.col("block").alias("_place"), F.col("root").alias("_root"), F.col("before").alias("_before"), F.col("after").alias("_after")
    )
    outer = ways.join(names.join(top, "_place"), "tree").select(
        "tree", "block", "subroot", F.col("_root").alias("root"),
        F.concat("before", "_before").alias("before"), F.concat("after", "_after").alias("after"),
    )

    def finish(block: pd.DataFrame, before: list, after: list, above: pd.Series) -> pd.DataFrame:
        pairs = list(zip(before, after, strict=True))
        rows = pd.DataFrame({
            "tree": above["tree"][1:] if above["tree"] else None,
            "key": block["key"],
            "leaf": block["node"],
            "subroot": above["subroot"],
            "root": above["root"],
            "proof_sha256": [_digest("".join(map("".join, zip(*pair, strict=True)))) for pair in pairs],
            "folded_root": [fold_proof(claim, *pair) for claim, pair in zip(block["claimed"], pairs, strict=True)],
        })
        return rows.assign(before=before, after=after) if neighbours else rows

    key = leaves.schema["key"].dataType.simpleString()
    schema = f"tree string, key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _exchange(nodes, outer, height, finish, schema + ", before array<string>, after array<string>" * neighbours)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, by language, and a trial of it: a third of the texts is presented in lower case."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    others = "doc_id", "source", "lang", "n_chars"
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select(
        F.col("lang").alias("tree"), F.col("doc_id").alias("key"), leaf_digest(*others, "text").alias("leaf"),
        F.when(fold("doc_id", 3) == 0, leaf_digest(*others, lowered)).alias("_changed"),
    )
    leaves = stored(leaves.select("tree", "key", "leaf", F.coalesce("_changed", "leaf").alias("claimed")), "manifest_leaves")
    proofs = prove_rows(leaves, neighbours=False)
    return proofs.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
