"""Near-duplicate embeddings through balanced binary codes.

Iterative quantisation turns vectors into bits: a rotation of the principal
axes is learned that brings the vectors close to the corners of a cube, so the
signs of the rotated values say much about the direction. Pieces of the codes
are the keys of several hash tables; vectors that share a piece are compared
exactly. Piece length follows the number of vectors, and as many tables are
used as find the wanted share of pairs at the limit, measured on a sample.

Equal vectors are compared once. A large bucket is cut into parts that meet in
pairs, and each meeting returns counts and one edge per vector, not its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.graph import connected_components
from reelwise.llm.tables import read_corpus, stored

BUCKET = 500  # vectors per bucket aimed at
PART = 3000  # most vectors of a bucket part, on average


def fit_rotation(sample: np.ndarray, seed: int, steps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): the signs of ``(x - mean) @ projection`` are the bits of ``x``.

    Alternates between the best corners for the rotation and the best rotation
    for the corners, from a random start.
    """
    mean = sample.mean(axis=0)
    centred = sample - mean
    _, axes = np.linalg.eigh(centred.T @ centred)
    turned = centred @ axes
    width = sample.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    for _ in range(steps):
        left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def pairs_at_limit(sample: np.ndarray, min_cosine: float, seed: int, n: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors from the sample, and for each another at exactly ``min_cosine`` to it.

    The odd ones differ in any direction, the even ones in the directions in which the sample varies.
    """
    rng = np.random.default_rng(seed)
    one = sample[rng.integers(0, len(sample), n)]
    away = rng.standard_normal(one.shape)
    away[::2] = (sample[rng.integers(0, len(sample), n)] - sample.mean(axis=0))[::2]
    away -= (away * one).sum(axis=1, keepdims=True) * one
    length = np.linalg.norm(away, axis=1, keepdims=True)
    return one, min_cosine * one + math.sqrt(1 - min_cosine**2) * away / np.maximum(length, 1e-9)


def fit_codes(
    sample: np.ndarray, n_vectors: int, min_cosine: float, recall: float, seed: int, most: int = 64
) -> tuple[list[tuple[np.ndarray, np.ndarray]], int, int]:
    """(rotations, bits per piece, tables): enough tables for a share ``recall`` of pairs at ``min_cosine``.

    Rotations are fitted on one half of the sample, and the share is measured on
    pairs made from the other, as fitted vectors keep their bits more often. Pieces are as long as
    keeps buckets small, or shorter where more than ``most`` tables would be needed.
    """
    width = sample.shape[1]
    bits = min(max(4, math.ceil(math.log2(max(n_vectors, 1) / BUCKET + 1))), width)
    fitted, other = (sample[::2], sample[1::2]) if len(sample) > 1 else (sample, sample)
    one, two = pairs_at_limit(other, min_cosine, seed)

    def enough(missed: np.ndarray) -> bool:
        return max(missed[::2].mean(), missed[1::2].mean()) <= 1 - recall

    codes, same = [], []
    while True:
        missed, tables, per_code = np.ones(len(one), dtype=bool), 0, width // bits
        while not enough(missed) and tables < most:
            nth, piece = divmod(tables, per_code)
            if nth == len(codes):
                mean, projection = fit_rotation(fitted, seed + nth)
                codes.append((mean, projection))
                same.append(((one - mean) @ projection >= 0) == ((two - mean) @ projection >= 0))
            missed &= ~same[nth][:, piece * bits : (piece + 1) * bits].all(axis=1)
            tables += 1
        if bits == 1 or enough(missed):
            return codes[: -(-tables // per_code)], bits, tables
        bits = (bits + 1) // 2


def _linked(left: pd.DataFrame, right: pd.DataFrame, same: bool, table: int, min_cosine: float):
    """Adjacency of two bucket parts: similar enough and in no earlier table's bucket together."""
    a, b = np.stack(left["unit"].to_numpy()), np.stack(right["unit"].to_numpy())
    near = a @ b.T >= min_cosine
    if same:
        np.fill_diagonal(near, False)
    if table and near.any():
        ka, kb = np.stack(left["keys"].to_numpy())[:, :table], np.stack(right["keys"].to_numpy())[:, :table]
        for t in range(table):
            near &= ka[:, t, None] != kb[None, :, t]
    return near


def _smallest_reached(near: np.ndarray, ids: np.ndarray, same: bool) -> np.ndarray:
    """For each node of a two-sided (or, if ``same``, one-sided) graph the smallest id in its component."""
    n = len(near)
    out, open_nodes = ids.copy(), np.ones(len(ids), dtype=bool)
    for start in np.argsort(ids, kind="stable"):
        if not open_nodes[start]:
            continue
        open_nodes[start] = False
        todo = [start]
        while todo:
            at = todo.pop()
            out[at] = ids[start]
            if same:
                new = np.flatnonzero(near[at] & open_nodes)
            elif at < n:
                new = n + np.flatnonzero(near[at] & open_nodes[n:])
            else:
                new = np.flatnonzero(near[:, at - n] & open_nodes[:n])
            open_nodes[new] = False
            todo += new.tolist()
    return out


def link_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, recall: float = 0.995, max_sample: int = 20_000, seed: int = 3
) -> DataFrame:
    """(vec_id, n_links, component_id) for ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels and lengths are equal and their cosine, in
    double precision, is at least ``min_cosine``. ``recall`` is the wanted share of
    pairs at that very limit; closer pairs are found more surely, and nothing
    below it links. The codes are fitted on ``max_sample`` vectors drawn by
    hash; all are indexed. Rows with a null label, or a vector that is null, empty, zero or has a null or
    non-finite component, link with nothing. Rows that repeat an id count as
    further vectors.
    """
    rows = vectors.select("vec_id", "embedding", "label", F.size("embedding").alias("width"))
    number = F.transform("embedding", lambda x: F.coalesce(x.cast("double"), F.lit(math.nan)))
    squares = F.aggregate(number, F.lit(0.0), lambda s, x: s + x * x)
    usable = rows.where("label IS NOT NULL AND embedding IS NOT NULL AND vec_id IS NOT NULL").where(
        (squares > 0) & (squares < math.inf)  # NaN is greater than any number here
    )
    classes = stored(
        usable.groupBy("label", "width", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "vector_classes",
    )
    widths = [r[0] for r in classes.groupBy("width").count().orderBy("width").collect()]
    found = [_links_of_width(classes.where(F.col("width") == w), w, min_cosine, recall, max_sample, seed) for w in widths]
    links = classes.select("id", (F.col("copies") - 1).alias("links"), F.col("id").alias("least"))
    for part in found:
        links = links.union(part)
    links = stored(links, "vector_links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("least").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    per_class = totals.join(components.withColumnRenamed("node", "id"), "id", "left")
    keyed = classes.join(per_class, "id").select(
        "label", "width", "embedding", F.col("links").alias("_links"), F.coalesce("component", "id").alias("_component")
    )
    return rows.join(keyed, ["label", "width", "embedding"], "left").select(
        "vec_id",
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("_component", "vec_id").alias("component_id"),
    )


def _links_of_width(
    classes: DataFrame, width: int, min_cosine: float, recall: float, max_sample: int, seed: int
) -> DataFrame:
    """(id, links, least): links that each table adds to a class, and the smallest id reached by them."""
    n = classes.count()
    drawn = classes.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_sample).select("embedding").toPandas()
    sample = np.stack(drawn["embedding"].to_numpy()).astype(np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    codes, bits, tables = fit_codes(sample, n, min_cosine, recall, seed)
    per_code = width // bits
    powers = 1 << np.arange(bits, dtype=np.int64)

    def encode(batches):
        for batch in batches:
            unit = np.stack(batch["embedding"].to_numpy()).astype(np.float64)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            keys = []
            for mean, projection in codes:
                signs = (unit - mean) @ projection >= 0
                keys += [signs[:, i * bits : (i + 1) * bits] @ powers for i in range(per_code)]
            keys = np.stack(keys[:tables], axis=1)
            yield pd.DataFrame({
                "label": batch["label"], "id": batch["id"], "copies": batch["copies"],
                "unit": list(unit), "keys": list(keys),
            })

    coded = stored(
        classes.select("label", "id", "copies", "embedding").mapInPandas(
            encode, f"label {classes.schema['label'].dataType.simpleString()}, id long, copies long, "
            "unit array<double>, keys array<long>"
        ),
        "vector_codes",
    )
    placed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    parts = placed.groupBy(*bucket).agg(F.count("*").alias("_n")).where("_n > 1").select(
        *bucket, F.ceil(F.col("_n") / PART).cast("int").alias("parts")
    )
    # Part i of a bucket meets each part j, in the group of the two numbers in order.
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meetings = (
        placed.join(parts, bucket).withColumn("part", own)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .withColumn("one", F.least("part", "other")).withColumn("two", F.greatest("part", "other"))
    )

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        one, two, table = int(group["one"].iat[0]), int(group["two"].iat[0]), int(group["table"].iat[0])
        same = one == two
        left = group[group["part"] == one]
        right = left if same else group[group["part"] == two]
        empty = pd.DataFrame({"id": [], "links": [], "least": []}, dtype="int64")
        if not len(left) or not len(right):
            return empty
        near = _linked(left, right, same, table, min_cosine)
        if not near.any():
            return empty
        nodes = left if same else pd.concat([left, right])
        links = near @ right["copies"].to_numpy()
        if not same:
            links = np.concatenate([links, left["copies"].to_numpy() @ near])
        ids = nodes["id"].to_numpy()
        out = pd.DataFrame({"id": ids, "links": links, "least": _smallest_reached(near, ids, same)})
        return out[out["links"] > 0]

    columns = [*bucket, "one", "two", "part", "id", "copies", "unit", "keys"]
    return meetings.select(*columns).groupBy(*bucket, "one", "two").applyInPandas(
        meet, "id long, links long, least long"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding with cosine 0.98 or more, and the vector kept of each connected group."""
    linked = link_vectors(read_corpus(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
