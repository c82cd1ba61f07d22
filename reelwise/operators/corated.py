"""How alike the same users rate two movies, as a blocked sparse matrix product.

Ratings are a sparse users x movies matrix. The sums behind a correlation
(count, values, squares and products over the users two movies share) are
products of that matrix with itself. Pairing each user's ratings directly would
shuffle a row per pair. Instead, movies are dealt into blocks, and a user's
ratings move as one packed list to the blocks of that user's own movies, where
all pairs are added up in place.

Each pair is added where the rarer of its movies lives, and a list holds only
movies more popular than the first one that its block needs. So a blockbuster,
which nearly every user has rated, brings its block next to no work. Where a
block still has too many pairs for a task, its users are split as well and the
partial sums added afterwards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelwise.operators.indexing import dense_index
from reelwise.session import checkpointed

_SUMS = ["n", "x", "y", "xx", "yy", "xy"]
# Work on about this many pairs of ratings at a time.
_PAIRS_PER_CHUNK = 2_000_000
# Ratings travel as one number: the movie's place by popularity, and the stars in the lowest bits.
_STAR_BITS = 10


def _by_key(key: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and the columns of ``sums`` added up for each."""
    if not len(key):
        return key, sums
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return key[first], np.add.reduceat(sums[:, order], first, axis=1)


def _add_pairs(start: np.ndarray, end: np.ndarray, place: np.ndarray, stars: np.ndarray, least: int) -> np.ndarray:
    """Two places and the six sums (as rows) of each pair of movies that at least ``least`` users share.

    Each rating at ``start`` is paired with those behind it up to ``end``.
    """
    order = np.argsort(place[start], kind="stable")  # a movie's pairs are complete once the next movie begins
    start, n = start[order], (end - start - 1)[order]
    done = np.cumsum(n)
    key, sums, found, at = np.zeros(0, dtype=np.int64), np.zeros((len(_SUMS), 0), dtype=np.int64), [], 0
    while at < len(start):
        before = done[at] - n[at]
        upto = max(at + 1, int(np.searchsorted(done, before + _PAIRS_PER_CHUNK, "right")))
        own = np.repeat(start[at:upto], n[at:upto])
        other = own + 1 + np.arange(len(own)) - np.repeat(done[at:upto] - n[at:upto] - before, n[at:upto])
        x, y = stars[own], stars[other]
        new_key, new_sums = _by_key((place[own] << 32) | place[other], np.stack([np.ones_like(x), x, y, x * x, y * y, x * y]))
        key, sums = _by_key(np.append(key, new_key), np.append(sums, new_sums, axis=1))
        complete = key >> 32 != place[start[upto]] if upto < len(start) else np.ones(len(key), dtype=bool)
        enough = complete & (sums[0] >= least)
        found.append(np.vstack([key[enough] >> 32, key[enough] & 0xFFFFFFFF, sums[:, enough]]))
        key, sums, at = key[~complete], sums[:, ~complete], upto
    return np.hstack(found) if found else np.zeros((2 + len(_SUMS), 0), dtype=np.int64)


def _user_lists(ratings: DataFrame, places: DataFrame) -> DataFrame:
    """(user_id, list): each user's ratings of two or more movies, packed, the rarest movie first."""
    packed = ratings.join(places, "movie_id").select("user_id", (F.shiftleft("place", _STAR_BITS) + F.col("stars")).alias("packed"))
    return packed.groupBy("user_id").agg(F.sort_array(F.collect_list("packed")).alias("list")).where(F.size("list") > 1)


def _deal(lists: DataFrame, blocks: int) -> DataFrame:
    """One row per list and block of its movies but the last, with the place of the ``first`` movie there."""
    block_of = F.transform("list", lambda v: F.pmod(F.shiftright(v, _STAR_BITS), F.lit(blocks)).cast("int"))
    dealt = lists.select("user_id", "list", block_of.alias("blocks"))
    dealt = dealt.select("*", F.explode(F.array_distinct(F.slice("blocks", F.lit(1), F.size("list") - 1))).alias("block"))
    return dealt.withColumn("first", F.array_position("blocks", F.col("block")).cast("int"))


def co_rated_sums(
    ratings: DataFrame, min_users: int, movies_per_block: int = 4096, ratings_per_task: int = 8_000_000
) -> DataFrame:
    """(a, b, n, x, y, xx, yy, xy) for every two movies a < b that at least ``min_users`` users rated.

    ``ratings`` has one row per user and movie: user_id, movie_id, and ``stars``, a
    whole number from 0 to 1023. ``x`` belongs to ``a`` and ``y`` to ``b``; all sums are exact.
    """
    ratings = checkpointed(ratings.select("user_id", "movie_id", "stars"))
    popular = ratings.groupBy("movie_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_users)
    places = dense_index(popular.select(F.struct("n", "movie_id").alias("key")), "key", "place")
    places = checkpointed(places.select("key.movie_id", "place"))
    lists = checkpointed(_user_lists(ratings, places))
    size = F.size("list").cast("long")
    most = lists.agg(F.sum(size * (size - 1) / 2)).first()[0] or 0  # ratings that move if no two movies share a block
    movies = places.count()
    parallel = ratings.sparkSession.sparkContext.defaultParallelism
    blocks = max(parallel, math.ceil(movies / movies_per_block), math.ceil(2 * most / ratings_per_task))
    blocks = max(1, min(blocks, movies))
    dealt = _deal(lists, blocks)
    load = dealt.groupBy("block").agg(F.sum(F.size("list") - F.col("first") + 1).alias("load"))
    shares = checkpointed(load.select("block", F.ceil(F.col("load") / ratings_per_task).alias("shares")))
    split = (shares.agg(F.max("shares")).first()[0] or 1) > 1
    dealt = dealt.join(F.broadcast(shares), "block").select(  # one row per block
        "block", "shares", F.pmod(F.xxhash64("user_id"), "shares").alias("share"),
        F.slice("list", F.col("first"), F.size("list")).alias("list"),
    )

    def add(task: pa.Table) -> pa.Table:
        block, whole = task["block"][0].as_py(), task["shares"][0].as_py() == 1
        lists = pa.concat_arrays(task["list"].chunks)
        offsets, packed = lists.offsets.to_numpy(), lists.values.to_numpy()
        place, stars = packed >> _STAR_BITS, packed & ((1 << _STAR_BITS) - 1)
        end = np.zeros(len(packed), dtype=np.int64)
        end[offsets[0] : offsets[-1]] = np.repeat(offsets[1:], np.diff(offsets))
        start = np.flatnonzero((place % blocks == block) & (end - np.arange(len(packed)) > 1))
        # Of a block with several shares, only the total tells.
        sums = _add_pairs(start, end[start], place, stars, min_users if whole else 1)
        return pa.table(dict(zip(["p", "q", *_SUMS], sums, strict=True)))

    sums = dealt.groupBy("block", "share").applyInArrow(add, ", ".join(f"{c} long" for c in ("p", "q", *_SUMS)))
    if split:
        sums = sums.groupBy("p", "q").agg(*(F.sum(s).alias(s) for s in _SUMS)).where(F.col("n") >= min_users)
    for side, movie in (("p", "a"), ("q", "b")):
        sums = sums.join(places.select(F.col("place").alias(side), F.col("movie_id").alias(movie)), side)
    swapped = F.col("a") > F.col("b")
    turned = {"x": "y", "y": "x", "xx": "yy", "yy": "xx"}
    return sums.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        *(F.when(swapped, F.col(turned.get(s, s))).otherwise(F.col(s)).alias(s) for s in _SUMS),
    )


def most_alike(ratings: DataFrame, k: int = 25, min_users: int = 25, **blocks: int) -> DataFrame:
    """Per movie the ``k`` others whose ratings correlate most over the users who rated both.

    Returns (movie_id, rank, similar_movie_id, similarity, n_users). Only positive
    correlations over at least ``min_users`` users count; where one movie got the
    same rating from all of these, there is none. Ties go to the smaller id.
    """
    n, x, y, xx, yy, xy = (F.col(s).cast("double") for s in _SUMS)
    spread = (n * xx - x * x) * (n * yy - y * y)
    pairs = (
        co_rated_sums(ratings, min_users, **blocks)
        .where(spread > 0)
        .select("a", "b", F.round((n * xy - x * y) / F.sqrt(spread), 9).alias("similarity"), F.col("n").alias("n_users"))
        .where("similarity > 0")
    )
    sides = F.explode(F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_movie_id")),
                              F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_movie_id")))).alias("_side")
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    return (
        pairs.select(sides, "similarity", "n_users").select("_side.*", "similarity", "n_users")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("movie_id", "rank", "similar_movie_id", "similarity", "n_users")
    )
