"""Near-duplicate documents by a vertically partitioned n-gram join.

A document is its set of word n-grams. All n-grams have one global order, the
frequent ones last, and every set is sorted by it. Similar sets must share an
n-gram early in that order, which gives the candidate pairs. All n-grams are
also dealt to fragments, which hold equal shares of every set: the overlap of a
pair is counted in each fragment apart, and the counts are summed. Most pairs
miss too much in the first fragment, so only few sets are needed whole.

Connected groups are wanted, not all pairs within them. Equal sets are one
node. First each node is compared with one other, the node that has a shared
n-gram earliest. Only then are the remaining candidates compared, those that
are still in different groups. A large group of copies thus costs one
comparison for each, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.graph import connected_components
from reelwise.llm.tables import discard, read_corpus, stored, with_ids
from reelwise.llm.words import distinct, mix, sequence_hashes, word_hashes

FRAGMENTS = 4
_ARROW = {"long": pa.int64(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}
_BATCH = 3_000_000  # n-grams counted together when looking for frequent ones


def _map_sets(docs: DataFrame, words: int, row: Callable, schema: str) -> DataFrame:
    """Apply ``row(id, distinct n-gram hashes) -> rows`` to each (doc_id, text)."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = [_ARROW[c.split()[1]] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = [
                    r for i, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for r in row(i, distinct(sequence_hashes(word_hashes(text.as_py()), words)))
                ]
                columns = zip(*rows, strict=True) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names
                )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def frequent_ngrams(docs: DataFrame, words: int, most: int) -> np.ndarray:
    """Hashes of up to ``most`` n-grams that many documents hold, rarest first.

    Counts n-grams that occur again within a batch of a partition. That
    suffices for an order: any order gives the same result, a good one saves
    comparisons.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def repeated() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            again = counts > 2
            return pa.RecordBatch.from_arrays(
                [pa.array(values[again].view(np.int64)), pa.array(counts[again].astype(np.int64))], names=["ngram", "n"]
            )

        for batch in batches:
            for text in batch.column(0):
                held.append(distinct(sequence_hashes(word_hashes(text.as_py()), words)))
                size += len(held[-1])
                if size >= _BATCH:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "ngram long, n long")
    top = counts.groupBy("ngram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "ngram").limit(most)
    return np.array([r[0] for r in reversed(top.select("ngram").collect())], dtype=np.int64).view(np.uint64)


class GlobalOrder:
    """Places n-gram hashes in the global order: signed numbers, frequent n-grams from 0 on."""

    def __init__(self, frequent: np.ndarray):
        self.rank = np.argsort(frequent, kind="stable")
        self.frequent = frequent[self.rank]
        self.maybe = np.zeros(1 << 22, dtype=bool)  # by the first 22 bits, to look up few in vain
        self.maybe[frequent >> np.uint64(42)] = True

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Sorted places of a set given in order of its hashes."""
        out = (ngrams >> np.uint64(1)).view(np.int64) + np.iinfo(np.int64).min
        look = np.flatnonzero(self.maybe[ngrams >> np.uint64(42)])
        if len(look):
            at = np.minimum(np.searchsorted(self.frequent, ngrams[look]), len(self.frequent) - 1)
            known = self.frequent[at] == ngrams[look]
            out = np.append(np.delete(out, look[known]), np.sort(self.rank[at[known]]))
        return out


def _enough(a: str, b: str, percent: int, common: Column) -> Column:
    """Whether ``common`` n-grams make sets of the sizes ``a`` and ``b`` similar enough."""
    return common * (100 + percent) >= (F.col(a) + F.col(b)) * percent


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80, max_frequent: int = 1 << 18) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link if their sets of ``words``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest id that links reach. A text with fewer words has one n-gram, all
    its words. Null, empty and blank texts have none and link with nothing.
    ``max_frequent`` bounds the n-grams placed last in the global order.
    Rows with a null id are left out; rows that repeat an id keep their own row.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")

    def sign(i: int, ngrams: np.ndarray) -> list[tuple]:
        one, two = mix(ngrams).sum(dtype=np.uint64), mix(ngrams + np.uint64(1)).sum(dtype=np.uint64)
        return [(i, len(ngrams), int(one.view(np.int64)), int(two.view(np.int64)))]

    signed = stored(_map_sets(docs, words, sign, "doc_id long, n long, one long, two long"), "ngram_sets")
    same_set = ["n", "one", "two"]
    nodes = signed.where("n > 0").groupBy(*same_set).agg(F.min("doc_id").alias("id"))

    order = GlobalOrder(frequent_ngrams(docs, words, max_frequent))

    def first_places(i: int, ngrams: np.ndarray) -> list[tuple]:
        n = len(ngrams)
        return [(i, n, order.places(ngrams)[: n - -(-percent * n // 100) + 1])] if n else []

    prefixes = _map_sets(docs, words, first_places, "id long, n long, places array<long>")
    prefixes = stored(prefixes.join(nodes.select("id"), "id", "left_semi"), "ngram_prefixes")
    places = prefixes.select("id", "n", F.posexplode("places").alias("at", "place")).repartition("place")

    # The first candidate of each node: whoever holds one of its early n-grams earliest.
    early = places.groupBy("place").agg(F.min(F.struct("at", "id", "n")).alias("hub"), F.count("*").alias("holders"))
    shared = places.join(early.where("holders > 1").drop("holders"), "place")
    shared = stored(shared, "ngram_shared")
    discard(prefixes)
    left = F.least(F.col("n") - F.col("at"), F.col("hub.n") - F.col("hub.at"))
    pairs = shared.where("id <> hub.id").where(_enough("n", "hub.n", percent, left)).groupBy("id", "n").agg(
        F.min("hub").alias("hub")
    ).select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b"))

    def overlaps(pairs: DataFrame, wanted: range) -> tuple[DataFrame, DataFrame]:
        """``pairs`` with (held_a, held_b, shared) for each fragment in ``wanted``, and the stored fragments."""

        def fragments(i: int, ngrams: np.ndarray) -> list[tuple]:
            held = order.places(ngrams)
            return [(i, k, held[held % FRAGMENTS == k]) for k in wanted]

        a, b = (pairs.select(F.col(side).alias("doc_id")).distinct() for side in "ab")
        pieces = _map_sets(with_ids(docs, a.union(b).distinct()), words, fragments, "doc_id long, fragment int, places array<long>")
        pieces = stored(pieces, "ngram_fragments")
        one, two = (
            with_ids(pieces, ids).select(F.col("doc_id").alias(side), "fragment", F.col("places").alias(f"places_{side}"))
            for ids, side in ((a, "a"), (b, "b"))
        )
        counted = pairs.join(one, "a").join(two, ["b", "fragment"]).select(
            *pairs.columns, "fragment", F.size("places_a").alias("held_a"), F.size("places_b").alias("held_b"),
            F.size(F.array_intersect("places_a", "places_b")).alias("shared"),
        )
        return counted.distinct(), pieces

    def similar(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose overlaps, counted per fragment and summed, suffice."""
        pairs = stored(pairs, "ngram_pairs")
        begun, pieces = overlaps(pairs, range(1))
        # Most pairs that aren't similar miss so much here that the other fragments can't make up for it.
        most = F.col("shared") + F.least(F.col("n_a") - F.col("held_a"), F.col("n_b") - F.col("held_b"))
        left = begun.where(_enough("n_a", "n_b", percent, most)).select("a", "n_a", "b", "n_b", F.col("shared").alias("first"))
        left = stored(left, "ngram_pairs_left")
        discard(pairs, pieces)
        counted, pieces = overlaps(left, range(1, FRAGMENTS))
        summed = counted.groupBy("a", "n_a", "b", "n_b", "first").agg(F.sum("shared").alias("others"))
        links = summed.where(_enough("n_a", "n_b", percent, F.col("first") + F.col("others"))).select("a", "b")
        links = stored(links, "ngram_links")
        discard(left, pieces)
        return links

    links = similar(pairs)

    # What is left: candidates in different groups.
    groups = connected_components(links).withColumnRenamed("node", "id")
    grouped = shared.join(groups, "id", "left").select(
        "place", "at", "id", "n", F.coalesce("component", "id").alias("component")
    )
    mixed = grouped.groupBy("place").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.mode("component", True).alias("common")
    ).where("x < y")
    open_places = stored(grouped.join(mixed.select("place", "common"), "place"), "ngram_open")
    discard(shared)
    across = _across_groups(open_places, percent)
    every = links.union(similar(across))
    discard(open_places)

    components = connected_components(every).withColumnRenamed("node", "id")
    found = nodes.join(components, "id", "left").select(*same_set, F.coalesce("component", "id").alias("_component"))
    return signed.join(found, same_set, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_component", "doc_id").alias("component_id")
    )


def _across_groups(open_places: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, n_a, b, n_b) of sets in different components that may link, from the places they share.

    At the first place that two similar sets share, both still have all common
    n-grams ahead, so a set that comes to a place late meets nobody there. Only
    members of other components than a place's commonest look for partners: a
    large group isn't compared with itself.
    """
    columns = "at", "id", "n", "component"
    a = open_places.where("component <> common").select("place", "common", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = open_places.select("place", *(F.col(c).alias(f"{c}_b") for c in columns))
    ahead = F.least(F.col("n_a") - F.col("at_a"), F.col("n_b") - F.col("at_b"))
    once = F.expr("component_a <> component_b AND (id_a < id_b OR component_b = common)")
    met = a.join(b, (a["place"] == b["place"]) & once & _enough("n_a", "n_b", percent, ahead))
    return met.select(F.col("id_a").alias("a"), "n_a", F.col("id_b").alias("b"), "n_b").distinct()


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each connected group: the one with the smallest id.

    Rows without an id stay; rows that repeat an id stay or go together.
    """
    linked = link_documents(docs, words, percent)
    gone = linked.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 90 of 100 three-word sequences."""
    return link_documents(read_corpus(spark, data_dir, "documents", "doc_id", "text"), words=3, percent=90)
