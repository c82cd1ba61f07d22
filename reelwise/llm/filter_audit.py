"""What each filter of a cleaning recipe removes, alone and in every order.

Running five filters in 120 orders would read the corpus 600 times. Instead,
each document becomes a 32-bit word: bit ``s`` is set if the document survives
all filters of subset ``s``. How many survive each subset is then the count of
ones at each bit position, which carry-save adders find for a whole batch of
words at once. Every figure of every order follows from these 32 counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.tables import read_corpus, stored

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, MARKED, COPIED = (1 << i for i in range(5))
# For each combination of failed filters, the subsets that hold none of them.
SURVIVAL_WORDS = np.array([sum(1 << s for s in range(32) if not s & failed) for failed in range(32)], dtype=np.uint32)

_capitals = bytes(range(ord("A"), ord("Z") + 1))
_continuations = bytes(range(0x80, 0xC0))
_marks = re.compile(rb"[#$%&*|]").search
_gap = re.compile(rb"[\x20\x09-\x0D]").search


def count_words(text: bytes, part: int = 1 << 20) -> tuple[int, int]:
    """Words and different words; long texts are taken in parts of about ``part`` bytes."""
    n, different, at = 0, set(), 0
    while at < len(text):
        cut = _gap(text, at + part)
        end = cut.start() if cut else len(text)
        words = text[at:end].split()  # splits bytes at 0x20 and 0x09-0x0D only
        n += len(words)
        different.update(words)
        at = end
    return n, len(different)


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, as a sum of the constants above."""
    words, different = count_words(text)
    capitals = len(text) - len(text.translate(None, _capitals))
    characters = len(text.translate(None, _continuations))
    return (
        SHORT * (words < 50)
        + REPETITIVE * (100 * different < 65 * words)
        + SHOUTING * (100 * capitals > 5 * characters)
        + MARKED * (_marks(text) is not None)
    )


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first.

    A carry-save adder turns three words of equal weight into one of that weight
    and one of twice the weight, for all bit positions at once. At most two
    words of each weight are left to be read bit by bit.
    """
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = [words[:0]]
        while (third := len(words) // 3) > 0:
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            words = np.concatenate([odd ^ c, words[3 * third :]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def mark_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) per row of ``docs`` (doc_id, text, source).

    A text is a copy if an equal one has a smaller id anywhere in the table;
    null counts as an empty text, and a null id never makes or is a copy. The
    copies of a text are never gathered: its smallest id is, and rows look
    themselves up among these ids.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(map(failed_filters, texts), pa.int32()),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
                names=["doc_id", "part", "failed", "digest"],
            )

    texts = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part"))
    own = stored(texts.mapInArrow(judge, "doc_id long, part string, failed int, digest binary"), "filter_marks")
    first = own.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(0).alias("copied"))
    copied = F.when(F.col("doc_id").isNotNull(), F.coalesce("copied", F.lit(COPIED))).otherwise(0)
    return own.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("failed") + copied).alias("failed"))


def survivors(marked: DataFrame) -> DataFrame:
    """Per part, how many documents survive each subset of the filters.

    ``marked`` has ``part``, ``failed`` and the booleans ``good`` and ``toxic``;
    ``kept``, ``good`` and ``toxic`` hold 32 counts each, of all documents and
    of those with the label. Each batch is counted before the shuffle.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for part, own in batch.groupby("part"):
                words = SURVIVAL_WORDS[own["failed"].to_numpy()]
                masks = own["good"].to_numpy(dtype=bool), own["toxic"].to_numpy(dtype=bool)
                rows.append((part, count_bits(words), *(count_bits(words[m]) for m in masks)))
            yield pd.DataFrame(rows, columns=["part", "kept", "good", "toxic"])

    counts = marked.select("part", "failed", "good", "toxic").mapInPandas(
        count, "part string, kept array<long>, good array<long>, toxic array<long>"
    )
    sums = [
        F.array(*(F.sum(F.col(name)[s]) for s in range(32))).alias(name) for name in ("kept", "good", "toxic")
    ]
    return counts.groupBy("part").agg(*sums)


def audit_orders(counts: DataFrame) -> DataFrame:
    """The report on every order and step, from the counts of :func:`survivors`.

    ``kept`` documents are left after the step and ``removed`` ones leave in it.
    ``redundant`` ones fail its filter but left earlier; ``unique_fails`` fail
    no other filter. ``good_lost`` and ``toxic_lost`` are the removed ones with
    the label; ``shapley`` sums what the filter removes over all orders.
    """
    orders = list(permutations(range(len(FILTERS))))
    names = ["".join(FILTERS[f] for f in order) for order in orders]
    filters = np.array(orders)
    after = np.cumsum(1 << filters, axis=1)
    before = after - (1 << filters)
    everything = (1 << len(FILTERS)) - 1

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, *lists in batch[["part", "kept", "good", "toxic"]].itertuples(index=False):
                kept, good, toxic = map(np.asarray, lists)
                removed = kept[before] - kept[after]
                shapley = np.bincount(filters.ravel(), weights=removed.ravel()).astype(np.int64)
                yield pd.DataFrame({
                    "part": part,
                    "filter_order": np.repeat(names, len(FILTERS)),
                    "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders)),
                    "kept": kept[after].ravel(),
                    "removed": removed.ravel(),
                    "redundant": (kept[0] - kept[1 << filters] - removed).ravel(),
                    "unique_fails": (kept[everything - (1 << filters)] - kept[everything]).ravel(),
                    "good_lost": (good[before] - good[after]).ravel(),
                    "toxic_lost": (toxic[before] - toxic[after]).ravel(),
                    "shapley": shapley[filters].ravel(),
                })

    return counts.mapInPandas(
        report,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long,"
        " good_lost long, toxic_lost long, shapley long",
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The report of :func:`audit_orders` per source of ``docs``; a null source is the part ''.

    Filters: A under 50 words, B under 65 % different words, C over 5 % capitals
    A-Z, D one of ``#$%&*|``, E a copy of a text with a smaller id. ``labels``
    (doc_id, quality, toxic) may miss documents and repeat ids; a mark of 1 in
    any row counts. Rows that repeat count once each. No documents, no rows.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    marked = mark_failures(docs).join(marks, "doc_id", "left").select(
        "part", "failed", *(F.coalesce(F.col(c) == 1, F.lit(False)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic")))
    )
    return audit_orders(survivors(marked))


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact on all documents, by source, for every order in which they can run."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "source")
    return audit_filters(docs, read_corpus(spark, data_dir, "labels", "doc_id", "quality", "toxic"))
