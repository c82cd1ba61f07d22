"""Token ids of a corpus in Simple-8b coded files.

A 64-bit word holds a 4-bit selector and 60 data bits, which the selector
splits into as many equal fields as the next ids allow: sixty of one bit, ...,
four of 15, ..., one of 60. An id that needs more than 60 bits is an escape:
its word holds a position in a list of plain 64-bit values. Coding starts anew
every ``BLOCK`` ids and the words at which blocks start are kept, so all blocks
of a batch are coded, and later decoded, at the same time with NumPy.

The files are Parquet, written and committed by Spark: one row per document
with its words, block offsets and escapes, in ascending order of ``doc_id``
within a shard and from shard to shard.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwise.llm.tables import read_corpus, tokenizer_file
from reelwise.session import output_path

BLOCK = 256
# Fields per word by selector; a field has 60 // count bits.
COUNTS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
_TAKES = np.zeros(16, dtype=np.int64)
_TAKES[: len(COUNTS)] = COUNTS
_TAKES[ESCAPE] = 1


def _blocks(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first id, end, list number) of each block of concatenated lists with these sizes."""
    per_list = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(sizes)), per_list)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_list) - per_list, per_list)
    ends = np.cumsum(sizes)
    starts = (ends - sizes)[owner] + nth * BLOCK
    return starts, np.minimum(starts + BLOCK, ends[owner]), owner


def pack(ids: np.ndarray, sizes: np.ndarray) -> list[tuple[bytes, bytes, bytes]]:
    """Code lists of unsigned ids, given end to end; per list (words, block offsets, escapes)."""
    starts, ends, owner = _blocks(sizes)
    best = np.zeros(len(ids), dtype=np.uint8)
    for selector in range(1, len(COUNTS)):
        count = int(COUNTS[selector])
        narrow = ids < np.array(1 << (60 // count), dtype=np.uint64)
        fits = narrow.copy()
        for k in range(1, count):
            fits[:-k] &= narrow[k:]
        if not fits.any():
            break  # more and narrower fields fit nowhere either
        best[fits] = selector
    best[ids >= np.array(1 << 60, dtype=np.uint64)] = ESCAPE

    found, at, end = [], starts, ends
    while len(at):
        found.append(at)
        at = at + _TAKES[best[at]]
        more = at < end
        at, end = at[more], end[more]
    first = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    selectors = best[first]
    words = selectors.astype(np.uint64) << np.uint64(60)
    # The fields of a block's last word may run into the next block; reading ignores those.
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(60, np.uint64)])
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            continue
        count = int(COUNTS[selector])
        for k in range(count):
            words[rows] |= padded[first[rows] + k] << np.uint64(k * (60 // count))

    list_ends = np.cumsum(sizes)
    word_ends = np.searchsorted(first, list_ends)
    word_starts = np.searchsorted(first, list_ends - sizes)
    offsets = (np.searchsorted(first, starts) - word_starts[owner]).astype("<u4")
    cuts = np.searchsorted(owner, np.arange(len(sizes) + 1))
    out = []
    for i in range(len(sizes)):
        own = words[word_starts[i] : word_ends[i]]
        escaped = np.flatnonzero(selectors[word_starts[i] : word_ends[i]] == ESCAPE)
        values = ids[first[word_starts[i] + escaped]]
        own[escaped] |= np.arange(len(escaped), dtype=np.uint64)
        out.append((own.astype("<u8").tobytes(), offsets[cuts[i] : cuts[i + 1]].tobytes(), values.astype("<u8").tobytes()))
    return out


def unpack(lists: list[tuple[bytes, bytes, bytes]], sizes: np.ndarray) -> np.ndarray:
    """The ids of all lists, end to end, from what :func:`pack` gave for each."""
    words = np.frombuffer(b"".join(x[0] for x in lists), dtype="<u8")
    word_starts = np.cumsum([0, *(len(x[0]) // 8 for x in lists)])
    starts, ends, owner = _blocks(sizes)
    offsets = np.frombuffer(b"".join(x[1] for x in lists), dtype="<u4") + word_starts[owner]
    selectors = (words >> np.uint64(60)).astype(np.uint8)
    takes = _TAKES[selectors]
    before = np.cumsum(takes) - takes
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(offsets, len(words))))
    first = before - before[offsets][block] + starts[block] if len(words) else before
    ids = np.zeros(int(sizes.sum()), dtype=np.uint64)
    for selector in np.unique(selectors):
        rows = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            of = np.searchsorted(word_starts, rows, side="right") - 1
            values = np.frombuffer(b"".join(x[2] for x in lists), dtype="<u8")
            skipped = np.cumsum([0, *(len(x[2]) // 8 for x in lists)])[of]
            ids[first[rows]] = values[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64) + skipped]
            continue
        count = int(COUNTS[selector])
        width, end = 60 // count, ends[block[rows]]
        for k in range(count):
            take = first[rows] + k
            here = take < end
            ids[take[here]] = (words[rows[here]] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return ids


# Words that case folding and Unicode normalization leave letters: the tokenizer reads them as one word.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


# Marks that touch each other may be read as one; others stand apart from what is around them.
# In lower case İ ends in a mark of its own.
_TOUCHING = re.compile(r"[^\s\w][^\s\w]|[_İ]").search


class WordTokens:
    """Little-endian 32-bit ids by word, from a lower-casing tokenizer that never joins across white space.

    Plain words are encoded together and told apart by the ending ``</w>`` that
    closes each word. ``memory`` bounds the words kept; more are worked out again.
    """

    def __init__(self, tokenizer: str, memory: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith("</w>")]] = True
        self.memory = memory
        self.known = {"": b""}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, dtype="<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        plain = {w: w.lower() for w in words if _PLAIN(w)}
        parts = set(plain.values())
        own = {part: self.known[part] for part in parts if part in self.known}
        stems = list(parts - own.keys())
        lines = [" ".join(stems[i : i + 1000]) for i in range(0, len(stems), 1000)]
        ids = np.concatenate([np.zeros(0, "<u4"), *self._ids(lines)])
        data, ends = ids.tobytes(), (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        own |= {w: data[a:b] for w, a, b in zip(stems, [0, *ends], ends, strict=False)}
        new = own | {w: own[part] for w, part in plain.items()}
        others = list(words - plain.keys())
        new |= {w: x.tobytes() for w, x in zip(others, self._ids(others), strict=True)}
        if len(self.known) + len(new) > self.memory:
            self.known = {"": b""}
        self.known |= {w: x for w, x in new.items() if len(w) <= 64}
        return new

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all whole texts end to end, how many each text has); null counts as empty.

        Arrow splits the texts and numbers their different words, so Python handles each word once.
        """
        spaced = []
        for text in texts:
            text = text or ""
            if not _TOUCHING(text):  # then a word is the same one with and without a mark behind it
                text = text.replace(",", " , ").replace(".", " . ")
            spaced.append(text.replace("\n", " "))
        split = pc.split_pattern(pa.array(spaced, pa.large_string()), " ")
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = numbered.indices.to_numpy()
        ids = list(map(self.known.get, words))
        if None in ids:
            new = self._learn({w for w, x in zip(words, ids, strict=True) if x is None})
            ids = [new[w] if x is None else x for w, x in zip(words, ids, strict=True)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        taken = lengths[at]
        ends = np.append(0, np.cumsum(taken))
        source = np.repeat((np.cumsum(lengths) - lengths)[at] - ends[:-1], taken)
        source += np.arange(len(source))
        return np.frombuffer(b"".join(ids), dtype="<u4")[source], np.diff(ends[split.offsets.to_numpy()])


def _portions(texts: pa.Array, characters: int = 4_000_000) -> Iterator[list[str | None]]:
    """Neighbouring texts, together no longer than ``characters`` unless it is one text."""
    portion, held = [], 0
    for text in texts:
        text = text.as_py()
        if portion and held + len(text or "") > characters:
            yield portion
            portion, held = [], 0
        portion.append(text)
        held += len(text or "")
    if portion:
        yield portion


@lru_cache(maxsize=1)
def _words(tokenizer: str) -> WordTokens:
    """One table per worker process, so that later tasks profit from it."""
    return WordTokens(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 1) -> None:
    """Tokenize ``text`` of every row and write the ids, each document followed by ``end_id``.

    Rows are dealt out by ranges of ``doc_id`` (null first), so shard numbers
    ascend with it; repeated ids stay side by side. Null and empty texts hold
    the end id only. ``path`` must not exist. ``tokenizer_path`` defaults to
    the word tokenizer in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file(tokenizer_path, "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard, start = _words(tokenizer), TaskContext.get().partitionId(), 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                found = [words.encode(texts) for texts in _portions(batch.column(1))]
                ids, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
                coded = pack(ids, sizes)
                before = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(sizes), pa.int32()), batch.column(0), pa.array(before), pa.array(sizes),
                     *(pa.array([x[k] for x in coded], pa.binary()) for k in range(3))],
                    names=["shard", "doc_id", "shard_start", "n_tokens", "words", "blocks", "escapes"],
                )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(
        code,
        "shard int, doc_id long, shard_start long, n_tokens long, words binary, blocks binary, escapes binary",
    ).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of files from :func:`write_token_files`.

    ``start`` counts the ids of all documents before; ``ids`` is binary,
    little-endian unsigned 32-bit.
    """
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard").agg(F.sum("n_tokens").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.select("shard", F.coalesce(before, F.lit(0)).alias("_before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sizes = batch.column(3).to_numpy()
                coded = list(zip(*(batch.column(k).to_pylist() for k in (4, 5, 6)), strict=True))
                data = unpack(coded, sizes).astype("<u4").tobytes()
                ends = np.cumsum(sizes) * 4
                ids = [data[e - 4 * n : e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:4], pa.array(ids, pa.binary())],
                    names=["shard", "doc_id", "shard_start", "n_tokens", "ids"],
                )

    columns = rows.select("shard", "doc_id", "shard_start", "n_tokens", "words", "blocks", "escapes")
    decoded = columns.mapInArrow(decode, "shard int, doc_id long, shard_start long, n_tokens long, ids binary")
    # One row per shard: its size follows the number of partitions, not of documents.
    return decoded.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids"
    )


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, and list from the files each one's place, size and checksum."""
    path = output_path(spark, "token_files")
    write_token_files(read_corpus(spark, data_dir, "documents", "doc_id", "text"), path, tokenizer_path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
