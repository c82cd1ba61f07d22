"""Byte-pair encoding as a stream, and decoding.

Merging starts anew at each word, number or run of marks, but such a run can be
as long as the text. Its last tokens may change as more bytes arrive, the ones
before can't: a merge that sees the new bytes shifts the first differing token
border by one token, and only later, rarer merges can shift it on. The longest
such chain in the merge list is the lookahead. The encoder keeps a window of
bytes, emits the tokens that end at least one lookahead before the window's end
and goes on from there, so its state never grows with the run.

Decoding turns ids into bytes and feeds them to an incremental UTF-8 decoder,
which holds back at most one incomplete character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from reelwise.llm.tables import read_corpus, tokenizer_file

# How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[str, int]:
    """The byte behind each letter that byte-level vocabularies write.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of the input token borders can still change, at most.

    A merge of ``u`` and ``v`` that only one of two continuations allows moves
    their first difference left by ``len(u)``. There one continuation now has
    ``uv``, or what that grows into, and the other ``u``, or what that grows
    into by later merges. The next merge in the chain must have one of these as
    its right part. Each merge must build a token of its own from tokens that
    earlier merges built.
    """
    made: dict[bytes, int] = {}
    reach: dict[bytes, tuple[list[int], list[int]]] = {}  # by left part: merges, longest chain up to each
    longest = 0
    for rank, (left, right) in enumerate(merges):
        if left + right in made or any(len(part) > 1 and part not in made for part in (left, right)):
            raise ValueError(f"merge {rank} repeats a token or uses one that no earlier merge builds")
        chain, start, grows = 0, right, math.inf
        while True:  # the tokens that start where ``right`` does while it is built, longest first
            if start in reach:
                ranks, chains = reach[start]
                if at := bisect_right(ranks, grows):
                    chain = max(chain, chains[at - 1])
            if start not in made:
                break
            grows = made[start]
            start = merges[grows][0]
        chain += len(left)
        ranks, chains = reach.setdefault(left, ([], []))
        ranks.append(rank)
        chains.append(max(chain, chains[-1]) if chains else chain)
        made[left + right] = rank
        longest = max(longest, chain)
    return longest


class MergeStream:
    """Ids of one run of bytes that arrives in parts of any size."""

    def __init__(self, codec: ByteCodec):
        self.codec = codec
        self.held = b""

    def feed(self, data: bytes) -> list[int]:
        """Take more bytes; ids that nothing later can change."""
        codec, out = self.codec, []
        for at in range(0, len(data), codec.window):
            self.held += data[at : at + codec.window]
            if len(self.held) < codec.window:
                break
            stable, used = len(self.held) - codec.lookahead, 0
            for i in codec.merge(self.held):
                if used + len(codec.bytes_of[i]) > stable:
                    break
                used += len(codec.bytes_of[i])
                out.append(i)
            self.held = self.held[used:]
        return out

    def end(self) -> list[int]:
        """The remaining ids; the stream can then take another run."""
        held, self.held = self.held, b""
        return self.codec.merge(held)


class TextStream:
    """Text of ids that arrive in parts of any size; wrong bytes become U+FFFD."""

    def __init__(self, codec: ByteCodec):
        self.bytes_of = codec.bytes_of
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.decoder.decode(b"".join(map(self.bytes_of.__getitem__, ids)))

    def end(self) -> str:
        return self.decoder.decode(b"", True)


class ByteCodec:
    """Encoder and decoder for a byte-level vocabulary, given as the text of its JSON file.

    Special tokens are found in texts as the file marks them. ``memory`` bounds
    the words remembered; more are worked out again.
    """

    def __init__(self, tokenizer: str, memory: int = 400_000):
        spec = json.loads(tokenizer)
        model, letters = spec["model"], byte_letters()
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        of = {token: bytes(map(letters.__getitem__, token)) for token in model["vocab"] if letters.keys() >= set(token)}
        self.bytes_of = {i: of[token] for token, i in model["vocab"].items() if token in of}
        ids = {data: i for i, data in self.bytes_of.items()}
        self.byte_ids = [ids.get(bytes([b]), -1) for b in range(256)]
        merges = [(of[a], of[b]) for a, b in pairs]
        self.joined = [ids[a + b] for a, b in merges]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * (self.lookahead + max(map(len, self.bytes_of.values())))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        strings = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.cut = regex.compile(f"({strings})") if strings else None
        self.memory = memory
        self.known: dict[str, tuple[str, bytes]] = {}

    def merge(self, data: bytes) -> list[int]:
        """Ids of a short run: the earliest merge in the list goes first, of equal ones the leftmost."""
        ids = [self.byte_ids[b] for b in data]
        rank, none = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (first := min(ranks)) < none:
            i = ranks.index(first)
            ids[i : i + 2] = [self.joined[first]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _piece(self, piece: str) -> tuple[str, bytes]:
        stream = MergeStream(self)
        ids = stream.feed(piece.encode()) + stream.end()
        return ",".join(map(str, ids)), b"".join(map(self.bytes_of.__getitem__, ids))

    def parts(self, text: str | None) -> Iterator[tuple[str, bytes]]:
        """(decimal ids joined by commas, bytes decoded from them) of the text, a few thousand words at a time."""
        for n, section in enumerate(self.cut.split(text or "") if self.cut else [text or ""]):
            if n % 2:
                yield str(self.special[section]), section.encode()
                continue
            for pieces in batched(_split(section), 4096):
                found = list(map(self.known.get, pieces))
                if None in found:
                    new = {p: self._piece(p) for p, pair in zip(pieces, found, strict=True) if pair is None}
                    found = [pair or new[p] for p, pair in zip(pieces, found, strict=True)]
                    if len(self.known) + len(new) > self.memory:
                        self.known.clear()
                    self.known |= {p: pair for p, pair in new.items() if len(p) <= 64}
                yield ",".join(map(itemgetter(0), found)), b"".join(map(itemgetter(1), found))

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null counts as empty."""
        return [int(i) for ids, _ in self.parts(text) for i in ids.split(",")]

    def decode(self, ids: Iterable[int]) -> str:
        """Text of ids, special tokens included."""
        stream = TextStream(self)
        return stream.feed(ids) + stream.end()


@lru_cache(maxsize=1)
def _newer_letters() -> tuple[re.Pattern, re.Pattern]:
    """Letters and digits that ``regex`` knows and Python's own tables don't, behind a quick test for them.

    Tokenizers built on the same Unicode version as Python's tables take them for marks.
    """
    known = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)])))
    newer = [ord(c) for c in known if unicodedata.category(c) == "Cn"] or [0x10FFFF]
    starts = [c for i, c in enumerate(newer) if not i or newer[i - 1] != c - 1]
    ends = [c for i, c in enumerate(newer) if i + 1 == len(newer) or newer[i + 1] != c + 1]
    ranges = "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True))
    return re.compile(f"[{chr(newer[0])}-\U0010ffff]"), re.compile(f"[{ranges}]")


def _split(text: str) -> Iterator[str]:
    if not text.isascii():
        maybe, newer = _newer_letters()
        if maybe.search(text) and newer.search(text):
            marks = newer.sub("\uffff", text)
            return (text[m.start() : m.end()] for m in SPLIT.finditer(marks))
    return map(itemgetter(0), SPLIT.finditer(text))


@lru_cache(maxsize=1)
def _codec(tokenizer: str) -> ByteCodec:
    """One codec per worker process, so that later tasks profit from what it remembers."""
    return ByteCodec(tokenizer)


def _read(tokenizer_path: str | None) -> str:
    with open(tokenizer_file(tokenizer_path, "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) of each whole text; null and empty texts give no ids.

    A column of that name is replaced; rows, repeated ones too, and other
    columns stay, and a table without rows gives none. ``tokenizer_path``
    defaults to the byte-level tokenizer in the folder TOKENIZER_DIR.
    """
    tokenizer, docs = _read(tokenizer_path), docs.drop("token_ids")
    names = [*docs.columns, "token_ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            texts = batch.column(names.index("text"))
            joined = pa.array([",".join(ids for ids, _ in codec.parts(t.as_py()) if ids) for t in texts], pa.large_string())
            ids = pc.split_pattern(joined, ",")
            ids = pc.if_else(pc.equal(joined, ""), pa.scalar([], ids.type), ids).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=names)

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))]))


def decode_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``text`` decoded from ``token_ids``, special tokens included; null ids give a null text."""
    tokenizer, docs = _read(tokenizer_path), docs.drop("text")
    names = [*docs.columns, "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            lists = batch.column(names.index("token_ids"))
            texts = [codec.decode(ids.as_py()) if ids.is_valid else None for ids in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return docs.mapInArrow(decode, StructType([*docs.schema.fields, StructField("text", StringType())]))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them.

    Ids and text go into the digests part by part and are never held whole.
    """
    tokenizer = _read(tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                n, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
                decoder = codecs.getincrementaldecoder("utf-8")("replace")
                for ids, data in codec.parts(text.as_py()):
                    ids_hash.update(("," + ids if n else ids).encode())
                    n += ids.count(",") + 1
                    text_hash.update(decoder.decode(data).encode())
                text_hash.update(decoder.decode(b"", True).encode())
                rows.append((n, ids_hash.hexdigest(), text_hash.hexdigest()))
            counts, ids_hashes, text_hashes = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()),
                 pa.array(text_hashes, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
