"""SentencePiece BPE encoding by backtracking, and decoding.

Merging pairs one by one is replaced by a search for the same result. An
Aho-Corasick automaton lists the pieces that start at each position, longest
first. A piece may follow another only if merging their joined text again
gives back just these two, which is checked once per pair and remembered. When no piece fits, the position is marked as failed and the
last piece is replaced by the next shorter one. A text has one encoding whose
neighbours all pass the check, so the search ends in the merge result.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from reelwise.llm.tables import read_corpus, tokenizer_file

SPACE = "▁"
_BYTES = -1  # stands for a character without a piece, written as its UTF-8 bytes


class PieceCodec:
    """Encoder and decoder for a serialized BPE model with byte fallback.

    ``memory`` bounds the remembered words and piece pairs; more are worked
    out again.
    """

    def __init__(self, model: bytes, memory: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        self.memory = memory
        self.pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(len(self.pieces))]
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        self.scores = {p: sp.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_of = {i: b for b, i in enumerate(self.byte_ids)}
        self.silent = {i for i in range(len(self.pieces)) if special[i]} - set(self.byte_of)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        # Where no piece continues, a text can be cut into units that are encoded apart:
        # before a run of spaces if no piece has one inside, and around line ends.
        inner = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        lines = any("\n" in p for p in self.ids if len(p) > 1)
        if inner:
            self.units = re.compile(r"(?s).+")
        elif lines:
            self.units = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        else:
            self.units = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[str, str]] = {}
        self.edges: dict[str, tuple | None] = {}

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The last two parts that merging joins into ``piece``; None if it doesn't end in this one piece."""
        parts, last = list(piece), ("", piece)
        while len(parts) > 1:
            joined = [(-self.scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.scores]
            if not joined:
                return None
            i = min(joined)[1]
            last = parts[i], parts[i + 1]
            parts[i : i + 2] = ["".join(last)]
        return last

    def edge(self, piece: str) -> tuple[list, list] | None:
        """How the parts at the left and at the right end of ``piece`` grow while it is merged.

        Each step is (part, cost at which it joins the next larger part); None for a
        piece that merging never makes.
        """
        if piece not in self.edges:
            sides: tuple[list, list] = ([], [])
            for side, steps in enumerate(sides):
                part, cost = piece, math.inf
                while part:
                    steps.append((part, cost))
                    if len(part) == 1:
                        break
                    if (pair := self.halves(part)) is None:
                        self.edges[piece] = None
                        return None
                    part, cost = pair[side], -self.scores[part]
                steps.reverse()
            self.edges[piece] = sides
        return self.edges[piece]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two pieces apart; ``left`` _BYTES: ``right`` alone.

        Replays the merges at the seam: the parts on its two sides join if that
        costs less than what either does next, and of equal costs the left goes first.
        """
        if right == _BYTES:
            return True
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= self.memory:
                self.fits.clear()
            known = self.fits[left, right] = self._apart(left, right)
        return known

    def _apart(self, left: int, right: int) -> bool:
        after = self.edge(self.pieces[right])
        if left == _BYTES or after is None:
            return after is not None
        ends, starts = self.edge(self.pieces[left])[1], after[0]
        i = j = 0
        while True:
            (a, a_cost), (b, b_cost) = ends[i], starts[j]
            score = self.scores.get(a + b)
            if score is not None and -score < a_cost and -score <= b_cost:
                return False
            if a_cost == b_cost == math.inf:
                return True
            if a_cost <= b_cost:
                i += 1
            else:
                j += 1

    def encode_unit(self, text: str) -> list[int]:
        """Ids of a text that needs no cutting."""
        size = len(text)
        starts: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, (length, i) in self.automaton.iter(text):
            starts[end - length + 1].append((length, i))
        for at, options in enumerate(starts):
            if text[at] not in self.ids:
                options.append((1, _BYTES))
        failed = bytearray(size // 8 + 1)
        path: list[tuple[int, int, int]] = []  # (start, option number, id)
        at, option = 0, len(starts[0]) - 1 if size else 0  # the automaton gives short pieces first
        while at < size:
            last = path[-1][2] if path else _BYTES
            while option >= 0:
                length, i = starts[at][option]
                end = at + length
                if not failed[end >> 3] >> (end & 7) & 1 and self.compatible(last, i):
                    break
                option -= 1
            if option >= 0:
                path.append((at, option, i))
                at = end
                option = len(starts[at]) - 1 if at < size else 0
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at, option, _ = path.pop()
                option -= 1
        ids: list[int] = []
        for start, _, i in path:
            ids += [i] if i != _BYTES else [self.byte_ids[b] for b in text[start].encode()]
        return ids

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null counts as empty."""
        return [i for unit in self._cut(text) for i in self.encode_unit(unit)]

    def _cut(self, text: str | None) -> list[str]:
        return self.units.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _surface(self, ids: list[int]) -> str:
        out = bytearray()
        for i in ids:
            if i in self.byte_of:
                out.append(self.byte_of[i])
            elif i not in self.silent:
                out += self.pieces[i].encode()
        return out.decode("utf-8", "replace").replace(SPACE, " ")

    def decode(self, ids: list[int]) -> str:
        """Text of ids, without the space that encoding puts in front."""
        return self._surface(ids).removeprefix(" ")

    def round_trip(self, text: str | None) -> tuple[str, str]:
        """(decimal ids joined by commas, decoded text), each distinct unit worked out once."""
        known = self.known
        ids, texts = [], []
        for unit in self._cut(text):
            pair = known.get(unit)
            if pair is None:
                own = self.encode_unit(unit)
                pair = ",".join(map(str, own)), self._surface(own)
                if len(known) >= self.memory:
                    known.clear()
                if len(unit) <= 64:
                    known[unit] = pair
            ids.append(pair[0])
            texts.append(pair[1])
        return ",".join(ids), "".join(texts).removeprefix(" ")


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """One codec per worker process, so that later tasks profit from what it remembers."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (array<int>) of each whole text; null and empty texts give no ids.

    A column of that name is replaced; rows and other columns stay.
    ``model_path`` defaults to the model in the folder TOKENIZER_DIR.
    """
    with open(tokenizer_file(model_path, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = docs.drop("token_ids")
    names = [*docs.columns, "token_ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            texts = batch.column(names.index("text"))
            joined = pa.array([codec.round_trip(t.as_py())[0] for t in texts], pa.large_string())
            ids = pc.split_pattern(joined, ",")
            empty = pc.equal(joined, "")
            ids = pc.if_else(empty, pa.scalar([], ids.type), ids).cast(pa.large_list(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids.cast(pa.list_(pa.int32()))], names=names)

    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(encode, schema)


def tokenize_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""
    with open(tokenizer_file(model_path, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for text in batch.column(1):
                ids, decoded = codec.round_trip(text.as_py())
                counts.append(ids.count(",") + 1 if ids else 0)
                ids_hash.append(hashlib.sha256(ids.encode()).hexdigest())
                text_hash.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                 pa.array(text_hash, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
