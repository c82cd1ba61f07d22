"""Streamed byte-pair encoding against the tokenizer library. All texts are made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from reelwise.llm import byte_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [
    "a", "b", "the", "ing", " ", "\n", "  ", "é", "中文", "😀", "1", "23", "!", "'s", "<|endoftext|>", "\t", "\xa0", "'",
    "\U000323b1", "\x85", "\x1c", "ﬀ", "́",
]


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as f:
        return byte_tokens.ByteCodec(f.read())


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(PATH)


def texts() -> list[str]:
    rng = random.Random(3)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(1500)]
    runs = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(300, 4000))) for _ in range(60)]
    return ["", *mixed, *runs, *(x * 3000 for x in ("a", "=", "ha", "in", "中", " "))]


def test_ids_match_library(codec, library):
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids if text else codec.encode(text) == []
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_wrong_bytes_decode_as_in_library(codec, library):
    rng = random.Random(4)
    for _ in range(1000):
        ids = [rng.randrange(rng.choice([256, 50257])) for _ in range(rng.randint(0, 20))]
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
        stream = byte_tokens.TextStream(codec)
        assert "".join(stream.feed([i]) for i in ids) + stream.end() == codec.decode(ids)


def test_stream_holds_a_window_and_cuts_anywhere(codec):
    rng = random.Random(5)
    data = "".join(rng.choices("etaoinshrdlu", k=20_000)).encode()
    whole, stream, ids, at = codec.merge(data), byte_tokens.MergeStream(codec), [], 0
    while at < len(data):
        step = rng.randint(1, 900)
        ids += stream.feed(data[at : at + step])
        at += step
        assert len(stream.held) < 2 * codec.window
    assert len(ids) > len(whole) // 2
    assert ids + stream.end() == whole


def test_lookahead_holds_for_random_merge_lists():
    rng = random.Random(6)
    for _ in range(150):
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 25:
            pair = rng.choice(tokens), rng.choice(tokens)
            if b"".join(pair) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        codec = byte_tokens.ByteCodec.__new__(byte_tokens.ByteCodec)
        codec.bytes_of = dict(enumerate(tokens))
        codec.byte_ids = [tokens.index(bytes([b])) if bytes([b]) in tokens else -1 for b in range(256)]
        codec.joined = list(range(3, len(tokens)))
        codec.ranks = {(tokens.index(a), tokens.index(b)): i for i, (a, b) in enumerate(merges)}
        codec.lookahead = byte_tokens.sufficient_lookahead(merges)
        codec.window = codec.lookahead + max(map(len, tokens)) + 1
        for _ in range(20):
            data = bytes(rng.choices(b"abc", k=6 * codec.window))
            stream = byte_tokens.MergeStream(codec)
            assert stream.feed(data) + stream.end() == codec.merge(data)


def test_unusable_merge_lists_are_refused():
    with pytest.raises(ValueError):
        byte_tokens.sufficient_lookahead([(b"ab", b"c")])
    with pytest.raises(ValueError):
        byte_tokens.sufficient_lookahead([(b"a", b"b"), (b"b", b"c"), (b"ab", b"c"), (b"a", b"bc")])


def test_tables_round_trip(spark):
    rows = [(1, "It's a test.", 7), (1, "It's a test.", 7), (2, None, 8), (3, "", None), (4, "x" * 50_000 + " é", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    encoded = byte_tokens.encode_texts(docs)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    texts = sorted((r.doc_id, r.text) for r in byte_tokens.decode_texts(encoded).collect())
    assert texts == sorted((i, t or "") for i, t, _ in rows)
    assert byte_tokens.encode_texts(docs.limit(0)).count() == 0


def test_document_digests(spark, sf001, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = byte_tokens.tokenize_documents(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
