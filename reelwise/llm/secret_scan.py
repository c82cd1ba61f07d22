"""Secret scan driven by a trigram index.

Each rule's regular expression is turned into a Boolean query over the
trigrams that every match must contain. Every batch of documents is one index
segment: posting lists say which of its documents hold which trigram, the
query combines the lists, and only the documents left are searched with the
expression itself. A rule without mandatory trigrams searches every document.
Segments are independent, so there is no shuffle and a lost task only repeats
its own documents.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelwise.llm.tables import read_corpus


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    ignore_case: bool = False

    def compile(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# A query is True (no constraint), a trigram, or ("and" | "or", [queries]).
_MAX_STRINGS = 64


def _combine(how: str, parts: list):
    """Join queries, leaving out those that constrain nothing."""
    if how == "or" and any(p is True for p in parts):
        return True
    parts = list(dict.fromkeys(p for p in parts if p is not True))
    if not parts:
        return True
    return parts[0] if len(parts) == 1 else (how, tuple(parts))


def _strings_query(strings: set[str]):
    """Some string of ``strings`` occurs."""
    return _combine("or", [_combine("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _sequence(items) -> tuple[set[str] | None, object]:
    """(all strings the items can match, or None if not few; a query that every match satisfies)."""
    run, whole, query = {""}, True, []
    for kind, arg in items:
        exact, inner = _item(kind, arg)
        joined = {a + b for a, b in product(run, exact)} if exact is not None else None
        if joined is not None and len(joined) <= _MAX_STRINGS:
            run = joined
            continue
        query += [_strings_query(run), inner if exact is None else _strings_query(exact)]
        run, whole = {""}, False
    return (run, _strings_query(run)) if whole else (None, _combine("and", [*query, _strings_query(run)]))


def _item(kind, arg) -> tuple[set[str] | None, object]:
    if kind is op.LITERAL:
        return {chr(arg).lower()}, True
    if kind is op.AT:
        return {""}, True
    if kind is op.SUBPATTERN:
        return _sequence(arg[3])
    if kind is op.BRANCH:
        parts = [_sequence(p) for p in arg[1]]
        if all(exact is not None for exact, _ in parts):
            return set().union(*(exact for exact, _ in parts)), True
        return None, _combine("or", [_strings_query(e) if e is not None else q for e, q in parts])
    if kind is op.IN and all(k is op.LITERAL for k, _ in arg) and len(arg) <= 4:
        return {chr(c).lower() for _, c in arg}, True
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, body = arg
        exact, query = _sequence(body)
        if (least, most) == (0, 1) and exact is not None:
            return exact | {""}, True
        if least:
            return None, query if exact is None else _strings_query(exact)
    return None, True


def trigram_query(pattern: str):
    """Boolean query over lower-case trigrams that every match of ``pattern`` satisfies.

    True means that no trigram is mandatory.
    """
    exact, query = _sequence(_parser.parse(pattern))
    return _strings_query(exact) if exact is not None else query


def _trigrams(query) -> set[str]:
    if query is True:
        return set()
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _select(query, postings: dict[str, np.ndarray], everything: np.ndarray) -> np.ndarray:
    """Documents that satisfy ``query``, by intersecting and uniting posting lists."""
    if query is True:
        return everything
    if isinstance(query, str):
        return postings[query]
    lists = sorted((_select(q, postings, everything) for q in query[1]), key=len)
    found = lists[0]
    for other in lists[1:]:
        if query[0] == "and":
            found = np.intersect1d(found, other, assume_unique=True)
        else:
            found = np.union1d(found, other)
    return found


class Scanner:
    """The rules, ready to search segments of documents."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, r.compile(), trigram_query(r.pattern)) for r in rules]
        self.trigrams = sorted(set().union(*(_trigrams(q) for _, _, q in self.rules)))

    def spans(self, texts: list[str | None]) -> list[list[tuple[int, int, int]]]:
        """Per text its (start, rule number, end), sorted; positions are code points."""
        lists: dict[str, list[int]] = {t: [] for t in self.trigrams}
        for i, text in enumerate(texts):
            if text:
                low = text.lower()
                for t in self.trigrams:
                    if t in low:
                        lists[t].append(i)
        postings = {t: np.array(v, dtype=np.int64) for t, v in lists.items()}
        everything = np.array([i for i, t in enumerate(texts) if t], dtype=np.int64)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, (rule, regex, query) in enumerate(self.rules):
            for i in _select(query, postings, everything):
                for m in regex.finditer(texts[i]):
                    if len(m[rule.group]) >= rule.min_length:
                        found[i].append((m.start(), k, m.end()))
        for spans in found:
            spans.sort()
        return found


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and its secrets as ``spans``: array of (kind, start, end), by start and rule.

    Per rule the spans are the leftmost non-overlapping matches; positions count
    code points and ``end`` is exclusive. Null and empty texts have no spans.
    Repeated rows are each answered; other columns are ignored.
    """
    kinds = [r.kind for r in rules]
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            found = scanner.spans(batch.column(1).to_pylist())
            rows = [[{"kind": kinds[k], "start": a, "end": b} for a, k, b in spans] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, type=pa.list_(item))], names=["doc_id", "spans"]
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[kind]`` and ``n_chars`` set anew.

    Overlapping secrets become one marker, named by the first. Rows and all
    other columns stay; a null text stays null.
    """
    names = docs.columns

    def redacted(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        out, at = [], 0
        for start, k, end in spans:
            if start >= at:
                out += [text[at:start], f"[{rules[k].kind}]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if spans else text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            columns = dict(zip(names, batch.columns, strict=True))
            texts = columns["text"].to_pylist()
            clean = [redacted(t, s) for t, s in zip(texts, scanner.spans(texts), strict=True)]
            columns["text"] = pa.array(clean, type=batch.schema.field("text").type)
            if "n_chars" in columns:
                sizes = [None if t is None else len(t) for t in clean]
                columns["n_chars"] = pa.array(sizes, type=batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)

    return docs.mapInArrow(scan, docs.schema)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each kind, and a digest and list of their spans."""
    kinds = [r.kind for r in RULES]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(1).to_pylist()
            counts = [pa.array([sum(s["kind"] == k for s in x) for x in found], pa.int64()) for k in kinds]
            spans = [",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in x) for x in found]
            hashes = [hashlib.sha256(s.encode()).hexdigest() for s in spans]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(hashes, pa.string()), pa.array(spans, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in kinds), "base_sha256", "spans"],
            )

    found = find_secrets(read_corpus(spark, data_dir, "documents", "doc_id", "text"))
    columns = ", ".join(f"n_{k} long" for k in kinds)
    return found.mapInArrow(digest, f"doc_id long, {columns}, base_sha256 string, spans string")
