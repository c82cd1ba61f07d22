"""The filter audit against running every order of filters. All rows are made up for these tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from reelwise.llm import filter_audit


def run_orders(docs: list[tuple], labels: list[tuple]) -> dict[tuple, list[int]]:
    """The report, by filtering (doc_id, text, source) rows in all 120 orders."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, mark in labels if mark == 1}
    first: dict[str, int] = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    parts: dict[str, list[tuple]] = {}
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            re.search(r"[#$%&*|]", text) is not None, i is not None and first[text] < i,
        )
        parts.setdefault(source or "", []).append((failed, i in good, i in toxic))
    out: dict[tuple, list[int]] = {}
    for part, rows in parts.items():
        totals = [0] * 5
        for order in permutations(range(5)):
            left = rows
            for step, f in enumerate(order, 1):
                removed = [r for r in left if r[0][f]]
                left = [r for r in left if not r[0][f]]
                totals[f] += len(removed)
                out[part, "".join("ABCDE"[x] for x in order), step] = [
                    len(left), len(removed), sum(r[0][f] for r in rows) - len(removed),
                    sum(r[0][f] and sum(r[0]) == 1 for r in rows), sum(r[1] for r in removed), sum(r[2] for r in removed),
                ]
        for (name, order, step), figures in out.items():
            if name == part:
                figures.append(totals["ABCDE".index(order[step - 1])])
    return out


def made_up_text(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " \n", "same text"])
    words = [f"w{rng.randint(0, rng.choice([20, 5000]))}" for _ in range(rng.choice([3, 49, 50, 80]))]
    return rng.choice([" ", "\t", "\x0b\n "]).join(words + ["#"] * rng.randint(0, 1) + ["ÄBC" * 9] * rng.randint(0, 1))


def test_equals_running_every_order(spark):
    rng = random.Random(2)
    docs = [(i, made_up_text(rng), rng.choice(["hot", "hot", "hot", "b", "", None])) for i in range(400)]
    docs += [(i + 1000, docs[7][1], "hot") for i in range(300)] + [docs[3], (None, docs[7][1], "b")]
    docs.append((5000, "Word " * 300_000, "long"))
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 1200, 3)] + [(3, 1, 0), (3, 0, 1)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(frame.repartition(7), marks).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == run_orders(docs, labels)
    assert len(rows) == 600 * 4
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0


def test_bit_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 8, 1000, 4097):
        words = rng.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filter_audit.count_bits(words).tolist() == [int((words >> np.uint32(b) & 1).sum()) for b in range(32)]


def test_long_texts_are_counted_in_parts():
    text = b" a bb  a ccc\ta\n"
    assert all(filter_audit.count_words(text, part) == (5, 3) for part in range(1, 20))


def test_report_on_all_documents(spark, sf001):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    labels = [(r.doc_id, r.quality, r.toxic) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    rows = filter_audit.audit_document_filters(spark, sf001).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == run_orders(docs, labels)
