"""Toxicity classifier learned from confirmed toxic documents and unlabelled text.

Marks of clean documents are rarely complete, so they are not used: the other
examples count as unlabelled, a mixture of both classes. The classifier is a
linear model fitted with NumPy to the non-negative positive-unlabelled risk:
the share of toxic documents (the class prior) times their own loss, plus the
unlabelled loss less the part that toxic documents cause in it, which is kept
from turning negative.

A document is described by which words and word beginnings it holds, so
inflected forms that were never seen still count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.tables import fold, read_corpus

_words = re.compile(r"[^\W\d_]+").findall


def word_features(word: str) -> list[str]:
    """The word itself, and its beginnings of three to six letters marked with a star."""
    return [word, *(word[:k] + "*" for k in range(3, min(7, len(word))))]


@dataclass
class ToxicityModel:
    """``weights`` by feature and a ``bias``; the score is the logistic function of their sum."""

    weights: dict[str, float]
    bias: float

    def scorer(self, memory: int = 600_000):
        """A function from text to score; ``memory`` bounds the words it remembers."""
        weights, bias, known = self.weights, self.bias, {}

        def score(text: str | None) -> float:
            words = set(_words(text.lower())) if text else set()
            found = list(map(known.get, words))
            if None in found:
                if len(known) > memory:
                    known.clear()
                new = {w: tuple(f for f in word_features(w) if f in weights) for w in words if w not in known}
                known.update((w, f) for w, f in new.items() if len(w) <= 64)
                found = [new[w] if f is None or w in new else f for w, f in zip(words, found, strict=True)]
            held = set().union(*filter(None, found))
            return float(1 / (1 + np.exp(-(bias + sum(map(weights.__getitem__, sorted(held)))))))

        return score


def fit_positive_unlabelled(
    rows: np.ndarray, features: np.ndarray, positive: np.ndarray, prior: float, n_features: int,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-4,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk.

    Example ``rows[i]`` holds feature ``features[i]``; ``positive`` says which
    examples are confirmed, the rest are unlabelled. Full-batch Adam: where the
    corrected loss of the clean class is below zero, the step goes back up.
    """
    n = len(positive)
    share = np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        z = np.bincount(rows, weights=w[features], minlength=n) + w[-1]
        as_clean = np.logaddexp(0, z) * share  # logistic loss of calling each example clean
        clean_risk = as_clean[~positive].sum() - prior * as_clean[positive].sum()
        p = 1 / (1 + np.exp(-z))
        clean_slope = np.where(positive, -prior * p, p) * share
        if clean_risk >= 0:
            slope = clean_slope + np.where(positive, prior * (p - 1), 0) * share
        else:
            slope = -clean_slope
        grad = np.append(np.bincount(features, weights=slope[rows], minlength=n_features), slope.sum())
        grad[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 6000, max_features: int = 3000, seed: int = 11
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic) and the texts of ``docs``.

    ``max_examples`` bounds both the confirmed toxic examples and the unlabelled
    ones, drawn by a hash of the id from all labelled rows with their marks
    hidden; ``max_features`` bounds the features kept, those whose frequency
    among toxic examples most exceeds that among the unlabelled. The class
    prior is the share of toxic rows. Null marks and ids are ignored; without a
    toxic example every score is 0.
    """
    marked = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    n, toxic = marked.agg(F.count("*"), F.sum((F.col("toxic") == 1).cast("long"))).first()
    if not toxic:
        return ToxicityModel({}, -50.0)
    order = F.xxhash64(F.lit(seed), "doc_id")
    drawn = marked.where("toxic = 1").orderBy(order).limit(max_examples).select("doc_id", F.lit(True).alias("positive"))
    drawn = drawn.union(marked.orderBy(order).limit(max_examples).select("doc_id", F.lit(False)))
    # At most 2 * max_examples ids are broadcast.
    examples = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, positive in zip(batch["text"], batch["positive"], strict=True):
                counts[positive].update({f for w in set(_words(text.lower())) for f in word_features(w)})
        keys = list(counts[0].keys() | counts[1].keys())
        if keys:  # most partitions of a large table hold no example
            yield pd.DataFrame({"feature": keys, "n": [counts[0][k] for k in keys], "p": [counts[1][k] for k in keys]})

    n_pos, n_unl = min(toxic, max_examples), min(n, max_examples)
    rate_p, rate_u = F.col("p") / n_pos, F.col("n") / n_unl
    both = (F.col("p") + F.col("n") + 1) / (n_pos + n_unl + 2)
    excess = (rate_p - rate_u) / F.sqrt(both * (1 - both) * (1 / n_pos + 1 / n_unl))
    chosen = (
        examples.select("text", "positive").mapInPandas(count, "feature string, n long, p long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
        .where("p >= 2").select("feature", excess.alias("excess")).where("excess > 2")
        .orderBy(F.desc("excess"), "feature").limit(max_features)
    )
    names = [r["feature"] for r in chosen.collect()]
    number = {f: i for i, f in enumerate(names)}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [
                sorted({number[f] for w in set(_words(t.lower())) for f in word_features(w) if f in number})
                for t in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "positive": batch["positive"], "held": held})

    table = examples.mapInPandas(describe, "doc_id long, positive boolean, held array<int>").toPandas()
    table = table.sort_values(["doc_id", "positive"], kind="stable")
    sizes = table["held"].map(len).to_numpy(dtype=np.int64)
    features = np.concatenate([np.zeros(0, np.int64), *table["held"]]).astype(np.int64)
    weights, bias = fit_positive_unlabelled(
        np.repeat(np.arange(len(table)), sizes), features, table["positive"].to_numpy(dtype=bool),
        prior=min(max(toxic / n, 1e-3), 0.999), n_features=len(names),
    )
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=True)), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row; null and empty texts get the score of a text without features."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            scores = pa.array([of(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = model.scorer()
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text"))
            yield batch.filter(pa.array([of(t.as_py()) < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; those whose id hash is 0 modulo 5 are held out of training."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text")
    labels = read_corpus(spark, data_dir, "labels", "doc_id", "toxic").where(fold("doc_id", 5) != 0)
    scores = score_toxicity(docs, fit_toxicity(docs, labels))
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
