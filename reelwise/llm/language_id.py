"""Language identification with spans for mixed-language text.

Every language gets a letter model: how likely each letter is after the two
before it. The script of a word first narrows the languages that can have
written it. A Viterbi pass over the words of a text then finds the sequence of
languages with the best total, where each change costs a penalty, so short
foreign words don't split a span.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.llm.tables import fold, read_corpus, uniform

# First code point of Unicode ranges and the script of the letters that follow it.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"),
    (0x3040, "Kana"), (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x3400, "Han"),
    (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
]
_FIRST = [start for start, _ in SCRIPTS]

_words = regex.compile(r"\p{L}+").findall


def script(letter: str) -> str:
    return SCRIPTS[bisect_right(_FIRST, ord(letter)) - 1][1]


def _grams(word: str) -> list[str]:
    padded = f"  {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


class LanguageModel:
    """Letter counts per language, from (language, three letters, count) rows.

    ``penalty`` is the cost of a change of language, in natural logarithms.
    """

    def __init__(self, counts: list[tuple[str, str, int]], penalty: float = 12.0):
        self.languages = sorted({lang for lang, _, _ in counts})
        self.penalty = penalty
        size = len(self.languages)
        number = {lang: i for i, lang in enumerate(self.languages)}
        grams: dict[str, np.ndarray] = {}
        heads: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for lang, gram, n in counts:
            grams.setdefault(gram, np.zeros(size))[number[lang]] += n
            heads.setdefault(gram[:2], np.zeros(size))[number[lang]] += n
            if gram[2] != " ":
                scripts.setdefault(script(gram[2]), np.zeros(size))[number[lang]] += n
        letters = len({g[2] for g in grams}) + 1
        smooth = 0.1
        logs = [np.log((n + smooth) / (heads[g[:2]] + smooth * letters)) for g, n in grams.items()]
        logs += [math.log(smooth) - np.log(n + smooth * letters) for n in heads.values()]
        self.logs = np.array([*logs, np.zeros(size)])
        self.rows = {g: i for i, g in enumerate([*grams, *heads])}  # of a gram, or of its first two letters
        total = sum(scripts.values(), np.zeros(size))
        # A script belongs to a language that writes at least 1 in 100 letters with it.
        self.writes = {s: n >= 0.01 * total for s, n in scripts.items()}
        self.anything = np.ones(size, dtype=bool)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word per language, relative to the likeliest.

        Languages that don't write the word's script rank last; if none does, all are equal.
        """
        rows, starts, find, nothing = [], [], self.rows.get, len(self.logs) - 1
        for word in words:
            starts.append(len(rows))
            for gram in _grams(word):
                row = find(gram)
                rows.append(find(gram[:2], nothing) if row is None else row)
        scores = np.add.reduceat(self.logs[rows], starts, axis=0)
        can = np.array([self.writes.get(script(w[0]), ~self.anything) for w in words])
        unknown = ~can.any(axis=1)
        can[unknown], scores[unknown] = True, 0
        lowest = np.where(can, scores, np.inf).min(axis=1, keepdims=True)
        scores = np.where(can, scores, lowest - self.penalty)
        return np.maximum(scores - scores.max(axis=1, keepdims=True), -2 * self.penalty)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """Language number per word that maximises the scores less the penalties for changes."""
        if scores.shape[1] == 1:
            return np.zeros(len(scores), dtype=np.int64)
        top = int(scores.sum(axis=0).argmax())
        # Leaving the language that is best overall costs a penalty at either end of the text and
        # two within it. If no run of words gains other languages as much, no change pays.
        others = np.delete(scores, top, axis=1).max(axis=1)
        gained = np.cumsum(np.append(0.0, others - scores[:, top]))
        within = (gained - np.minimum.accumulate(gained)).max()
        if max(gained.max(), gained[-1] - gained.min(), within / 2) <= self.penalty:
            return np.full(len(scores), top)
        totals, penalty, back = [0.0] * scores.shape[1], self.penalty, []
        for row in scores.tolist():
            best = max(totals)
            source, switched = totals.index(best), best - penalty
            back.append([i if t >= switched else source for i, t in enumerate(totals)])
            totals = [max(t, switched) + s for t, s in zip(totals, row, strict=True)]
        path = np.empty(len(scores), dtype=np.int64)
        at = totals.index(max(totals))
        for i in range(len(back) - 1, -1, -1):
            path[i] = at
            at = back[i][at]
        return path

    def labeller(self, memory: int = 400_000):
        """A function from text to (words, language number per word); ``memory`` bounds the words it remembers."""
        known: dict[str, int] = {}
        table = np.zeros((memory, len(self.languages)), dtype=np.float32)

        def label(text: str | None) -> tuple[list[str], np.ndarray]:
            words = _words(text.lower()) if text else []
            if not words or not self.languages:
                return words, np.zeros(0, np.int64)
            rows = list(map(known.get, words))
            if None in rows:
                new = list({w for w, r in zip(words, rows, strict=True) if r is None})
                if len(known) + len(new) > memory:
                    known.clear()
                    new = list(set(words))
                if len(new) > memory:
                    return words, self.best_path(self.word_scores(words))
                start = len(known)
                table[start : start + len(new)] = self.word_scores(new)
                known.update(zip(new, range(start, start + len(new)), strict=True))
                rows = list(map(known.__getitem__, words))
            return words, self.best_path(table[rows].astype(np.float64))

        return label


def fit_languages(docs: DataFrame, max_per_language: int = 2000, seed: int = 7) -> LanguageModel:
    """Learn letter models from ``docs`` (doc_id, text, lang).

    About ``max_per_language`` documents of each language are learned from,
    drawn by a hash of the id, or all if there are fewer; every letter sequence
    in them counts. Rows without text or language are ignored.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    # One row per language: it is sent to the texts, which stay where they are read.
    rates = known.groupBy("lang").agg((max_per_language / F.count("*")).alias("_rate"))
    texts = known.join(F.broadcast(rates), "lang").where(uniform(seed, F.col("doc_id")) < F.col("_rate"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                words.setdefault(lang, Counter()).update(_words(text.lower()))
        for lang, counts in words.items():
            grams: Counter = Counter()
            for word, n in counts.items():
                for gram in _grams(word):
                    grams[gram] += n
            yield pd.DataFrame({"lang": lang, "gram": list(grams), "n": list(grams.values())})

    grams = texts.select("text", "lang").mapInPandas(count, "lang string, gram string, n long")
    summed = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return LanguageModel(sorted(tuple(r) for r in summed.collect()))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row.

    ``spans`` lists (lang, start, end) over the text's words (runs of letters),
    ``end`` exclusive. ``lang_pred`` holds most letters, of equal ones the first
    by name, and ``score`` is its share of them. Texts without a letter, and
    null ones, are ``und`` with score 0 and no spans.
    """
    item = pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label = model.labeller()
        for batch in batches:
            names, shares, spans = [], [], []
            for text in batch.column(1):
                words, path = label(text.as_py())
                if not len(path):
                    names.append("und")
                    shares.append(0.0)
                    spans.append([])
                    continue
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                letters = np.bincount(path, weights=[len(w) for w in words], minlength=len(model.languages))
                names.append(model.languages[int(letters.argmax())])
                shares.append(float(letters.max() / letters.sum()))
                spans.append(
                    [{"lang": model.languages[path[a]], "start": a, "end": b} for a, b in zip(cuts, cuts[1:])]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(spans, pa.list_(item))],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
    )


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; those whose id hash is 2 modulo 4 are held out of training."""
    docs = read_corpus(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return label_languages(docs, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans"
    )
