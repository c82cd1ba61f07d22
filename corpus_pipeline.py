"""From raw documents to a tokenized training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns the rows it keeps, with
the columns of ``docs``; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.llm import mixing, ngram_join, secret_scan, sentencepiece_codec, toxicity
from reelwise.llm.tables import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that a classifier, learned from the marked ones, finds toxic."""
    model = toxicity.fit_toxicity(docs, read_corpus(spark, data_dir, "labels", "doc_id", "toxic"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word sequences."""
    return ngram_join.drop_near_duplicates(docs, words=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by markers."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.repeat_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return sentencepiece_codec.encode_texts(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``, storing what each returns."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
