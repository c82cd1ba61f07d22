"""The whole corpus pipeline on the smallest documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_pass_rows_on(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, stage(spark, kept, sf001).cache()
        assert kept.columns[: len(docs.columns)] == docs.columns, name
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids and ids <= {r.doc_id for r in before.select("doc_id").collect()}
    assert kept.where("size(token_ids) > 0 AND length(text) > 0").count() == kept.where("length(text) > 0").count() > 0
    assert corpus_pipeline.run(spark, sf001).count() == kept.count()
