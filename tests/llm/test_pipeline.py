"""The corpus pipeline, stage by stage, on a small folder."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_feeds_the_next(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns = docs.columns
    for name, apply in corpus_pipeline.STAGES:
        kept = apply(spark, docs, sf001)
        if name != "tokens":
            assert kept.columns == columns
        before, after = docs.select("doc_id").distinct().count(), kept.select("doc_id").distinct().count()
        assert 0 < after <= before, name
        docs = kept
    assert docs.filter("n_tokens = 0").isEmpty()


def test_an_empty_table_passes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, apply in corpus_pipeline.STAGES:
        docs = apply(spark, docs, sf001)
    assert docs.count() == 0
