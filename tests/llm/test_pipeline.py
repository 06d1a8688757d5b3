"""The pipeline over a small folder of tables with NULLs and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from nilometer.llm import simhash


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    columns, kept = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        before, kept = kept, stage(spark, kept, odd).cache()
        assert kept.columns == columns, name
        assert 0 < kept.select("doc_id").distinct().count() <= before.count()
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    groups = simhash.near_duplicates(kept).groupBy("component_id").agg({"doc_id": "min"})
    assert groups.count() == len(ids)
    clean = labels.where("quality = 1 and toxic = 0").join(docs, "doc_id")
    words = clean.where("size(split(text, ' ')) > 40")
    passed = corpus_pipeline.good_documents(spark, docs, odd)
    assert passed.join(words.select("doc_id"), "doc_id").count() > 0.97 * words.count()
    tokens = corpus_pipeline.tokens(spark, kept, odd)
    assert tokens.where("not decodes").count() == 0 and tokens.count() == kept.count()
