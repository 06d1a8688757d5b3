"""Every job over tables without rows gives a result without rows and with its usual columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nilometer.llm import jobs, url_filter


@pytest.fixture(scope="module")
def no_rows(spark, odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    jobs.page_texts, jobs.mixing_rates, jobs.shard_assignment, jobs.page_languages,
    jobs.token_digests, jobs.quality_verdicts, jobs.packed_sequences, corpus_pipeline.run])
def test_jobs_without_rows(spark, no_rows, job):
    result = job(spark, no_rows)
    assert result.columns and result.collect() == []


def test_addresses_without_rows(spark):
    some = spark.createDataFrame([(1, "http://a.org/x")], "page_id int, url string")
    none = some.limit(0)
    assert url_filter.judge(none, {"org/": "allow"}, some.select("url")).collect() == []
    verdicts = url_filter.judge(some, {}, none.select(F.col("url"))).collect()
    assert [(r.page_id, r.rule, r.verdict) for r in verdicts] == [(1, None, "allow")]
