"""Every operator and pipeline stage on nulls, blank and very long texts,
repeated rows, empty tables and extra columns with names of their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from immolytics.llm import byte_bpe, contamination, exact_repeats, personal_data, quality_rules, sharding, simhash, site_quality, toxicity, url_filter
from tests.llm.rows import odd_documents, prose

EXTRA = ("ledger", "node", "fingerprint", "item_id", "shard", "component", "rate", "words", "size")


def benchmark(spark):
    return spark.createDataFrame([(1, prose(2, 40)), (None, None)], "item_id long, text string")


def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(10)] + [(None, None, None)], "doc_id long, quality int, toxic int")


OPERATORS = {
    "quality": lambda s, d: quality_rules.with_ledger(d),
    "fingerprint": lambda s, d: simhash.near_duplicates(simhash.with_fingerprint(d)),
    "passages": lambda s, d: contamination.with_passages(d, benchmark(s)),
    "spans": lambda s, d: personal_data.with_spans(d),
    "tokens": lambda s, d: byte_bpe.with_round_trip(d, byte_bpe.vocabulary()),
    "toxicity": lambda s, d: toxicity.with_toxicity(d, toxicity.train(d, labels(s))),
    "shards": lambda s, d: sharding.shuffled_shards(d, 3),
    "repeats": lambda s, d: exact_repeats.without_repeats(d),
    "sites": lambda s, d: site_quality.with_site_quality(d, labels(s), F.col("source"), F.col("lang")),
    "urls": lambda s, d: url_filter.with_verdict(d, "text"),
}


@pytest.fixture(scope="module", params=["plain", "extra", "empty"])
def documents(spark, request):
    rows = odd_documents(spark)
    if request.param == "extra":
        rows = rows.withColumns({name: F.lit("own") for name in EXTRA})
    return rows.limit(0) if request.param == "empty" else rows


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_every_row(spark, documents, name):
    got = OPERATORS[name](spark, documents)
    assert len(got.collect()) == documents.count()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark(spark).write.parquet(f"{path}/benchmark.parquet")
    odd_documents(spark).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_the_columns(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        got = stage(spark, documents, folder)
        assert got.count() <= documents.count(), name
        if name != "tokens":
            assert got.columns == documents.columns, name


def test_pipeline(spark, folder):
    """Of two equal long texts one stays; the one that repeats a benchmark
    item, the blank and the repetitive ones go."""
    got = corpus_pipeline.run(spark, folder)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got.collect()) == [(False, 5), (False, 8), (True, 0)]
    assert all(r.n_tokens == len(r.ids) for r in got.collect())
