"""Properties: the aggregate-and-broadcast statistics equal the window
form, word maps add up to the token count, and results do not depend on
shuffle partitioning or ANSI mode."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from immolytics.plans import report, text
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_statistics_equal_window_form(spark, folder):
    listings = report.house_listings(spark, folder)
    w = Window.partitionBy("state")
    windowed = listings.select(
        *listings.columns,
        F.avg("purchasePrice").over(w).alias("statePurchasePriceAverage"),
        F.max("purchasePrice").over(w).alias("statePurchasePriceMax"),
        F.min("purchasePrice").over(w).alias("statePurchasePriceMin"),
        F.avg("rent").over(w).alias("stateRentAverage"),
        F.max("rent").over(w).alias("stateRentMax"),
        F.min("rent").over(w).alias("stateRentMin"),
    )
    assert spark_rows(windowed) == spark_rows(report.house_state_stats(spark, folder))


def test_word_maps_add_up(spark, folder):
    profiles = text.apartment_profiles(spark, folder)
    bad = profiles.where(
        F.aggregate(F.map_values("wordMap"), F.lit(0), lambda acc, n: acc + n) != F.col("totalWordCount")
    )
    assert bad.count() == 0
    total = profiles.agg(F.sum("totalWordCount")).first()[0]
    corpus = text.corpus_word_frequencies(spark, folder).agg(F.sum("occurrences")).first()[0]
    assert total == corpus


@pytest.mark.parametrize(
    "job",
    [report.state_extremes_report, text.state_word_frequencies, text.top_words_per_state, report.state_statistics],
)
def test_independent_of_partitioning_and_ansi(spark, folder, job):
    base = spark_rows(job(spark, folder))
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.ansi.enabled", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert spark_rows(job(spark, folder)) == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
