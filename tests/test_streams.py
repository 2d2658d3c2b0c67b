"""Stream jobs on small arriving files: a restart continues without loss
or repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from immolytics.plans import ingest, text
from immolytics.sources.tables import read_offer_export, read_wohnung
from immolytics.streaming import exports, listings, market
from immolytics.streaming.batches import BatchLog
from tests.compare import spark_rows


def _land(df, folder):
    df.coalesce(1).write.parquet(folder)


def test_word_stream_restart(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.01")
    offers = read_wohnung(spark, path)
    _land(offers.where(F.col("date") == "Sep18"), f"{scratch}/in/0")
    first = listings.stream_word_frequencies(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/ckpt")
    assert first.count() > 0
    # Fold the log between the runs, and again over the first snapshot.
    log = BatchLog(f"{scratch}/state/updates")
    log.fold(spark, listings.WORD_SCHEMA, "word")
    assert spark_rows(log.latest(spark, listings.WORD_SCHEMA, "word").drop("batch")) == spark_rows(first)
    _land(offers.where(F.col("date") != "Sep18"), f"{scratch}/in/1")
    listings.stream_word_frequencies(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/ckpt")
    log.fold(spark, listings.WORD_SCHEMA, "word")
    again = listings.stream_word_frequencies(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/ckpt")
    assert spark_rows(again) == spark_rows(text.corpus_word_frequencies(spark, path))


def test_offer_merge_continues(spark, data_root, scratch):
    """Stopped after half of the files, then restarted over all of them."""
    path = os.path.join(data_root, "sf0.1")
    export, base = read_offer_export(spark, path), read_wohnung(spark, path)
    files = sorted(r.fileName for r in export.select("fileName").distinct().collect())
    for half in (files[::2], files[1::2]):
        _land(export.where(F.col("fileName").isin(half)), f"{scratch}/in/{len(half)}-{half[0]}")
        merged = exports.stream_offer_upsert(spark, base, f"{scratch}/in/*", f"{scratch}/table", f"{scratch}/ckpt", files_per_batch=4)
    assert spark_rows(merged) == spark_rows(ingest.apartment_offer_upsert(spark, path))


def test_uncommitted_attempt_is_invisible(spark, scratch):
    from pyspark.sql import types as T

    from immolytics.storage import CommittedTable

    table = CommittedTable(f"{scratch}/t", "unit", T.StringType())
    schema = T.StructType([T.StructField("unit", T.StringType()), T.StructField("v", T.LongType())])
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], schema)
    # An attempt whose commit never happened, as after a crash mid-write.
    rows.withColumn("attempt", F.lit("crashed")).write.partitionBy("attempt").parquet(table.data)
    assert table.read(spark, schema).count() == 0
    table.write(rows, rows.select("unit").distinct())
    table.write(rows.where("unit = 'a'"), rows.select("unit").where("unit = 'a'").distinct())
    got = sorted(tuple(r) for r in table.read(spark, schema).collect())
    assert got == [("a", 1), ("a", 2), ("b", 3)]


def test_offers_vanish_and_return(spark, data_root, scratch):
    """An absence is reported before the offer returns, and corrected then."""
    template = read_wohnung(spark, os.path.join(data_root, "sf0.01")).limit(0)
    scrapes = {"Sep18": [(1, 500.0), (2, 600.0)], "May19": [(2, None)], "Oct19": [(3, 700.0)], "Feb20": [(1, 550.0), (3, 710.0)]}
    want = {
        "Sep18": set(),
        "May19": {(1, "Sep18", 1, None, 500.0, None)},
        "Oct19": {(1, "Sep18", 2, None, 500.0, None), (2, "May19", 1, None, None, None)},
        "Feb20": {(1, "Sep18", 2, "Feb20", 500.0, 550.0), (2, "May19", 2, None, None, None)},
    }
    for date, offers in scrapes.items():
        rows = spark.createDataFrame([(i, date, rent) for i, rent in offers] * 2, "scoutId long, date string, totalRent double")
        _land(template.unionByName(rows, allowMissingColumns=True), f"{scratch}/in/{date}")
        got = market.stream_offer_absences(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/ckpt")
        assert {tuple(r) for r in got.collect()} == want[date]


def test_rent_quartiles_keep_their_error(spark, data_root, scratch):
    offers = read_wohnung(spark, os.path.join(data_root, "sf0.1")).where("livingSpace > 0")
    for i, part in enumerate(offers.randomSplit([0.7, 0.2, 0.1], seed=1)):
        _land(part, f"{scratch}/in/{i}")
        got = market.stream_rent_quartiles(spark, f"{scratch}/in/*", f"{scratch}/state", f"{scratch}/ckpt", 1).collect()
    values = {}
    for r in offers.selectExpr("regio1", "greatest(totalRent, serviceCharge, baseRent) / livingSpace AS value").where("value is not null").collect():
        values.setdefault(r.regio1, []).append(r.value)
    assert {r.regio1: r.offers for r in got} == {state: len(v) for state, v in values.items()}
    for r in got:
        for p, found in ((0.25, r.lowerQuartile), (0.5, r.medianRent), (0.75, r.upperQuartile)):
            own = values[r.regio1]
            assert sum(v <= found for v in own) >= (p - 0.01) * len(own) and sum(v >= found for v in own) >= (1 - p - 0.01) * len(own)
