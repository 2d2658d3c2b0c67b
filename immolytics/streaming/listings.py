"""Streams over arriving listings: state rent extremes, word frequencies,
villa alerts and postal-code house counts.

* Rent extremes: each micro-batch stores, in one write, per state its
  partial statistics (count, sum, maximum, minimum) and its rows at the
  batch's own extremes.  A row at a state's overall extreme is at its batch's
  extreme too, so the final extremes are the stored candidates equal to the
  combined maximum or minimum; rows later surpassed drop out.  Per batch,
  only a few rows per state are stored.
* Word frequencies and house counts are stateful streaming aggregations
  (state kept in the checkpoint); each batch's updated keys go to a batch
  log and the result is the latest value per key; ``BatchLog.fold`` keeps
  reads of a long log short.
* Villa alerts are a stateless filter written by the Parquet file sink,
  which commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolytics.functions.defaults import or_zero_long
from immolytics.functions.flags import lenient_true
from immolytics.functions.tokens import word_map
from immolytics.operators.lookup import distinct_areas
from immolytics.operators.sizing import DEFAULT_BROADCAST_ROWS, fits_broadcast
from immolytics.operators.stats import rows_at_extremes
from immolytics.operators.words import word_entries
from immolytics.plans.report import LISTING_COLUMNS, REPORT_COLUMNS, build_apartment_listings
from immolytics.plans.text import build_villa_listings, profile_tokens
from immolytics.sources.schemas import wohnung_struct
from immolytics.streaming.batches import BatchLog, file_stream, run_available

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("postalCode", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("rent", T.DoubleType()),
        T.StructField("purchasePrice", T.DoubleType()),
        T.StructField("Zimmer", T.StringType()),
        T.StructField("Garten", T.BooleanType()),
        T.StructField("Terrasse", T.BooleanType()),
        T.StructField("Haustiere", T.BooleanType()),
    ]
)
PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("rentSum", T.DoubleType()),
        T.StructField("rentCount", T.LongType()),
        T.StructField("stateRentMax", T.DoubleType()),
        T.StructField("stateRentMin", T.DoubleType()),
    ]
)


BATCH_ROW_SCHEMA = T.StructType(
    [T.StructField("kind", T.StringType())]
    + [f for f in PARTIAL_SCHEMA.fields]
    + [f for f in LISTING_SCHEMA.fields if f.name != "state"]
)


class RentExtremeTables:
    """Per-batch partial statistics and candidate rows, in one batch log
    (``kind`` is 'partial' or 'candidate')."""

    def __init__(self, root: str):
        self.batches = BatchLog(root.rstrip("/") + "/batches")


def stream_state_rent_extremes(
    spark: SparkSession, offers_source: str, geodata: DataFrame, root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process the offers available under ``offers_source`` and return the
    rows at their state's highest or lowest rent, with state statistics."""
    areas = distinct_areas(geodata)
    small = fits_broadcast(areas.select("state").distinct())
    tables = RentExtremeTables(root)
    source = file_stream(spark, offers_source, wohnung_struct(), files_per_batch)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        listings = build_apartment_listings(batch, areas, DEFAULT_BROADCAST_ROWS).persist()
        partial = listings.groupBy("state").agg(
            F.sum("rent").alias("rentSum"),
            F.count("rent").alias("rentCount"),
            F.max("rent").alias("stateRentMax"),
            F.min("rent").alias("stateRentMin"),
        )
        candidates = rows_at_extremes(
            listings, partial, "state", "rent", "stateRentMax", "stateRentMin", broadcast=small
        ).select(*LISTING_COLUMNS)
        rows = partial.withColumn("kind", F.lit("partial")).unionByName(
            candidates.withColumn("kind", F.lit("candidate")), allowMissingColumns=True
        )
        tables.batches.write(rows.select(*[f.name for f in BATCH_ROW_SCHEMA.fields]), batch_id)
        listings.unpersist()

    run_available(source.writeStream.foreachBatch(each_batch), checkpoint)
    return state_rent_extremes(spark, tables)


def state_rent_extremes(spark: SparkSession, tables: RentExtremeTables) -> DataFrame:
    """Combine the stored partial statistics and candidates."""
    logged = tables.batches.read(spark, BATCH_ROW_SCHEMA)
    partials = logged.where(F.col("kind") == "partial")
    stats = partials.groupBy("state").agg(
        F.lit(0.0).alias("statePurchasePriceAverage"),
        F.lit(0.0).alias("statePurchasePriceMax"),
        F.lit(0.0).alias("statePurchasePriceMin"),
        (F.sum("rentSum") / F.sum("rentCount")).alias("stateRentAverage"),
        F.max("stateRentMax").alias("stateRentMax"),
        F.min("stateRentMin").alias("stateRentMin"),
    )
    candidates = logged.where(F.col("kind") == "candidate").select(*LISTING_COLUMNS)
    return rows_at_extremes(
        candidates, stats, "state", "rent", "stateRentMax", "stateRentMin", broadcast=fits_broadcast(stats)
    ).select(*REPORT_COLUMNS)


WORD_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("occurrences", T.LongType()),
        T.StructField("documents", T.LongType()),
    ]
)


def stream_word_frequencies(
    spark: SparkSession, offers_source: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running word frequencies of the descriptions available under
    ``offers_source``; returns the current frequencies."""
    log = BatchLog(root.rstrip("/") + "/updates")
    offers = file_stream(spark, offers_source, wohnung_struct(), files_per_batch)
    entries = word_entries(profile_tokens(offers).select(word_map("tokens").alias("wordMap")), "wordMap", [])
    counts = entries.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: log.write(b, i))
    run_available(writer, checkpoint)
    return log.latest(spark, WORD_SCHEMA, "word").drop("batch")


def stream_villa_alerts(
    spark: SparkSession, offers_source: str, out_path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Emit the profiles of arriving offers that mention 'Villa' to the
    Parquet table at ``out_path``; returns everything emitted so far."""
    offers = file_stream(spark, offers_source, wohnung_struct(), files_per_batch)
    alerts = build_villa_listings(offers)
    run_available(alerts.writeStream.format("parquet").option("path", out_path), checkpoint)
    return spark.read.parquet(out_path)


HOUSE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("postalCode", T.LongType()),
        T.StructField("houses", T.LongType()),
        T.StructField("housesWithTerrace", T.LongType()),
    ]
)


def stream_postal_code_house_counts(
    spark: SparkSession, houses_source: str, schema: T.StructType, root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Running house and terrace counts per postal code (NULL code as 0)
    over the house ads available under ``houses_source``."""
    log = BatchLog(root.rstrip("/") + "/updates")
    houses = file_stream(spark, houses_source, schema, files_per_batch)
    counts = houses.groupBy(or_zero_long(F.col("plz")).alias("postalCode")).agg(
        F.count(F.lit(1)).alias("houses"),
        F.count(F.when(lenient_true(F.col("Terrasse")), F.lit(1))).alias("housesWithTerrace"),
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: log.write(b, i))
    run_available(writer, checkpoint)
    return log.latest(spark, HOUSE_COUNT_SCHEMA, "postalCode").drop("batch")
