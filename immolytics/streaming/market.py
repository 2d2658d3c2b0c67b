"""Streams that follow the apartment market: typical rents per state, and offers
that vanish and return.

* Rent quartiles: every state has a quantile sketch of fixed size.  A batch's
  offers are summed up in sketches of their own, merged with those stored so far
  and stored again, so no offer is kept or read twice.
* Absences: the stream keeps, per offer, the scrapes that list it.  An offer
  missing from the latest scrape is reported at once, and the report is corrected
  when a later batch has the offer again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolytics.functions.amounts import largest_amount
from immolytics.functions.scrapes import scrape_month
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.schemas import wohnung_struct
from immolytics.streaming.batches import BatchLog, file_stream, run_available

# Size of a quantile sketch; its ranks are off by about 0.2% of the rows.
SKETCH = 1600
QUARTILES = {"lowerQuartile": 0.25, "medianRent": 0.5, "upperQuartile": 0.75}

SKETCH_SCHEMA = T.StructType(
    [T.StructField("regio1", T.StringType()), T.StructField("offers", T.LongType()), T.StructField("rents", T.BinaryType())]
)


def stream_rent_quartiles(
    spark: SparkSession, offers_source: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Add the offers available under ``offers_source`` and return the number
    of offers and the quartiles of rent per square metre of every state."""
    log = BatchLog(root.rstrip("/") + "/sketches")
    rent = largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).cast("double")
    merged = [F.sum("offers").alias("offers"), F.kll_merge_agg_double("rents", F.lit(SKETCH)).alias("rents")]

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counting = batch.where("livingSpace > 0").select("regio1", (rent / F.col("livingSpace")).alias("value")).where("value is not null")
        new = counting.groupBy("regio1").agg(
            F.count("*").alias("offers"), F.kll_sketch_agg_double("value", F.lit(SKETCH)).alias("rents")
        )
        # A batch that is repeated after a failure starts from those before it.
        stored = log.read(spark, SKETCH_SCHEMA).where(F.col("batch") == batch_id - 1).drop("batch")
        log.write(stored.unionByName(new).groupBy("regio1").agg(*merged), batch_id)

    offers = file_stream(spark, offers_source, wohnung_struct(), files_per_batch)
    run_available(offers.writeStream.foreachBatch(each_batch), checkpoint)
    rows = log.read(spark, SKETCH_SCHEMA)
    last = rows.agg(F.max("batch")).first()[0]
    quantiles = [F.kll_sketch_get_quantile_double("rents", F.lit(p)).alias(name) for name, p in QUARTILES.items()]
    return rows.where(F.col("batch") == F.lit(last)).select("regio1", "offers", *quantiles)


LISTED_SCHEMA = T.StructType(
    [
        T.StructField("scoutId", T.LongType()),
        T.StructField(
            "listed",
            T.ArrayType(
                T.StructType([T.StructField("month", T.IntegerType()), T.StructField("date", T.StringType()), T.StructField("totalRent", T.DoubleType())])
            ),
        ),
    ]
)


def stream_offer_absences(
    spark: SparkSession, offers_source: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take in the offers available under ``offers_source`` and return all
    absences as known now."""
    log = BatchLog(root.rstrip("/") + "/listings")
    offers = file_stream(spark, offers_source, wohnung_struct(), files_per_batch)
    scrape = F.struct(scrape_month(F.col("date")).alias("month"), "date", "totalRent")
    listed = offers.groupBy("scoutId").agg(F.collect_set(scrape).alias("listed"))
    run_available(listed.writeStream.outputMode("update").foreachBatch(lambda b, i: log.write(b, i)), checkpoint)
    return offer_absences(log.latest(spark, LISTED_SCHEMA, "scoutId"))


def offer_absences(listings: DataFrame) -> DataFrame:
    """Each run of scrapes that miss an offer after one that ``listed`` it:
    where it was last seen, how many scrapes missed it, and its return, if any."""
    scrapes = listings.select(F.explode("listed").alias("s")).select("s.month").distinct()
    # All scrapes in one short list: one a month at most.
    months = maybe_broadcast(scrapes.agg(F.array_sort(F.collect_list("month")).alias("months")))
    seen = listings.select("scoutId", F.array_sort("listed").alias("listed")).join(months)
    each = seen.select("scoutId", "months", "listed", F.posexplode("listed").alias("place", "last"))
    each = each.withColumn("next", F.get("listed", F.col("place") + 1))
    place = lambda month: F.array_position("months", month).cast("int")
    until = F.coalesce(place(F.col("next.month")), F.size("months") + 1)
    return each.withColumn("missedScrapes", until - place(F.col("last.month")) - 1).where("missedScrapes > 0").select(
        "scoutId",
        F.col("last.date").alias("lastSeen"),
        "missedScrapes",
        F.col("next.date").alias("returned"),
        F.col("last.totalRent").alias("lastTotalRent"),
        F.col("next.totalRent").alias("returnTotalRent"),
    )
