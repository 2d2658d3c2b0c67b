"""Offers like a given one, as listing sites show beside an ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.operators.latest import latest_rows
from immolytics.operators.neighbours import nearest
from immolytics.plans.history import scrape_order
from immolytics.sources.tables import read_wohnung


def similar_apartments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every apartment offer the ``k`` offers of its postal code that are
    closest in size and rent.

    Both count by ratio, so 10% more space weighs as much as 10% more rent.  Only
    the latest scrape of an offer counts, and only with a rent and a size.
    """
    rent = largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).cast("double")
    offers = read_wohnung(spark, data_dir).select("scoutId", "date", "geo_plz", "livingSpace", rent.alias("rent"))
    offers = latest_rows(offers, "scoutId", scrape_order())
    finite = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    offers = offers.where(finite("rent") & finite("livingSpace"))
    found = nearest(offers.select(F.col("scoutId").alias("id"), F.col("geo_plz").alias("group"), F.col("livingSpace").alias("x"), F.col("rent").alias("y")), k)
    return found.select(F.col("id").alias("scoutId"), "rank", F.col("other").alias("similarScoutId"), "distance")


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["similar_apartments"]
