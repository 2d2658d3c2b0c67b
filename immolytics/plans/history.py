"""Listing history: latest captures and scrapes, rent and price changes.

House ads can be captured several times (same ``Objekt_ID``, later
``Erfasst_am``), and apartment offers relisted in later scrapes (same
``scoutId``, later ``date``).  Rows equal in id and capture time (or scrape)
are copies.  Scrape labels are ordered by time, not as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.scrapes import scrape_month
from immolytics.operators.latest import latest_rows, with_previous
from immolytics.sources.tables import read_houses, read_wohnung, require_columns


def scrape_order(date_col: str = "date") -> F.Column:
    """Non-NULL ordering key of a scrape label: time rank, then the text."""
    return F.struct(F.coalesce(scrape_month(F.col(date_col)), F.lit(0)), F.col(date_col))


def latest_house_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest capture of every house ad, all columns unchanged."""
    houses = require_columns(read_houses(spark, data_dir), ["Objekt_ID", "Erfasst_am"], "houses")
    return latest_rows(houses, "Objekt_ID", F.col("Erfasst_am"))


def latest_apartment_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent scrape of every apartment offer, all columns."""
    offers = require_columns(read_wohnung(spark, data_dir), ["scoutId", "date"], "wohnung")
    return latest_rows(offers, "scoutId", scrape_order())


def offer_rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer listed in two or more scrapes: each scrape's rents next to
    the closest earlier scrape's."""
    offers = require_columns(
        read_wohnung(spark, data_dir), ["scoutId", "date", "totalRent", "baseRent"], "wohnung"
    ).select("scoutId", "date", "totalRent", "baseRent")
    hist = with_previous(offers, "scoutId", "date", scrape_order(), ["totalRent", "baseRent"])
    return hist.where(F.col("versions") >= 2).select(
        "scoutId", "date", "totalRent", "baseRent",
        "previousDate", "previousTotalRent", "previousBaseRent",
    )


def house_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose asking or exact price differs from the ad's
    immediately earlier capture (NULL differs from a value)."""
    houses = require_columns(
        read_houses(spark, data_dir), ["Objekt_ID", "Erfasst_am", "Preis", "ExactPreis"], "houses"
    ).select("Objekt_ID", "Erfasst_am", "Preis", "ExactPreis")
    hist = with_previous(houses, "Objekt_ID", "Erfasst_am", F.col("Erfasst_am"), ["Preis", "ExactPreis"])
    changed = F.col("previousErfasst_am").isNotNull() & (
        ~F.col("Preis").eqNullSafe(F.col("previousPreis"))
        | ~F.col("ExactPreis").eqNullSafe(F.col("previousExactPreis"))
    )
    return hist.where(changed).select(
        "Objekt_ID",
        F.col("Erfasst_am").alias("capture"),
        F.col("previousErfasst_am").alias("previousCapture"),
        "previousPreis", "Preis", "previousExactPreis", "ExactPreis",
    )


def offer_picture_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relisted offers whose picture count differs from the offer's closest
    earlier scrape (a sign of a reworked ad); NULL differs from a value."""
    offers = require_columns(
        read_wohnung(spark, data_dir), ["scoutId", "date", "pictureCount"], "wohnung"
    ).select("scoutId", "date", "pictureCount")
    hist = with_previous(offers, "scoutId", "date", scrape_order(), ["pictureCount"])
    changed = F.col("previousDate").isNotNull() & ~F.col("pictureCount").eqNullSafe(F.col("previousPictureCount"))
    return hist.where(changed).select("scoutId", "date", "previousDate", "previousPictureCount", "pictureCount")

# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "latest_house_ads",
    "latest_apartment_offers",
    "offer_rent_history",
    "house_price_changes",
    "offer_picture_count_changes",
]
