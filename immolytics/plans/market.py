"""Market statistics over the listings: counts per state, amenities,
rents per postal code, city and scrape, and lookup coverage.

All are grouped aggregations with partial (map-side) aggregation, so a hot
state, city or postal code never holds its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.operators.lookup import attach_state
from immolytics.operators.sizing import maybe_broadcast
from immolytics.operators.stats import group_statistics, rows_at_extremes
from immolytics.plans.report import ReportInputs
from immolytics.sources.tables import read_geodata, read_houses, read_wohnung, require_columns

RENT_MEASURE = {"rent": ("averageRent", "maxRent", "minRent")}


def _offer_rent() -> F.Column:
    return largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).cast("double")


def _rent_summary(offers: DataFrame, keys: list[str]) -> DataFrame:
    stats = group_statistics(offers.withColumn("rent", _offer_rent()), keys, RENT_MEASURE)
    return stats.select(
        *keys,
        F.col("listings").alias("apartments"),
        "averageRent",
        "minRent",
        "maxRent",
    )


def multi_state_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal codes the lookup assigns to two or more distinct state texts."""
    geo = require_columns(read_geodata(spark, data_dir), ["postalCode", "state"], "geodata")
    states = (
        geo.where(F.col("postalCode").isNotNull() & F.col("state").isNotNull())
        .groupBy("postalCode")
        .agg(F.array_sort(F.collect_set("state")).alias("states"))
    )
    return states.select(
        "postalCode", F.size("states").cast("bigint").alias("stateCount"), "states"
    ).where(F.col("stateCount") >= 2)


def unmatched_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing codes unknown to the lookup, per source, with listing counts.

    Listings are counted per code first; only the small per-code result is
    anti-joined to the (broadcast) set of known codes.  A NULL code never
    matches, so it is always reported.
    """
    geo = require_columns(read_geodata(spark, data_dir), ["postalCode"], "geodata")
    known = maybe_broadcast(
        geo.select(F.col("postalCode").alias("__known")).where(F.col("__known").isNotNull()).distinct()
    )
    parts = []
    for source, table, code in (
        ("house", read_houses(spark, data_dir), "plz"),
        ("apartment", read_wohnung(spark, data_dir), "geo_plz"),
    ):
        require_columns(table, [code], source)
        counts = table.groupBy(F.col(code).cast("bigint").alias("postalCode")).agg(
            F.count(F.lit(1)).alias("listings")
        )
        unmatched = counts.join(known, F.col("postalCode") == F.col("__known"), "left_anti")
        parts.append(unmatched.select(F.lit(source).alias("source"), "postalCode", "listings"))
    return parts[0].unionByName(parts[1])


def _tagged_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = ReportInputs(spark, data_dir)
    return inputs.houses().withColumn("source", F.lit("house")).unionByName(
        inputs.apartments().withColumn("source", F.lit("apartment"))
    )


def state_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state of the listings: house and apartment listing counts."""
    listings = _tagged_listings(spark, data_dir)
    return listings.groupBy("state").agg(
        F.count(F.when(F.col("source") == "house", F.lit(1))).alias("houses"),
        F.count(F.when(F.col("source") == "apartment", F.lit(1))).alias("apartments"),
    )


def state_amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and state: listings with a garden, a terrace, pets."""
    listings = _tagged_listings(spark, data_dir)
    return listings.groupBy("source", "state").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("Garten"), F.lit(1))).alias("withGarden"),
        F.count(F.when(F.col("Terrasse"), F.lit(1))).alias("withTerrace"),
        F.count(F.when(F.col("Haustiere"), F.lit(1))).alias("withPets"),
    )


def postal_code_rent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per apartment postal code: offers and average, lowest, highest rent."""
    offers = require_columns(
        read_wohnung(spark, data_dir), ["geo_plz", "totalRent", "serviceCharge", "baseRent"], "wohnung"
    )
    return _rent_summary(offers, ["geo_plz"])


def scrape_rent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and scrape: offers and average, lowest, highest rent."""
    offers = require_columns(
        read_wohnung(spark, data_dir), ["regio1", "date", "totalRent", "serviceCharge", "baseRent"], "wohnung"
    )
    return _rent_summary(offers, ["regio1", "date"])


def city_rent_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers at their city's highest or lowest rent (city from the offer).

    The number of cities is not bounded by a lookup, so the per-city
    extremes are joined back without a broadcast hint; the join key
    (city, rent) spreads a hot city over many tasks, and adaptive execution
    may still broadcast the small side at run time.
    """
    offers = require_columns(
        read_wohnung(spark, data_dir),
        ["scoutId", "regio2", "totalRent", "serviceCharge", "baseRent"],
        "wohnung",
    ).select("scoutId", "regio2", _offer_rent().alias("rent"))
    stats = group_statistics(offers, "regio2", {"rent": ("__avg", "cityRentMax", "cityRentMin")})
    stats = stats.select("regio2", "cityRentMax", "cityRentMin")
    return rows_at_extremes(
        offers, stats, "regio2", "rent", "cityRentMax", "cityRentMin", broadcast=False
    ).select("scoutId", "regio2", "rent", "cityRentMax", "cityRentMin")


def rent_per_square_meter_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state (as written in the offer) and scrape: offers with a total
    rent and a positive living space, and the average, lowest and highest
    total rent per square metre."""
    offers = require_columns(
        read_wohnung(spark, data_dir), ["regio1", "date", "totalRent", "livingSpace"], "wohnung"
    )
    per_sqm = offers.where(F.col("totalRent").isNotNull() & (F.col("livingSpace") > 0)).select(
        "regio1", "date", (F.col("totalRent") / F.col("livingSpace")).alias("rentPerSqm")
    )
    return per_sqm.groupBy("regio1", "date").agg(
        F.count(F.lit(1)).alias("offers"),
        F.avg("rentPerSqm").alias("averageRentPerSqm"),
        F.min("rentPerSqm").alias("minRentPerSqm"),
        F.max("rentPerSqm").alias("maxRentPerSqm"),
    )


def house_price_per_square_meter_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lookup state (NULL for unknown codes): houses with a purchase
    price and a positive living area, and the average, lowest and highest
    purchase price per square metre.  A code in two states counts in both,
    as in the state report."""
    inputs = ReportInputs(spark, data_dir)
    houses = require_columns(
        read_houses(spark, data_dir), ["plz", "Preis", "ExactPreis", "Wohnflaeche_m2"], "houses"
    ).select("plz", largest_amount(F.col("Preis"), F.col("ExactPreis")).alias("price"), "Wohnflaeche_m2")
    sized = houses.where(F.col("price").isNotNull() & (F.col("Wohnflaeche_m2") > 0))
    with_state = attach_state(sized, F.col("plz"), inputs.areas, inputs.max_broadcast_rows)
    per_sqm = with_state.select("state", (F.col("price") / F.col("Wohnflaeche_m2")).alias("pricePerSqm"))
    return per_sqm.groupBy("state").agg(
        F.count(F.lit(1)).alias("houses"),
        F.avg("pricePerSqm").alias("averagePricePerSqm"),
        F.min("pricePerSqm").alias("minPricePerSqm"),
        F.max("pricePerSqm").alias("maxPricePerSqm"),
    )

# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "multi_state_postal_codes",
    "unmatched_postal_codes",
    "state_listing_counts",
    "state_amenity_counts",
    "postal_code_rent_stats",
    "city_rent_extremes",
    "scrape_rent_stats",
    "rent_per_square_meter_by_state",
    "house_price_per_square_meter_by_state",
]
