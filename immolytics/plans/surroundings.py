"""Houses for sale against the apartment rents around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.functions.scrapes import scrape_month, utc_month
from immolytics.operators.latest import latest_rows
from immolytics.operators.medians import linked_medians
from immolytics.operators.sizing import maybe_broadcast
from immolytics.plans.history import scrape_order
from immolytics.sources.tables import read_geodata, read_houses, read_wohnung

EARTH_RADIUS = 6371.0
NEAR = 10.0


def _distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in km."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    root = F.sqrt(half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon))
    return 2 * EARTH_RADIUS * F.asin(F.least(root, F.lit(1.0)))


def near_codes(geodata: DataFrame, km: float = NEAR) -> DataFrame:
    """(code, near): postal codes with places at most ``km`` apart, each code
    itself included.

    Places are put into cubes of that size, so only neighbouring cubes are
    compared.  Unlike degrees, cubes have the same size everywhere.
    """
    places = geodata.where("postalCode is not null").select("postalCode", "lat", "lon").distinct()
    lat, lon = F.radians("lat"), F.radians("lon")
    across = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    places = places.withColumns({axis: F.floor(c * EARTH_RADIUS / km) for axis, c in zip("xyz", across)})
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    around = places.select(F.col("postalCode").alias("near"), F.col("lat").alias("nearLat"), F.col("lon").alias("nearLon"), "x", "y", "z")
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.transform(steps, lambda s: F.col(axis) + s)))
    close = _distance(F.col("lat"), F.col("lon"), F.col("nearLat"), F.col("nearLon")) <= km
    return places.join(around, ["x", "y", "z"]).where(close).select(F.col("postalCode").alias("code"), "near").distinct()


def _rent_per_square_meter() -> Column:
    rent = largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).cast("double")
    return F.when(F.col("livingSpace") > 0, rent / F.col("livingSpace"))


def house_rental_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house for sale with the number of apartments within 10 km, their
    median rent per square metre, and a year's rent at that level over the price.

    Surroundings depend on the postal code alone, so they are worked out per
    code and houses are only joined to the result.
    """
    offers = read_wohnung(spark, data_dir).select("scoutId", "date", "geo_plz", _rent_per_square_meter().alias("value"))
    offers = latest_rows(offers, "scoutId", scrape_order()).where("value is not null")
    columns = ["Objekt_ID", "Erfasst_am", "plz", "Preis", "ExactPreis", "Wohnflaeche_m2"]
    houses = latest_rows(read_houses(spark, data_dir).select(*columns), "Objekt_ID", F.col("Erfasst_am"))
    links = near_codes(read_geodata(spark, data_dir)).select(F.col("code").alias("group"), F.col("near").alias("part"))
    rents = linked_medians(links, offers.select(F.col("geo_plz").cast("bigint").alias("part"), "value"))
    price = largest_amount(F.col("Preis"), F.col("ExactPreis"))
    usable = (price > 1) & (F.col("Wohnflaeche_m2") > 0)
    return houses.join(maybe_broadcast(rents), F.col("plz") == F.col("group"), "left").select(
        "Objekt_ID",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("apartments"),
        F.col("median").alias("medianRent"),
        F.when(usable, 12 * F.col("median") * F.col("Wohnflaeche_m2") / price).alias("grossYield"),
    )


def house_rents_at_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every capture of a house ad with the apartment rents of its postal code
    in the latest scrape known by then.

    A scrape is known from the month after its own.  Each code has few scrapes,
    so they are listed in one row per code, and a capture picks its own from the
    list: neither captures nor offers are sorted or matched by time.
    """
    captures = read_houses(spark, data_dir).select("Objekt_ID", "Erfasst_am", "plz").dropDuplicates(["Objekt_ID", "Erfasst_am"])
    offers = read_wohnung(spark, data_dir).select("scoutId", "date", "geo_plz", _rent_per_square_meter().alias("value"))
    offers = offers.dropDuplicates(["scoutId", "date"]).where("value is not null and geo_plz is not null")
    scrape = F.struct(F.col("geo_plz").cast("bigint").alias("code"), scrape_month(F.col("date")).alias("month"), "date")
    offers = offers.select(scrape.alias("part"), "value").where("part.month is not null")
    medians = linked_medians(offers.select(F.col("part").alias("group"), "part").distinct(), offers)
    listed = F.array_sort(F.collect_list(F.struct("group.month", "group.date", "n", "median")))
    scrapes = maybe_broadcast(medians.groupBy("group.code").agg(listed.alias("scrapes")))
    known = F.filter("scrapes", lambda s: s["month"] < utc_month(F.col("Erfasst_am")))
    return captures.join(scrapes, F.col("plz") == F.col("code"), "left").withColumn("last", F.try_element_at(known, F.lit(-1))).select(
        "Objekt_ID",
        "Erfasst_am",
        F.col("last.date").alias("scrape"),
        F.coalesce("last.n", F.lit(0)).cast("bigint").alias("offers"),
        F.col("last.median").alias("medianRent"),
    )


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["house_rental_values", "house_rents_at_capture"]
