"""Which house an ad shows and where it stands, when the ad doesn't say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.operators.components import connected_components
from immolytics.operators.latest import latest_rows
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.tables import read_geodata, read_houses
from immolytics.storage import staged

PLACEHOLDER_CODE = 1
# Share of the larger value by which sizes of the same house may differ.
TOLERANCE = 0.02
MOST_EDITS = 2


def _close(a: Column, b: Column) -> Column:
    return F.abs(a - b) <= TOLERANCE * F.greatest(a, b)


def _step(size: Column) -> Column:
    """Number of a size's step; close sizes are at most one step apart."""
    return F.when(size > 0, F.floor(F.ln(size) / 0.0203)).otherwise(-(10**9))


def _matches(homes: DataFrame) -> DataFrame:
    """(a, b): homes that may be the same house, where both plots are known and
    where one isn't.  Only homes of neighbouring steps are compared."""
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    other = homes.select("plz", "year", *[F.col(c).alias(f"{c}2") for c in ("node", "area", "plot", "type")], "areaStep", "plotStep")
    other = other.withColumn("areaStep", F.explode(F.transform(steps, lambda s: F.col("areaStep") + s)))
    known = other.where("plot2 is not null").withColumn("plotStep", F.explode(F.transform(steps, lambda s: F.col("plotStep") + s)))
    both = homes.where("plot is not null").join(known, ["plz", "year", "areaStep", "plotStep"]).where(_close(F.col("plot"), F.col("plot2")))
    one = homes.where("plot is null").join(other.drop("plotStep"), ["plz", "year", "areaStep"]).drop("plotStep")
    pairs = both.drop("plotStep").unionByName(one).where("node <> node2").where(_close(F.col("area"), F.col("area2")))
    return pairs.where("type is null or type2 is null or type = type2").select("node", "node2").distinct()


def same_house_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house ad with the smallest id among the ads of the same house,
    and their number.

    Ads match if code and year built are given and equal, and areas, plots and
    types agree as far as they are known; chains of matches show one house.  Ads
    that agree in all of this are one home from the start, so a busy postal code
    compares its different homes, not its ads.
    """
    columns = ["Objekt_ID", "Erfasst_am", "plz", "Baujahr", "Wohnflaeche_m2", "Grundstuecksflaeche_m2", "Haustyp"]
    ads = latest_rows(read_houses(spark, data_dir).select(*columns), "Objekt_ID", F.col("Erfasst_am")).drop("Erfasst_am")
    ads = ads.toDF("Objekt_ID", "plz", "year", "area", "plot", "type")
    home = ["plz", "year", "area", "plot", "type"]
    known = (F.col("plz") != PLACEHOLDER_CODE) & F.col("year").isNotNull() & F.col("area").isNotNull()
    homes = ads.where(known).groupBy(*home).agg(F.min("Objekt_ID").alias("node"), F.count("*").alias("ads"))
    homes = staged(homes.withColumns({"areaStep": _step(F.col("area")), "plotStep": _step(F.col("plot"))}), "homes")

    linked = connected_components(_matches(homes)).withColumnRenamed("component", "houseId")
    houses = homes.join(linked, "node", "left").withColumn("houseId", F.coalesce("houseId", "node"))
    sizes = houses.groupBy("houseId").agg(F.sum("ads").alias("ads"))
    found = houses.drop("ads").join(sizes, "houseId").where("ads > 1").select("houseId", "ads", *[F.col(c).alias(f"{c}2") for c in home])
    same = [F.col(c).eqNullSafe(F.col(f"{c}2")) for c in home]
    joined = ads.join(found, [F.col("plz") == F.col("plz2"), F.col("year") == F.col("year2"), F.col("area") == F.col("area2"), *same[3:]], "left")
    return joined.select("Objekt_ID", F.coalesce("houseId", "Objekt_ID").alias("houseId"), F.coalesce("ads", F.lit(1)).cast("bigint").alias("ads"))


def _shortened(name: Column) -> Column:
    """The name and all that is left after dropping up to ``MOST_EDITS``
    characters.  Names within that many edits have one of these in common."""
    found = F.array(name)

    def without_one(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    for _ in range(MOST_EDITS):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def recovered_house_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """House ads without a known postal code, with the places whose names are
    closest to theirs and the state these lie in, if it is one.

    Names may differ by two edits.  Each different name is looked up once, by
    what remains of it after dropping letters, so it only meets similar ones.
    """
    geodata = read_geodata(spark, data_dir)
    codes = maybe_broadcast(geodata.select(F.col("postalCode").alias("plz")).where("plz is not null").distinct())
    columns = read_houses(spark, data_dir).select("Objekt_ID", "Erfasst_am", "plz", "Ortschaft")
    ads = latest_rows(columns, "Objekt_ID", F.col("Erfasst_am")).join(codes, "plz", "left_anti").select("Objekt_ID", "Ortschaft")

    places = geodata.groupBy("ort").agg(F.collect_set("state").alias("states")).withColumn("place", F.lower("ort"))
    longest = places.agg(F.max(F.length("place"))).first()[0] or 0
    names = ads.select(F.lower("Ortschaft").alias("name")).distinct().where(F.length("name") <= longest + MOST_EDITS)
    by_rest = places.withColumn("rest", F.explode(_shortened(F.col("place"))))
    pairs = names.withColumn("rest", F.explode(_shortened(F.col("name")))).join(by_rest, "rest").drop("rest").dropDuplicates(["name", "ort"])
    pairs = pairs.withColumn("distance", F.levenshtein("name", "place")).where(F.col("distance") <= MOST_EDITS)
    found = pairs.groupBy("name", "distance").agg(
        F.array_sort(F.collect_list("ort")).alias("places"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("states")))).alias("states"),
    )
    closest = found.groupBy("name").agg(F.min(F.struct("distance", "places", "states")).alias("found"))
    none = F.array().cast("array<string>")
    joined = ads.join(maybe_broadcast(closest), F.lower("Ortschaft") == F.col("name"), "left")
    return joined.select(
        "Objekt_ID", "Ortschaft", "found.distance",
        F.coalesce("found.places", none).alias("places"),
        F.coalesce("found.states", none).alias("states"),
        F.when(F.size("found.states") == 1, F.get("found.states", F.lit(0))).alias("state"),
    )


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["same_house_ads", "recovered_house_states"]
