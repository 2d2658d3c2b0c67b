"""What listings are worth against others: yields per district, usual rents,
offers far off them, and words that go with high or low rents.

Medians and quantiles are exact.  Equal values of a group are counted first,
with partial aggregation, so a quantile only gathers a group's different
values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.operators.sizing import maybe_broadcast
from immolytics.plans.text import profile_tokens
from immolytics.sources.tables import read_geodata, read_houses, read_wohnung
from immolytics.storage import staged

FLAGS = ("newlyConst", "balcony", "hasKitchen", "cellar", "lift")
# Ranges of rents, with about equally many offers each, that the rents of a word are first counted in.
RANGES = 32
# A frequent word is used by more than one offer in so many.  There are at most this
# number times the usual number of words in a description, however many offers there are.
FREQUENT = 1000


def exact_quantiles(
    rows: DataFrame, keys: list[str], value: str, quantiles: dict[str, float | list[float]], times: str | None = None
) -> DataFrame:
    """Per group its number of rows (``n``) and interpolated quantiles.  A row
    counts as often as its column ``times`` says, if given."""
    counted = rows.groupBy(*keys, value).agg((F.sum(times) if times else F.count("*")).alias("__times"))
    return counted.groupBy(*keys).agg(
        F.sum("__times").alias("n"), *[F.percentile(value, p, F.col("__times")).alias(name) for name, p in quantiles.items()]
    )


def _rent() -> Column:
    return largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).cast("double")


def _offers(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Distinct offers with their rent; copies of an offer count once."""
    rows = read_wohnung(spark, data_dir).select("scoutId", "date", "regio1", _rent().alias("rent"), "livingSpace", *more)
    return rows.dropDuplicates(["scoutId", "date"])


def district_rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district with both houses and apartments: their numbers, median
    price and rent per square metre, and a year's rent over the price."""
    areas = read_geodata(spark, data_dir).where("landkreis is not null").select("postalCode", "landkreis").distinct()
    areas = maybe_broadcast(areas)
    price = largest_amount(F.col("Preis"), F.col("ExactPreis"))
    houses = read_houses(spark, data_dir).where("Wohnflaeche_m2 > 0").where(price > 1)
    houses = houses.select(F.col("plz").alias("postalCode"), F.try_divide(price, F.col("Wohnflaeche_m2")).alias("value"))
    flats = read_wohnung(spark, data_dir).where("livingSpace > 0").where(_rent().isNotNull())
    flats = flats.select(F.col("geo_plz").cast("bigint").alias("postalCode"), F.try_divide(_rent(), F.col("livingSpace")).alias("value"))
    median = lambda rows, name: exact_quantiles(rows.join(areas, "postalCode"), ["landkreis"], "value", {name: 0.5})
    prices = median(houses, "medianPrice").withColumnRenamed("n", "houses")
    rents = median(flats, "medianRent").withColumnRenamed("n", "apartments")
    return prices.join(rents, "landkreis").select(
        "landkreis", "houses", "apartments", "medianPrice", "medianRent",
        (12 * F.col("medianRent") / F.col("medianPrice")).alias("grossYield"),
    )


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offers whose rent per square metre is more than three times their
    state's upper quartile or less than a third of its lower one."""
    offers = _offers(spark, data_dir).where("rent is not null and livingSpace > 0")
    offers = offers.withColumn("rentPerSquareMeter", F.try_divide("rent", "livingSpace"))
    quartiles = {"lowerQuartile": 0.25, "upperQuartile": 0.75}
    typical = exact_quantiles(offers, ["regio1"], "rentPerSquareMeter", quartiles).withColumnRenamed("regio1", "__state").drop("n")
    joined = offers.join(typical, F.col("regio1").eqNullSafe(F.col("__state"))).drop("__state")
    return joined.where("rentPerSquareMeter > 3 * upperQuartile or rentPerSquareMeter < lowerQuartile / 3")


def _middle_rents(described: DataFrame, cuts: list[float], offers: int) -> DataFrame:
    """(word, cleansedRent, times) with the same number of rents and the same
    median per word as the offers ``described`` (cleansedRent, words), but few rows for frequent
    words.

    Their rents are counted per range between ``cuts``, which shows the range that
    the median lies in.  Only there each rent matters; in other ranges a cut stands
    for all of them.  A rent that equals a cut has an odd range of its own, so a very
    common rent never fills a range with others.
    """
    rent, word = F.col("cleansedRent"), Window.partitionBy("word")
    words = described.withColumn("range", sum([(rent > c).cast("int") + (rent >= c).cast("int") for c in cuts], F.lit(0)))
    words = words.select("cleansedRent", "range", F.explode("words").alias("word"))
    ranges = words.groupBy("word", "range").agg(F.count("*").alias("n"))
    ranges = ranges.withColumns({"upto": F.sum("n").over(word.orderBy("range")), "total": F.sum("n").over(word)})
    middle = F.expr("upto >= (total + 1) div 2 and upto - n < total div 2 + 1 and range % 2 = 0")
    frequent = ranges.where(F.col("total") * FREQUENT > offers).select("word", "range", "n", middle.alias("middle"))
    frequent = staged(frequent, "word_ranges")

    searched = frequent.groupBy("word").agg(F.collect_list(F.when(F.col("middle"), F.col("range"))).alias("searched"))
    near = words.join(F.broadcast(searched), "word", "left").where("searched is null or array_contains(searched, range)")
    cut = F.get(F.array(*[F.lit(c) for c in cuts]).cast("array<double>"), F.greatest(F.expr("(range + 1) div 2 - 1"), F.lit(0)).cast("int"))
    return near.select("word", "cleansedRent", F.lit(1).cast("bigint").alias("times")).union(frequent.where(~F.col("middle")).select("word", cut, "n"))


def word_rent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per description word: the offers using it, their median rent, and that
    against the median rent of all offers."""
    profiles = profile_tokens(read_wohnung(spark, data_dir))
    steps = [i / RANGES for i in range(1, RANGES)]
    rents = exact_quantiles(profiles.select("cleansedRent"), [], "cleansedRent", {"cuts": steps}).first()
    cuts = rents["cuts"] or [None] * len(steps)
    described = profiles.select("cleansedRent", F.array_distinct("tokens").alias("words"))
    # A word has a small share of these rents, so all of them can meet in one task.
    middle = _middle_rents(described, list(dict.fromkeys(cuts)), rents["n"] or 0).repartition("word")
    levels = exact_quantiles(middle, ["word"], "cleansedRent", {"medianRent": 0.5}, "times")
    ratio = F.try_divide(F.col("medianRent"), F.lit(cuts[steps.index(0.5)]).cast("double"))
    return levels.select("word", F.col("n").alias("offers"), "medianRent", ratio.alias("rentRatio"))


def rent_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offer's rent against what its size, equipment, state and scrape
    lead to expect, by least squares on the logarithm of the rent.

    The fit needs only sums per combination of equipment, state and scrape,
    which Spark adds up over all offers.
    """
    finite = lambda c: (F.col(c) > 0) & (F.col(c) < float("inf"))
    offers = _offers(spark, data_dir, *FLAGS).where(finite("rent") & finite("livingSpace"))
    offers = offers.withColumns({"x": F.ln("livingSpace"), "y": F.ln("rent")})
    cell = ["regio1", "date", *FLAGS]
    sums = {"n": F.count("*"), "sx": F.sum("x"), "sy": F.sum("y"), "sxx": F.sum(F.col("x") * F.col("x")), "sxy": F.sum(F.col("x") * F.col("y"))}
    cells = offers.groupBy(*cell).agg(*[c.alias(name) for name, c in sums.items()]).collect()
    effects = sorted({(name, r[name]) for r in cells for name in cell}, key=str)
    design = np.array([[1.0, *(float(r[name] == value) for name, value in effects)] for r in cells]).reshape(len(cells), -1)
    n, sx, sy, sxx, sxy = (np.array([r[name] for r in cells], float) for name in sums)
    left = np.block([[(design * n[:, None]).T @ design, (design.T @ sx)[:, None]], [(sx @ design)[None, :], np.array([[sxx.sum()]])]])
    fitted = np.linalg.lstsq(left, np.append(design.T @ sy, sxy.sum()), rcond=1e-12)[0].tolist()
    expected = F.lit(fitted[0]) + F.lit(fitted[-1]) * F.col("x")
    for name in cell:
        own = [(value, w) for (column, value), w in zip(effects, fitted[1:-1]) if column == name]
        steps = [F.when(F.col(name).eqNullSafe(F.lit(value)), F.lit(w)) for value, w in own]
        expected = expected + F.coalesce(*steps, F.lit(0.0))
    estimated = offers.withColumn("expectedRent", F.exp(expected))
    return estimated.select("scoutId", "date", "rent", "expectedRent", (F.col("rent") / F.col("expectedRent")).alias("rentRatio"))


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["district_rental_yield", "rent_outliers", "word_rent_levels", "rent_estimates"]
