"""What the house market as a whole does: its price index and the amenities
that houses have together."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.functions.flags import lenient_true
from immolytics.functions.scrapes import utc_month
from immolytics.operators.latest import latest_rows
from immolytics.sources.tables import read_houses

AMENITIES = (
    "Garten_mitnutzung", "Keller", "Garage_Stellplatz", "Balkon", "Einbaukueche", "Gaeste_WC", "Kamin",
    "Terrasse", "Barrierefrei", "Dachboden", "Wintergarten", "Sauna", "Swimmingpool",
)


def _levels(months: list[int], pairs: list[tuple[int, int, int, float]]) -> dict[int, float]:
    """The level of every month that pairs link to the first, by least squares.

    Each of ``pairs`` has two months, a number of price changes between them and
    their sum (logarithms).
    """
    linked, grown = {months[0]}, True
    while grown:
        more = {m for a, b, *_ in pairs if a in linked or b in linked for m in (a, b)}
        linked, grown = linked | more, not more <= linked
    place = {m: i for i, m in enumerate(sorted(linked))}
    normal, changes = np.zeros((len(place), len(place))), np.zeros(len(place))
    for a, b, n, change in pairs:
        if a in place and a != b:
            i, j = place[a], place[b]
            normal[[i, j, i, j], [i, j, j, i]] += [n, n, -n, -n]
            changes[[i, j]] += [-change, change]
    # The first month's level is zero, which makes the others unique.
    rest = np.linalg.solve(normal[1:, 1:], changes[1:])
    return dict(zip(place, [0.0, *rest.tolist()]))


def house_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A monthly index of house prices from ads captured repeatedly, 100 in the
    first month; NULL where no chain of price changes leads back to it.

    Spark sums up the price changes per pair of months; the levels follow from
    these sums, of which there are few however many houses.
    """
    price = largest_amount(F.col("Preis"), F.col("ExactPreis"))
    captures = read_houses(spark, data_dir).select("Objekt_ID", "Erfasst_am", price.alias("price")).where("price > 1")
    captures = captures.dropDuplicates(["Objekt_ID", "Erfasst_am"]).withColumn("month", utc_month(F.col("Erfasst_am")))
    ad = Window.partitionBy("Objekt_ID").orderBy("Erfasst_am")
    steps = captures.withColumns({"before": F.lag("month").over(ad), "change": F.ln(F.col("price") / F.lag("price").over(ad))})
    sums = steps.groupBy("before", "month").agg(F.count("*").alias("n"), F.sum("change").alias("change")).collect()
    months, pairs = sorted({r.month for r in sums}), [(r.before, r.month, r.n, r.change) for r in sums if r.before is not None]
    levels = _levels(months, pairs) if months else {}
    rows = []
    for month in months:
        number = sum(n for a, b, n, _ in pairs if month in (a, b))
        index = 100 * float(np.exp(levels[month])) if month in levels else None
        rows.append((dt.date(2000 + (month - 1) // 12, (month - 1) % 12 + 1, 1), number, index))
    return spark.createDataFrame(rows, "month date, pairs bigint, index double")


def house_amenity_sets(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of amenities that at least ``min_share`` of all houses have
    together, with how much more often that is than by chance.

    Spark counts each combination once.  As there are at most two to the number of
    amenities, the counts of all sets follow from these by plain addition.
    """
    columns = read_houses(spark, data_dir).select("Objekt_ID", "Erfasst_am", *AMENITIES)
    bits = [F.when(lenient_true(F.col(name)), F.lit(1 << i)).otherwise(0) for i, name in enumerate(AMENITIES)]
    ads = latest_rows(columns, "Objekt_ID", F.col("Erfasst_am")).select(sum(bits[1:], bits[0]).alias("has"))
    counts = np.zeros(1 << len(AMENITIES), np.int64)
    for r in ads.groupBy("has").count().collect():
        counts[r["has"]] = r["count"]
    sets = np.arange(len(counts))
    for i in range(len(AMENITIES)):
        without = sets[sets & (1 << i) == 0]
        counts[without] += counts[without | (1 << i)]
    total, rows = int(counts[0]), []
    for chosen in sets[(counts > 0) & (counts >= min_share * total)].tolist():
        members = [i for i in range(len(AMENITIES)) if chosen >> i & 1]
        if len(members) > 1:
            chance = np.prod([counts[1 << i] / total for i in members])
            rows.append((sorted(AMENITIES[i] for i in members), int(counts[chosen]), float(counts[chosen] / total / chance)))
    return spark.createDataFrame(rows, "amenities array<string>, ads bigint, lift double")


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["house_price_index", "house_amenity_sets"]
