"""Neighbouring districts with similar rents, joined into regions.

Regions are merged one after another, and each merge depends on the exact median
of the one before.  A Spark job for each would take hours, and gathering all rents
in one place isn't possible.  Instead Spark counts the rents in narrow ranges, whose
number doesn't grow with the offers.  From these counts all merges are foretold at
once, and one job looks up the exact medians of the regions they would make.  This
is repeated until no merge rests on an estimate, which takes a few rounds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.tables import read_geodata, read_wohnung
from immolytics.storage import staged

MOST_GAP = 0.05
# Ranges per unit of the logarithm; each is about 0.1% wide.
RANGES = 1024

Region = frozenset[str]


def merged_regions(districts: Iterable[str], neighbours: Iterable[tuple[str, str]], median: Callable[[Region], float], most: float = MOST_GAP) -> list[Region]:
    """Districts joined into regions: always the two neighbours whose medians have
    the smallest gap, as a share of the higher one, until all gaps exceed ``most``.
    Equal gaps go by the regions' names, which are those of their first districts."""
    regions = {d: frozenset([d]) for d in districts}
    medians = {name: median(region) for name, region in regions.items()}
    beside = defaultdict(set)
    for a, b in neighbours:
        if a != b and a in regions and b in regions:
            beside[a].add(b)
            beside[b].add(a)

    def gap(a: str, b: str) -> tuple[float, str, str]:
        low, high = sorted((medians[a], medians[b]))
        return 1 - low / high, min(a, b), max(a, b)

    gaps = {(a, b): gap(a, b) for a in beside for b in beside[a] if a < b}
    while gaps:
        size, name, other = min(gaps.values())
        if size > most:
            break
        regions[name] |= regions.pop(other)
        medians[name] = median(regions[name])
        for near in beside.pop(other):
            beside[near].discard(other)
            gaps.pop((min(near, other), max(near, other)))
            if near != name:
                beside[near].add(name)
                beside[name].add(near)
        for near in beside[name]:
            pair = min(near, name), max(near, name)
            gaps[pair] = gap(*pair)
    return list(regions.values())


class Rents:
    """Medians of any set of districts.

    ``values`` (part, value, n) counts the offers of each different value; a part
    is a set of districts that share postal codes, so an offer in several districts
    of a region counts once.
    """

    def __init__(self, values: DataFrame, parts: list[Region]):
        self.values = values.withColumn("range", F.floor(F.ln("value") * RANGES))
        counts = self.values.groupBy("part", "range").agg(F.sum("n").alias("n")).toPandas()
        self.ranges, at = np.unique(counts["range"].to_numpy(np.int64), return_inverse=True)
        self.counts = np.zeros((len(parts), len(self.ranges)), np.int64)
        self.counts[counts["part"], at] = counts["n"]
        self.parts = parts
        self.exact: dict[Region, float] = {}

    def offers(self, region: Region) -> int:
        return int(self.counts[self._parts(region)].sum())

    def _parts(self, region: Region) -> np.ndarray:
        return np.flatnonzero([not region.isdisjoint(p) for p in self.parts])

    def _middle(self, region: Region) -> list[tuple[int, int, int]]:
        """For both middle values the place of their range, how many of its values
        come up to them, and how many it has."""
        upto = np.cumsum(self.counts[self._parts(region)].sum(axis=0))
        ranks = (int(upto[-1]) + 1) // 2, int(upto[-1]) // 2 + 1
        places = [int(np.searchsorted(upto, rank)) for rank in ranks]
        before = [int(upto[at - 1]) if at else 0 for at in places]
        return [(at, rank - b, int(upto[at]) - b) for at, rank, b in zip(places, ranks, before)]

    def estimate(self, region: Region) -> float:
        """The median, as if values were spread evenly within their range."""
        return float(np.mean([np.exp((self.ranges[at] + (rank - 0.5) / size) / RANGES) for at, rank, size in self._middle(region)]))

    def look_up(self, regions: list[Region]) -> None:
        """Finds the exact medians of some regions in one job, which only reads the
        ranges that they lie in."""
        wanted = [
            (i, rank, int(part), int(self.ranges[at]))
            for i, region in enumerate(regions)
            for at, rank, _ in set(self._middle(region))
            for part in self._parts(region)
            if self.counts[part, at]
        ]
        spark = self.values.sparkSession
        asked = spark.createDataFrame(wanted, "region int, rank long, part int, range long")
        found = self.values.join(maybe_broadcast(asked), ["part", "range"])
        found = found.groupBy("region", "range", "rank", "value").agg(F.sum("n").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("region", "range", "rank").orderBy("value"))
        found = found.withColumn("upto", upto).where("upto >= rank and upto - n < rank")
        for r in found.groupBy("region").agg(((F.min("value") + F.max("value")) / 2).alias("median")).collect():
            self.exact[regions[r.region]] = r.median


def rent_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district with apartment offers and the rent region it belongs to, with
    that region's districts, offers and median rent per square metre.

    Districts are neighbours if they share a postal code.  Regions are merged on the
    driver, which holds the lookup's districts and the counts per range, never offers.
    """
    areas = read_geodata(spark, data_dir).where("postalCode is not null and landkreis is not null")
    codes = {r.postalCode: frozenset(r.districts) for r in areas.groupBy("postalCode").agg(F.collect_set("landkreis").alias("districts")).collect()}
    parts = sorted(set(codes.values()), key=sorted)
    number = {p: i for i, p in enumerate(parts)}
    lookup = spark.createDataFrame([(code, number[p]) for code, p in codes.items()], "postalCode long, part int")

    rent = largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent")).cast("double")
    offers = read_wohnung(spark, data_dir).select("scoutId", "date", F.col("geo_plz").cast("bigint").alias("postalCode"), "livingSpace", rent.alias("rent"))
    offers = offers.dropDuplicates(["scoutId", "date"]).where("rent > 0 and livingSpace > 0").withColumn("value", F.col("rent") / F.col("livingSpace"))
    offers = offers.where((F.col("value") > 0) & (F.col("value") < float("inf")))
    values = offers.join(maybe_broadcast(lookup), "postalCode").groupBy("part", "value").agg(F.count("*").alias("n"))
    rents = Rents(staged(values, "rents"), parts)

    districts = {d for p, some in zip(parts, rents.counts.any(axis=1)) if some for d in p}
    neighbours = {(a, b) for p in parts for a in p for b in p if a < b}
    while True:
        foretold: dict[Region, float] = {}

        def median(region: Region) -> float:
            if region in rents.exact:
                return rents.exact[region]
            return foretold.setdefault(region, rents.estimate(region))

        regions = merged_regions(districts, neighbours, median)
        if not foretold:
            break
        rents.look_up(list(foretold))
    rows = [(d, min(r), len(r), rents.offers(r), rents.exact[r]) for r in regions for d in sorted(r)]
    return spark.createDataFrame(rows, "landkreis string, region string, districts bigint, offers bigint, medianRent double")


# Jobs of this module, each a function of (spark, data_dir).
JOBS = ["rent_regions"]
