"""Houses and lookup areas grouped by postal code.

Records are read by column position into fixed shapes with NULLs defaulted
(code 0, amount 0.0, text ''), and flags use the lenient rule ('true' in
any letter case).  Because both sides default a NULL code to 0, NULL codes
meet at 0 when houses and areas are matched.

Plan notes: the area side is bounded by the lookup and broadcast after a
size check.  Houses whose code has no area are removed by a broadcast
semi-join before any list is built, and the preview picks its five codes
from key-only aggregates first, so only those codes' houses are collected.
Summaries count instead of collecting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.defaults import or_empty, or_zero, or_zero_long
from immolytics.functions.flags import lenient_true
from immolytics.operators.collect import sorted_groups
from immolytics.operators.lookup import area_records as lookup_area_records
from immolytics.operators.sizing import maybe_broadcast
from immolytics.sources.schemas import HOUSE_RECORD_POSITIONS
from immolytics.sources.tables import column_at, read_geodata, read_houses

HOUSE_FIELDS = list(HOUSE_RECORD_POSITIONS)
PREVIEW_SIZE = 5


def build_house_records(houses: DataFrame) -> DataFrame:
    """Fixed house records bound by position, NULLs defaulted, lenient flags."""

    def at(name: str):
        return column_at(houses, HOUSE_RECORD_POSITIONS[name][0], "houses")

    return houses.select(
        or_empty(at("Zimmer")).alias("Zimmer"),
        or_zero(at("Warmmiete")).alias("Warmmiete"),
        or_zero_long(at("plz")).alias("plz"),
        or_zero(at("Preis")).alias("Preis"),
        or_zero(at("ExactPreis")).alias("ExactPreis"),
        lenient_true(at("Terrasse")).alias("Terrasse"),
        lenient_true(at("Garten")).alias("Garten"),
        lenient_true(at("Haustiere")).alias("Haustiere"),
    )


def group_houses(records: DataFrame) -> DataFrame:
    return sorted_groups(records, "plz", HOUSE_FIELDS, "postalCode", "houses")


def group_areas(areas: DataFrame) -> DataFrame:
    """Per code, its (postalCode, state) pairs sorted by state."""
    return areas.groupBy("postalCode").agg(
        F.sort_array(F.collect_list(F.struct("postalCode", "state"))).alias("areas")
    )


def build_postal_code_groups(records: DataFrame, areas: DataFrame) -> DataFrame:
    grouped_areas = maybe_broadcast(group_areas(areas))
    codes = maybe_broadcast(areas.select(F.col("postalCode").alias("plz")).distinct())
    matched = records.join(codes, "plz", "left_semi")
    return group_houses(matched).join(grouped_areas, "postalCode", "inner").select(
        "postalCode", "houses", "areas"
    )


# -------------------------------------------------------------------- jobs


def area_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup pairs by position, defaulted, deduplicated after defaulting."""
    return lookup_area_records(read_geodata(spark, data_dir))


def areas_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code: number of area pairs and their sorted states."""
    areas = lookup_area_records(read_geodata(spark, data_dir))
    return areas.groupBy("postalCode").agg(
        F.count(F.lit(1)).alias("areas"),
        F.array_sort(F.collect_list("state")).alias("states"),
    )


def house_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """House ads as fixed records read by position."""
    return build_house_records(read_houses(spark, data_dir))


def houses_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per postal code, all its house records, sorted."""
    return group_houses(build_house_records(read_houses(spark, data_dir)))


def postal_code_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses and areas per postal code present on both sides."""
    return build_postal_code_groups(
        build_house_records(read_houses(spark, data_dir)),
        lookup_area_records(read_geodata(spark, data_dir)),
    )


def postal_code_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postal-code groups of the five smallest matching codes."""
    records = build_house_records(read_houses(spark, data_dir))
    areas = lookup_area_records(read_geodata(spark, data_dir))
    area_codes = maybe_broadcast(areas.select(F.col("postalCode").alias("plz")).distinct())
    first_codes = (
        records.select("plz").distinct().join(area_codes, "plz", "left_semi")
        .orderBy("plz").limit(PREVIEW_SIZE)
    )
    # At most PREVIEW_SIZE rows, so the broadcast is bounded by construction.
    chosen = records.join(F.broadcast(first_codes), "plz", "left_semi")
    chosen_areas = areas.join(
        F.broadcast(first_codes.withColumnRenamed("plz", "postalCode")), "postalCode", "left_semi"
    )
    groups = group_houses(chosen).join(group_areas(chosen_areas), "postalCode", "inner")
    return groups.select("postalCode", "houses", "areas").orderBy("postalCode")


def postal_code_house_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matching postal code: house count, houses with a terrace, states."""
    records = build_house_records(read_houses(spark, data_dir))
    areas = lookup_area_records(read_geodata(spark, data_dir))
    states = maybe_broadcast(
        areas.groupBy("postalCode").agg(F.array_sort(F.collect_list("state")).alias("states"))
    )
    counts = records.groupBy(F.col("plz").alias("postalCode")).agg(
        F.count(F.lit(1)).alias("houses"),
        F.count(F.when(F.col("Terrasse"), F.lit(1))).alias("housesWithTerrace"),
    )
    return counts.join(states, "postalCode", "inner").select(
        "postalCode", "houses", "housesWithTerrace", "states"
    )

# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "area_records",
    "areas_by_postal_code",
    "house_records",
    "houses_by_postal_code",
    "postal_code_groups",
    "postal_code_preview",
    "postal_code_house_summary",
]
