"""State extremes report.

Houses and apartments are cleaned into one listing shape (postal code,
state, rent, purchase price, rooms, garden/terrace/pets flags), each listing
is given its state from the postal-code lookup, and for every state the
report keeps the houses at the highest and lowest purchase price and the
apartments at the highest and lowest rent, with six state statistics.
Houses and apartments are never pooled: each part's statistics come from
its own rows.

Plan shape: the distinct lookup pairs are broadcast (after a size check)
into each fact scan; statistics are a partial aggregation by state whose
result (bounded by the lookup's states plus NULL) is broadcast back; the
extremes are an equi-join on (state, measure).  The fact tables are read
twice but never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immolytics.functions.amounts import largest_amount
from immolytics.functions.flags import strict_true
from immolytics.functions.tokens import has_word
from immolytics.operators.lookup import attach_state, distinct_areas
from immolytics.operators.sizing import DEFAULT_BROADCAST_ROWS, fits_broadcast
from immolytics.operators.stats import attach_statistics, group_statistics, rows_at_extremes
from immolytics.sources.schemas import HOUSE_REPORT_COLUMNS
from immolytics.sources.tables import (
    read_geodata,
    read_houses,
    read_wohnung,
    require_columns,
)

LISTING_COLUMNS = [
    "postalCode", "state", "rent", "purchasePrice", "Zimmer", "Garten", "Terrasse", "Haustiere",
]

# Statistic names per measure: (average, maximum, minimum).
STATE_MEASURES: dict[str, tuple[str, str, str]] = {
    "purchasePrice": (
        "statePurchasePriceAverage", "statePurchasePriceMax", "statePurchasePriceMin",
    ),
    "rent": ("stateRentAverage", "stateRentMax", "stateRentMin"),
}
STAT_COLUMNS = [name for names in STATE_MEASURES.values() for name in names]
REPORT_COLUMNS = LISTING_COLUMNS + STAT_COLUMNS

# Offer columns the apartment listing reads.
APARTMENT_INPUTS = [
    "geo_plz", "totalRent", "serviceCharge", "baseRent", "noRooms", "garden", "description",
]


# ---------------------------------------------------------------- builders


def select_house_columns(houses: DataFrame) -> DataFrame:
    """The thirteen house columns the report needs, three renamed; fails
    when any source column is missing."""
    require_columns(houses, [src for src, _, _ in HOUSE_REPORT_COLUMNS], "houses")
    return houses.select(*[F.col(src).alias(out) for src, out, _ in HOUSE_REPORT_COLUMNS])


def build_house_listings(houses: DataFrame, areas: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Houses in the listing shape with the state of their postal code."""
    cols = select_house_columns(houses)
    joined = attach_state(cols, F.col("plz"), areas, max_broadcast_rows)
    return joined.select(
        "postalCode",
        "state",
        F.col("Warmmiete").alias("rent"),
        largest_amount(F.col("Preis"), F.col("ExactPreis")).alias("purchasePrice"),
        F.col("Zimmer").cast("string").alias("Zimmer"),
        strict_true(F.col("Garten")).alias("Garten"),
        strict_true(F.col("Terrasse")).alias("Terrasse"),
        strict_true(F.col("Haustiere_erlaubt")).alias("Haustiere"),
    )


def build_apartment_listings(
    wohnung: DataFrame, areas: DataFrame, max_broadcast_rows: int, flags: bool = True
) -> DataFrame:
    """Apartments in the listing shape: rent is the largest of the three
    amounts, the purchase price 0.0, rooms as text ('2.0'), and terrace and
    pets from exact lower-case description tokens.  Without ``flags`` the
    description stays instead, for callers that first choose a few rows."""
    require_columns(wohnung, APARTMENT_INPUTS, "wohnung")
    joined = attach_state(wohnung.select(*APARTMENT_INPUTS), F.col("geo_plz"), areas, max_broadcast_rows)
    listings = joined.select(
        "postalCode",
        "state",
        largest_amount(F.col("totalRent"), F.col("serviceCharge"), F.col("baseRent"))
        .cast("double")
        .alias("rent"),
        F.lit(0.0).alias("purchasePrice"),
        F.col("noRooms").cast("string").alias("Zimmer"),
        F.col("garden").cast("boolean").alias("Garten"),
        "description",
    )
    return with_text_flags(listings) if flags else listings


def with_text_flags(listings: DataFrame) -> DataFrame:
    """``listings`` with the terrace and pets flags that their description
    gives instead of the description."""
    words = {"Terrasse": "terrasse", "Haustiere": "haustiere"}
    flags = {name: has_word(F.col("description"), word) for name, word in words.items()}
    return listings.withColumns(flags).drop("description")


class ReportInputs:
    """The report's inputs and its lookup pairs, with the broadcast decision
    taken once."""

    def __init__(self, spark: SparkSession, data_dir: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS):
        self.spark = spark
        self.data_dir = data_dir
        self.max_broadcast_rows = max_broadcast_rows
        self.areas = distinct_areas(read_geodata(spark, data_dir))
        # Listings have the lookup's states or NULL, so there are as many
        # rows of state statistics as different states in the lookup.
        self.small_states = fits_broadcast(self.areas.select("state").distinct(), max_broadcast_rows)

    def houses(self) -> DataFrame:
        return build_house_listings(read_houses(self.spark, self.data_dir), self.areas, self.max_broadcast_rows)

    def apartments(self, flags: bool = True) -> DataFrame:
        return build_apartment_listings(
            read_wohnung(self.spark, self.data_dir), self.areas, self.max_broadcast_rows, flags
        )


def with_state_statistics(listings: DataFrame, small_states: bool) -> DataFrame:
    stats = group_statistics(listings, "state", STATE_MEASURES).drop("listings")
    return attach_statistics(listings, stats, "state", broadcast=small_states).select(*REPORT_COLUMNS)


def at_state_extremes(listings: DataFrame, measure: str, small_states: bool) -> DataFrame:
    stats = group_statistics(listings, "state", STATE_MEASURES).drop("listings")
    _, max_col, min_col = STATE_MEASURES[measure]
    rows = rows_at_extremes(listings, stats, "state", measure, max_col, min_col, broadcast=small_states)
    return (with_text_flags(rows) if "description" in rows.columns else rows).select(*REPORT_COLUMNS)


# -------------------------------------------------------------------- jobs


def area_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (postalCode, state) pairs of the lookup."""
    return distinct_areas(read_geodata(spark, data_dir))


def house_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """House ads reduced to the report's thirteen columns."""
    return select_house_columns(read_houses(spark, data_dir))


def house_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """House sales as listings with their state."""
    return ReportInputs(spark, data_dir).houses()


def apartment_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartment offers as listings with their state."""
    return ReportInputs(spark, data_dir).apartments()


def house_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house listing with its state's statistics."""
    inputs = ReportInputs(spark, data_dir)
    return with_state_statistics(inputs.houses(), inputs.small_states)


def apartment_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every apartment listing with its state's statistics."""
    inputs = ReportInputs(spark, data_dir)
    return with_state_statistics(inputs.apartments(), inputs.small_states)


def house_price_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Houses at their state's highest or lowest purchase price."""
    inputs = ReportInputs(spark, data_dir)
    return at_state_extremes(inputs.houses(), "purchasePrice", inputs.small_states)


def apartment_rent_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apartments at their state's highest or lowest rent."""
    inputs = ReportInputs(spark, data_dir)
    return at_state_extremes(inputs.apartments(flags=False), "rent", inputs.small_states)


def state_extremes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """House price extremes and apartment rent extremes per state, as one
    table; no column tells the parts apart."""
    inputs = ReportInputs(spark, data_dir)
    houses = at_state_extremes(inputs.houses(), "purchasePrice", inputs.small_states)
    apartments = at_state_extremes(inputs.apartments(flags=False), "rent", inputs.small_states)
    return houses.unionByName(apartments)


def state_extremes_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the state extremes report."""
    return state_extremes_report(spark, data_dir).agg(F.count(F.lit(1)).alias("report_rows"))


def state_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and state: listing count and the report's six statistics."""
    inputs = ReportInputs(spark, data_dir)
    parts = []
    for source, listings in (("house", inputs.houses()), ("apartment", inputs.apartments())):
        stats = group_statistics(listings, "state", STATE_MEASURES)
        parts.append(stats.select(F.lit(source).alias("source"), "state", "listings", *STAT_COLUMNS))
    return parts[0].unionByName(parts[1])

# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "area_lookup",
    "house_columns",
    "house_listings",
    "apartment_listings",
    "house_state_stats",
    "apartment_state_stats",
    "house_price_extremes",
    "apartment_rent_extremes",
    "state_extremes_report",
    "state_extremes_count",
    "state_statistics",
]
