"""Postal-code lookup: distinct areas and the state join.

The lookup has one row per locality, so a postal code can carry several
(postalCode, state) pairs.  Listings join the distinct pairs: a code in two
states yields the listing twice, and a listing whose code is unknown or
NULL keeps one row with NULL postalCode and state.  The pairs are bounded
by the number of postal codes, so they are broadcast after a size check and
the large listing tables are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immolytics.functions.defaults import or_empty, or_zero_long
from immolytics.operators.sizing import DEFAULT_BROADCAST_ROWS, maybe_broadcast
from immolytics.sources.schemas import AREA_POSITIONS
from immolytics.sources.tables import column_at, require_columns


def distinct_areas(geodata: DataFrame) -> DataFrame:
    """Distinct (postalCode, state) pairs by name; NULLs kept and merged."""
    require_columns(geodata, ["postalCode", "state"], "geodata")
    return geodata.select(
        F.col("postalCode").cast("bigint").alias("postalCode"),
        F.col("state").cast("string").alias("state"),
    ).distinct()


def area_records(geodata: DataFrame) -> DataFrame:
    """Pairs read by position, NULL code -> 0 and NULL state -> '', then
    deduplicated, so NULL and the default merge."""
    code = column_at(geodata, AREA_POSITIONS["postalCode"][0], "geodata")
    state = column_at(geodata, AREA_POSITIONS["state"][0], "geodata")
    return geodata.select(
        or_zero_long(code).alias("postalCode"),
        or_empty(state).alias("state"),
    ).distinct()


def attach_state(
    listings: DataFrame,
    code: Column,
    areas: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``listings`` to the area pairs on ``code = postalCode``.

    Adds ``postalCode`` and ``state`` from the pair side; NULL codes never
    match.  ``areas`` must have exactly those two columns.
    """
    side = maybe_broadcast(
        areas.select(
            F.col("postalCode").alias("__area_code"), F.col("state").alias("__area_state")
        ),
        max_broadcast_rows,
    )
    return listings.join(side, code == F.col("__area_code"), "left").withColumnsRenamed(
        {"__area_code": "postalCode", "__area_state": "state"}
    )
