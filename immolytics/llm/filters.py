"""Filters of fixed size that tasks ask before anything is shuffled.

A filter holds one bit per possible place.  Whatever sets a place passes it, and
so may a few others; what doesn't pass need not be looked up.  However much was put
in, a filter stays as large as it is, so it can be sent to every task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_filter(places: DataFrame, power: int) -> np.ndarray:
    """Which of the places from 0 to two to the ``power`` occur in the one
    column of ``places``.  Spark puts the bits together."""
    place = places.select((F.col(places.columns[0]) + 1).alias("place"))
    maps = place.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros(1 << power, bool)
    for row in maps.toLocalIterator():
        own = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        bits[(row["part"] - 1) * len(own) : row["part"] * len(own)] = own
    return bits
