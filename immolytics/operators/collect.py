"""Ordered collection of rows per key.

``collect_list`` is aggregated partially on the map side, so the rows of a
key are gathered per input partition first and only the partial lists move
through the shuffle.  The final list of one key still lives in one row: use
these operators only where the result shape is a list per key, and filter
keys before collecting (see ``postal``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_groups(rows: DataFrame, key: str, fields: list[str], out_key: str, out_list: str) -> DataFrame:
    """One row per ``key`` with all its rows as structs of ``fields``,
    repeats kept, sorted ascending field by field."""
    return rows.groupBy(F.col(key).alias(out_key)).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(out_list)
    )
