"""Latest row per key and changes between consecutive versions of a key.

``latest_rows`` uses ``max_by`` over a struct of all columns, which is
aggregated partially on the map side: an entity with many versions never
gathers its raw rows in one task.  ``with_previous`` first removes copies
with a de-duplication that is aggregated partially on the map side (so a
group of copies never lands whole in one task) and then orders each key's
distinct versions with a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_rows(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """For each ``key``, the row with the greatest ``order``; all columns
    unchanged and in their original order.  ``order`` must not be NULL
    (wrap nullable parts in a struct)."""
    cols = rows.columns
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("__row"))
    return picked.select(*[F.col("__row")[c].alias(c) for c in cols])


def with_previous(
    versions: DataFrame, key: str, version: str, order: Column, carried: list[str]
) -> DataFrame:
    """Distinct (key, version) rows with ``previous<Col>`` for the version
    column and each ``carried`` column, taken from the closest earlier
    version of the same key (NULL for the first), plus ``versions`` (the
    key's number of distinct versions)."""
    distinct = versions.dropDuplicates([key, version])
    w = Window.partitionBy(key).orderBy(order)
    prev_name = {c: "previous" + c[0].upper() + c[1:] for c in [version, *carried]}
    return distinct.select(
        *distinct.columns,
        *[F.lag(c).over(w).alias(prev_name[c]) for c in [version, *carried]],
        F.count(F.lit(1)).over(Window.partitionBy(key)).alias("versions"),
    )
