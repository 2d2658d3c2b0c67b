"""Per-group statistics and the rows at a group's extremes.

The statistics are a plain ``groupBy`` with partial (map-side) aggregation,
so a hot group never funnels its rows through one task, unlike a window
partitioned by the group.  They are then joined back to the rows with a
NULL-safe key, because the NULL group is a group of its own.  Extremes join
the rows on (group, measure) against at most two values per group, so every
tie survives, a row equal to both extremes appears once, and a NULL measure
never qualifies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_statistics(
    rows: DataFrame, group: str | list[str], measures: dict[str, tuple[str, str, str]]
) -> DataFrame:
    """One row per ``group`` value with count, average, maximum, minimum.

    ``measures`` maps a measure column to the names of its (average,
    maximum, minimum) outputs.  Aggregates skip NULLs and are NULL for a
    group without values.  The row count is ``listings``.
    """
    aggs = [F.count(F.lit(1)).alias("listings")]
    for col, (avg_name, max_name, min_name) in measures.items():
        aggs += [
            F.avg(col).alias(avg_name),
            F.max(col).alias(max_name),
            F.min(col).alias(min_name),
        ]
    return rows.groupBy(group).agg(*aggs)


def attach_statistics(
    rows: DataFrame, stats: DataFrame, group: str, broadcast: bool = True
) -> DataFrame:
    """Every row of ``rows`` with its group's statistics (NULL-safe key).

    ``broadcast`` must only be set when the number of groups is bounded.
    """
    side = stats.withColumnRenamed(group, "__group")
    side = F.broadcast(side) if broadcast else side
    return rows.join(side, rows[group].eqNullSafe(F.col("__group")), "inner").drop("__group")


def extreme_keys(
    stats: DataFrame, group: str, max_col: str, min_col: str, value_name: str = "__value"
) -> DataFrame:
    """(group, value) pairs at each group's maximum and minimum, plus the
    statistics; a group whose maximum equals its minimum yields one pair."""
    others = [c for c in stats.columns if c != group]
    return (
        stats.select(
            group,
            F.explode(F.array_distinct(F.array(F.col(max_col), F.col(min_col)))).alias(value_name),
            *others,
        )
        .where(F.col(value_name).isNotNull())
    )


def rows_at_extremes(
    rows: DataFrame,
    stats: DataFrame,
    group: str,
    measure: str,
    max_col: str,
    min_col: str,
    broadcast: bool = True,
) -> DataFrame:
    """Rows whose ``measure`` equals their group's maximum or minimum, with
    the group's statistics attached.

    The join key includes the measure, so even without a broadcast a hot
    group is spread over many tasks by its values.
    """
    keys = extreme_keys(stats, group, max_col, min_col).withColumnRenamed(group, "__group")
    keys = F.broadcast(keys) if broadcast else keys
    cond = rows[group].eqNullSafe(F.col("__group")) & (rows[measure] == F.col("__value"))
    return rows.join(keys, cond, "inner").drop("__group", "__value")
