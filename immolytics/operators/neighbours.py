"""Exact nearest neighbours among the points of each group, in the plane.

Comparing all points of a busy group would take the square of their number.
Instead the plane is cut into square cells of many sizes, each half as wide as
the last.  The smallest cell around a point that holds enough others shows how far
its neighbours can be, and only cells of that size within this distance are
searched.  So a point meets about as many others in a crowd as in an empty region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immolytics.operators.sizing import maybe_broadcast
from immolytics.storage import staged

# Sides of the cells.  Logarithms of doubles all lie in one cell of the first size.
SIDES = [2048.0, *(2.0**-i for i in range(-4, 15))]
SHIFT = 1024.0
# Most points are alone in small cells, which are only tried in crowded larger ones.
LEVELS = (range(1, 9), range(9, len(SIDES)))
# Distances that differ by less are equal: the logarithms are not exact.
DIGITS = 12
SLACK = 1e-9


def log_distance(x: Column, y: Column, other_x: Column, other_y: Column) -> Column:
    """By how much two points differ in ``x`` and in ``y``, as logarithms of ratios."""
    return F.abs(F.ln(x / other_x)) + F.abs(F.ln(y / other_y))


def _in_cells(points: DataFrame, levels: range = range(len(SIDES))) -> DataFrame:
    """Each point once for every size of cells in ``levels``, with the cell it
    lies in."""
    sides = F.inline(F.array(*[F.struct(F.lit(i).alias("level"), F.lit(SIDES[i]).alias("side")) for i in levels]))
    place = lambda c: F.floor((F.ln(c) + SHIFT) / F.col("side"))
    return points.select("*", sides).withColumns({"column": place("x"), "row": place("y")})


def _levels(points: DataFrame, k: int) -> DataFrame:
    """(group, x, y, level) of all points: the smallest cells that hold over
    ``k`` ids, or the first level, which holds the whole group."""
    cell, point = ["group", "level", "column", "row"], ["group", "x", "y"]
    levels = points.select(*point, F.lit(0).alias("level"))
    crowded = points.select(*point, F.size("ids").alias("size"))
    for some in LEVELS:
        celled = _in_cells(crowded, some)
        full = staged(celled.groupBy(*cell).agg(F.sum("size").alias("n")).where(F.col("n") > k).drop("n"), "neighbours")
        deepest = celled.join(maybe_broadcast(full), cell, "left_semi").groupBy(*point, "size").agg(F.max("level").alias("level"))
        deepest = staged(deepest, "neighbours")
        levels = levels.unionByName(deepest.drop("size"))
        crowded = deepest.where(F.col("level") == some[-1]).drop("level")
    return staged(levels.groupBy(*point).agg(F.max("level").alias("level")), "neighbours")


def _searched(points: DataFrame, levels: DataFrame, k: int) -> DataFrame:
    """Each point with the cells that can hold its neighbours, and how far these
    can be: no farther than the ``k`` nearest of some points above and below, or than
    the corners of its own cell."""
    side = F.element_at(F.array(*[F.lit(s) for s in SIDES]), F.col("level") + 1)
    found = points.select("group", "x", "y").join(levels, ["group", "x", "y"]).withColumn("side", side)
    for axis, c in (("column", "x"), ("row", "y")):
        at = (F.ln(c) + SHIFT) / F.col("side")
        found = found.withColumns({axis: F.floor(at), f"{c}_in": at - F.floor(at)})
    far = lambda c: F.greatest(F.col(c), 1 - F.col(c))
    strip = Window.partitionBy("group", "level", "column").orderBy("y", "x").rowsBetween(-2 * k, 2 * k)
    found = found.withColumn("beside", F.collect_list(F.struct("x", "y")).over(strip))
    distances = F.sort_array(F.transform("beside", lambda p: log_distance(F.col("x"), F.col("y"), p["x"], p["y"])))
    corner = (far("x_in") + far("y_in")) * F.col("side")
    found = found.withColumn("reach", F.least(corner, F.get(distances, F.lit(k))) + SLACK).drop("beside")
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-2, 3) for j in range(-2, 3) if abs(i) + abs(j) < 4])
    gap = lambda step, c: F.greatest(step - F.col(c), F.col(c) - step - 1, F.lit(0.0))
    near = F.filter(steps, lambda s: (gap(s["i"], "x_in") + gap(s["j"], "y_in")) * F.col("side") <= F.col("reach"))
    found = found.withColumn("step", F.explode(near))
    return found.select(
        "group", "level", (F.col("column") + F.col("step.i")).alias("column"), (F.col("row") + F.col("step.j")).alias("row"),
        F.col("x").alias("from_x"), F.col("y").alias("from_y"), "reach",
    )


def nearest(rows: DataFrame, k: int) -> DataFrame:
    """(id, rank, other, distance): for each row of ``rows`` (id, group, x, y) the
    ``k`` nearest others of its group by ``log_distance``, nearest first, equally
    near ones by id.

    Ids are unique; ``x`` and ``y`` are positive and finite, and so are their ratios.
    Groups of fewer rows give all there are; rows without a group have no neighbours.
    Rows at the same point share one search, which needs only the ``k + 1`` smallest
    ids there.
    """
    rows = staged(rows.select("id", "group", "x", "y").where("group is not null"), "neighbours")
    first = F.row_number().over(Window.partitionBy("group", "x", "y").orderBy("id"))
    few = rows.withColumn("place", first).where(F.col("place") <= k + 1)
    points = staged(few.groupBy("group", "x", "y").agg(F.array_sort(F.collect_list("id")).alias("ids")), "neighbours")

    levels, cell = _levels(points, k), ["group", "level", "column", "row"]
    # A group's points are only laid out in the sizes of cells that are searched there.
    sizes = maybe_broadcast(levels.select("group", "level").distinct())
    celled = _in_cells(points).join(sizes, ["group", "level"], "left_semi")
    pairs = _searched(points, levels, k).join(celled.select(*cell, "x", "y", "ids"), cell)
    pairs = pairs.withColumn("distance", log_distance(F.col("from_x"), F.col("from_y"), F.col("x"), F.col("y")))
    # Nothing is out of reach on the first level, where a group may have too few rows to tell.
    pairs = pairs.where("level = 0 or distance <= reach").select("group", "from_x", "from_y", "distance", F.explode("ids").alias("other"))
    order = [F.round("distance", DIGITS), F.col("other")]
    best = pairs.withColumn("place", F.row_number().over(Window.partitionBy("group", "from_x", "from_y").orderBy(*order)))
    best = best.where(F.col("place") <= k + 1).groupBy("group", F.col("from_x").alias("x"), F.col("from_y").alias("y"))
    best = best.agg(F.array_sort(F.collect_list(F.struct("place", "other", "distance"))).alias("near"))

    others = F.slice(F.filter("near", lambda n: n["other"] != F.col("id")), 1, k)
    found = rows.join(best, ["group", "x", "y"]).select("id", F.posexplode(others).alias("at", "found"))
    return found.select("id", (F.col("at") + 1).alias("rank"), "found.other", "found.distance")
