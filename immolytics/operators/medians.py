"""Exact medians of groups that share rows.

A group (the surroundings of a place, say) is a set of parts (postal codes), and
a part can belong to many groups.  Giving every group a copy of all its values
would multiply the rows, and gathering them would put a busy group into one task.
Instead values are first counted in narrow ranges per part.  A group adds up these
counts, which shows the range that its middle lies in, and then only looks at the
different values within that range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges per unit of the logarithm; each is about 1.6% wide.
RANGES = 64


def linked_medians(links: DataFrame, values: DataFrame) -> DataFrame:
    """(group, n, median) from ``links`` (group, part; no pair twice) and
    ``values`` (part, value; one row per value, repeats count, none NULL).

    The median of an even number of values is the mean of the middle two.
    Groups without values are left out.
    """
    size = F.floor(F.signum("value") * F.log1p(F.abs("value")) * RANGES)
    counted = values.groupBy("part", "value").agg(F.count("*").alias("n")).withColumn("range", size)
    ranges = counted.groupBy("part", "range").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("group")
    totals = links.join(ranges, "part").groupBy("group", "range").agg(F.sum("n").alias("n"))
    totals = totals.withColumns({"upto": F.sum("n").over(group.orderBy("range")), "total": F.sum("n").over(group)})
    # Places of the middle values, which are the same for an odd number.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = totals.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
    middle = middle.select("group", "range", "total", (F.col("upto") - F.col("n")).alias("before"))

    near = middle.join(links, "group").join(counted, ["part", "range"])
    near = near.groupBy("group", "total", "range", "before", "value").agg(F.sum("n").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("group", "range").orderBy("value"))
    near = near.withColumn("upto", upto).where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high))
    return near.groupBy("group", F.col("total").alias("n")).agg(((F.min("value") + F.max("value")) / 2).alias("median"))
