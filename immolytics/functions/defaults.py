"""NULL defaults used when rows are read into fixed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(c: Column) -> Column:
    """NULL becomes 0.0; NaN is kept (unlike ``fillna``)."""
    return F.coalesce(c.cast("double"), F.lit(0.0))


def or_zero_long(c: Column) -> Column:
    """NULL becomes 0 as a bigint."""
    return F.coalesce(c.cast("bigint"), F.lit(0).cast("bigint"))


def or_empty(c: Column) -> Column:
    """NULL becomes the empty text."""
    return F.coalesce(c.cast("string"), F.lit(""))
