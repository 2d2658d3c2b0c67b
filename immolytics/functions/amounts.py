"""Money amounts derived from several source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immolytics.functions.defaults import or_zero


def largest_amount(*cols: Column) -> Column:
    """The largest non-NULL amount; NULL only when all are NULL.

    Used for a house's purchase price (asking versus exact price) and an
    apartment's rent (total, service charge, base rent).  It is a maximum,
    not a sum.
    """
    return F.greatest(*cols)


def cleansed_rent(total: Column, service: Column, base: Column) -> Column:
    """Largest of the three rents after NULL -> 0.0, so all-NULL gives 0.0."""
    return F.greatest(or_zero(total), or_zero(service), or_zero(base))
