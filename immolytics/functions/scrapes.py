"""Order of the offer scrapes, whose labels (``Sep18``) do not sort as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def scrape_month(c: Column) -> Column:
    """Months from the start of 2000 to the scrape that a label names, so
    later scrapes are larger; NULL when it names no month and year."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring(c, 1, 3))
    year = F.regexp_extract(c, r"^[A-Z][a-z]{2}([0-9]{2})\z", 1).try_cast("int")
    return F.when(month > 0, (12 * year + month).cast("int"))


def utc_month(c: Column) -> Column:
    """Months from the start of 2000 to a timestamp's month in UTC, whatever
    the session's time zone; January 2000 is 1, as for scrapes."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(c) / 86_400_000_000).cast("int"))
    return 12 * (F.year(day) - 2000) + F.month(day)
