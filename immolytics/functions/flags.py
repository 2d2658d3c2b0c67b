"""Yes/no flags stored as text.

Two rules exist because the report and the record extractor read flags
differently: the report accepts only the exact text ``true``; the record
extractor accepts ``true`` in any letter case.  Neither trims blanks, and a
NULL is false under both.  ``cast("boolean")`` is not used because it also
accepts ``yes``, ``1`` and padded text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_true(c: Column) -> Column:
    """True exactly when the text is ``true``; NULL and all variants are false."""
    return c.eqNullSafe(F.lit("true"))


def lenient_true(c: Column) -> Column:
    """True when the text is ``true`` ignoring letter case, untrimmed."""
    return F.lower(c).eqNullSafe(F.lit("true"))
