"""Size checks that guard broadcasts.

A side is broadcast only after its row count is known to be under a limit.
The check runs ``limit(n + 1).count()``, which stops reading once the limit
is exceeded, and is made afresh for every job, because tables grow.  Beyond the
limit the caller falls back to a shuffle join (with adaptive execution free to
re-plan it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a lookup side.  Two narrow columns per
# row keep a million rows well below typical broadcast size limits.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows (bounded check)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is proven small, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
