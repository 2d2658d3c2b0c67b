"""Spreading CPU-heavy per-row work over all cores.

Tokenising descriptions or parsing CSV records costs far more than reading
them.  When a scan yields fewer splits than the cluster has task slots (a
small file with one row group), the rows are redistributed round-robin
before that work.  On large inputs the scan already has more splits than
slots and nothing changes.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned to the default parallelism when it has fewer
    partitions; unchanged otherwise and for streaming frames."""
    if df.isStreaming:
        return df
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkException:
        # Sessions without a local SparkContext (Spark Connect) do not
        # expose partition counts; the plan is left as it is.
        return df
    return df.repartition(slots) if partitions < slots else df
