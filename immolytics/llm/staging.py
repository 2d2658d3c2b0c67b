"""Intermediate tables that several later steps read.

A staged table is written once under the cluster's shared folder and read
back, so later steps neither recompute it nor depend on the executors that
made it.  The files belong to the run; the folder's retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from immolytics.storage import fresh_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
