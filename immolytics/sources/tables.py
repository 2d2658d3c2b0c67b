"""Scans of the input datasets.

Each dataset is a Parquet dataset (a file or a directory of files) named
``<name>.parquet`` under one data directory.  The directory may be a local
path or an object-store URI, so paths are joined as strings.  Schemas come
from the Parquet footers; required columns are validated by name (and, for
the record extractors, by position) before any job is built, so a missing
column fails fast with a clear message instead of an analysis error deep in
a plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GEODATA = "geodata"
HOUSES = "houses"
WOHNUNG = "wohnung"
OFFER_EXPORT = "offer_export"


class MissingColumnsError(ValueError):
    """Raised when a dataset lacks columns that a job binds to."""


def dataset_path(data_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of dataset ``name`` under ``data_dir`` (path or URI)."""
    return data_dir.rstrip("/") + "/" + name + suffix


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet dataset; pruning and pushdown are left to Catalyst."""
    return spark.read.parquet(dataset_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], dataset: str) -> DataFrame:
    """Fail when any of ``columns`` is absent from ``df``; return ``df``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{dataset} lacks required columns: {', '.join(missing)}")
    return df


def column_at(df: DataFrame, position: int, dataset: str) -> Column:
    """The column at a 0-based position, for jobs that bind by position."""
    if position >= len(df.columns):
        raise MissingColumnsError(
            f"{dataset} has {len(df.columns)} columns; position {position} is required"
        )
    return F.col(f"`{df.columns[position]}`")


def read_geodata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, GEODATA)


def read_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, HOUSES)


def read_wohnung(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, WOHNUNG)


def read_offer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, OFFER_EXPORT)
