"""Small input folders built by the tests, with the real tables' schemas."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def write_tables(spark: SparkSession, template_dir: str, out_dir: str, tables: dict[str, list[dict]]) -> str:
    """Write each table of ``tables`` (rows as dicts; absent columns NULL)
    with the schema of the same table in ``template_dir``."""
    for name, rows in tables.items():
        schema = spark.read.parquet(os.path.join(template_dir, f"{name}.parquet")).schema
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return out_dir
