"""Data-quality checks: input schema conformance and flag-rule conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immolytics.functions.flags import lenient_true, strict_true
from immolytics.sources.schemas import AREA_POSITIONS, HOUSE_POSITIONS_BY_NAME, HOUSE_REPORT_COLUMNS, WOHNUNG_BOUND
from immolytics.sources.tables import read_geodata, read_houses, read_wohnung, require_columns

HOUSE_FLAG_COLUMNS = ["Garten_mitnutzung", "Terrasse", "Haustiere_erlaubt"]

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("expectedType", T.StringType()),
        T.StructField("foundType", T.StringType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


def required_columns() -> dict[str, list[tuple[str, int | None, str]]]:
    """Per dataset: (column, position or None, Spark type) the jobs bind to."""
    houses: list[tuple[str, int | None, str]] = []
    house_types = {src: kind for src, _, kind in HOUSE_REPORT_COLUMNS}
    for name, position in HOUSE_POSITIONS_BY_NAME.items():
        houses.append((name, position, house_types[name]))
    for src, _, kind in HOUSE_REPORT_COLUMNS:
        if src not in HOUSE_POSITIONS_BY_NAME:
            houses.append((src, None, kind))
    return {
        "geodata": [(name, pos, kind) for name, (pos, kind) in AREA_POSITIONS.items()],
        "houses": houses,
        "wohnung": [(name, pos, kind) for name, (pos, kind) in WOHNUNG_BOUND.items()],
    }


def check_schema(dataset: str, schema: T.StructType) -> list[tuple]:
    fields = list(schema.fields)
    names = [f.name for f in fields]
    rows = []
    for column, position, expected in required_columns()[dataset]:
        found = schema[column].dataType.simpleString() if column in names else None
        ok = found == expected and (position is None or (position < len(names) and names[position] == column))
        rows.append((dataset, column, position, expected, found, bool(ok)))
    return rows


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per required input column: expected and found type, and
    whether name, type and position conform.  Reads only Parquet footers."""
    rows = []
    for dataset, reader in (("geodata", read_geodata), ("houses", read_houses), ("wohnung", read_wohnung)):
        rows += check_schema(dataset, reader(spark, data_dir).schema)
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def house_flag_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """House flag texts that the strict and the lenient yes/no rule read
    differently (case variants of 'true'), one row per ad row and column."""
    houses = require_columns(
        read_houses(spark, data_dir), ["Objekt_ID", "Erfasst_am", *HOUSE_FLAG_COLUMNS], "houses"
    )
    flags = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in HOUSE_FLAG_COLUMNS]
    )
    cells = houses.select("Objekt_ID", "Erfasst_am", F.inline(flags))
    return cells.where(strict_true(F.col("value")) != lenient_true(F.col("value"))).select(
        "Objekt_ID", "Erfasst_am", "column", "value"
    )

# Jobs of this module, each a function of (spark, data_dir).
JOBS = [
    "input_schema_check",
    "house_flag_disagreements",
]
