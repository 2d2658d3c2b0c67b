"""Input validation: missing columns fail fast; the schema check reports
names, positions and types."""

from __future__ import annotations

import os

import pytest

from immolytics.plans import postal, quality, report
from immolytics.sources import MissingColumnsError


def test_real_inputs_conform(spark, data_root):
    rows = quality.input_schema_check(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(rows) == 2 + 13 + 12
    assert all(r.ok for r in rows), [r for r in rows if not r.ok]
    zimmer = [r for r in rows if r.dataset == "houses" and r.column == "Zimmer"][0]
    assert (zimmer.position, zimmer.expectedType, zimmer.foundType) == (4, "string", "string")
    haustyp = [r for r in rows if r.column == "Haustyp"][0]
    assert haustyp.position is None


@pytest.fixture()
def broken_dir(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    houses = spark.read.parquet(f"{src}/houses.parquet").drop("Provision")
    houses.write.parquet(f"{scratch}/houses.parquet")
    geo = spark.read.parquet(f"{src}/geodata.parquet")
    geo.select("postalCode", "geoId", "ort", "landkreis", "state").withColumn(
        "state", geo.state.cast("string")
    ).write.parquet(f"{scratch}/geodata.parquet")
    offers = spark.read.parquet(f"{src}/wohnung.parquet")
    offers.withColumn("scoutId", offers.scoutId.cast("string")).write.parquet(f"{scratch}/wohnung.parquet")
    return scratch


def test_missing_column_fails(spark, broken_dir):
    with pytest.raises(MissingColumnsError, match="Provision"):
        report.house_columns(spark, broken_dir)
    with pytest.raises(MissingColumnsError):
        report.state_extremes_report(spark, broken_dir)


def test_schema_check_flags_problems(spark, broken_dir):
    rows = {(r.dataset, r.column): r for r in quality.input_schema_check(spark, broken_dir).collect()}
    assert not rows[("houses", "Provision")].ok and rows[("houses", "Provision")].foundType is None
    # postalCode moved to position 0
    assert not rows[("geodata", "postalCode")].ok and rows[("geodata", "postalCode")].foundType == "bigint"
    assert not rows[("wohnung", "scoutId")].ok and rows[("wohnung", "scoutId")].foundType == "string"
    assert rows[("houses", "plz")].ok


def test_records_bind_by_position(spark, broken_dir):
    # geodata's position 1 now holds geoId: the record extractor reads it.
    areas = postal.area_records(spark, broken_dir)
    assert areas.columns == ["postalCode", "state"]
    assert areas.count() > 0
