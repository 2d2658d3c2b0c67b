"""A hand-worked case covering the report's edge rules, the postal-code
groups and the apartment profiles.  All listings are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from immolytics.plans import market, postal, quality, report, text
from tests.compare import spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 1, 1, tzinfo=UTC)


def house(i, plz, preis, exact, warm, zimmer, garten, terrasse, pets):
    return {
        "Objekt_ID": i, "plz": plz, "Preis": preis, "ExactPreis": exact, "Warmmiete_eur": warm,
        "Zimmer": zimmer, "Garten_mitnutzung": garten, "Terrasse": terrasse, "Haustiere_erlaubt": pets,
        "Erfasst_am": T0, "Online_seit": "01.01.2019",
    }


def offer(i, plz, total, service, base, rooms, garden, description):
    return {
        "scoutId": i, "geo_plz": plz, "totalRent": total, "serviceCharge": service, "baseRent": base,
        "noRooms": rooms, "garden": garden, "description": description, "regio1": "Bayern",
        "regio2": "Muenchen", "date": "Sep18",
    }


GEO = [
    {"geoId": 1, "postalCode": 10115, "state": "Berlin", "ort": "a", "lat": 0.0, "lon": 0.0},
    {"geoId": 2, "postalCode": 10115, "state": "Berlin", "ort": "b", "lat": 0.0, "lon": 0.0},
    {"geoId": 3, "postalCode": 80331, "state": "Bayern", "ort": "c", "lat": 0.0, "lon": 0.0},
    {"geoId": 4, "postalCode": 63000, "state": "Bayern", "ort": "d", "lat": 0.0, "lon": 0.0},
    {"geoId": 5, "postalCode": 63000, "state": "Hessen", "ort": "e", "lat": 0.0, "lon": 0.0},
    {"geoId": 6, "postalCode": None, "state": "Bremen", "ort": "f", "lat": 0.0, "lon": 0.0},
]
HOUSES = [
    house(1, 10115, 100.0, None, 10.0, "3", "true", "True", None),
    house(2, 10115, 150.0, 200.0, 50.0, "4", "false", "false", "false"),
    house(3, 10115, 450.0, 400.0, None, "3,5", None, "true", "true"),
    house(4, 10115, None, 450.0, 30.0, "5", "yes", None, None),
    house(5, 10115, None, None, 70.0, "2", None, None, None),
    house(6, 63000, 500.0, None, None, None, None, None, None),
    house(7, 99999, 70.0, None, None, "1", None, None, None),
    house(8, None, 90.0, None, None, "1", None, None, None),
]
OFFERS = [
    offer(1, 80331, 900.0, 100.0, 800.0, 2.0, True, "Villa mit terrasse keine haustiere"),
    offer(2, 80331, None, 50.0, 300.0, 1.5, None, "Terrasse Haustiere terrasse, villa"),
    offer(3, 80331, 600.0, None, 500.0, 3.0, False, "a  a Villa "),
    offer(4, 10115, None, None, None, 1.0, False, " "),
    offer(5, 11111, 400.0, None, None, 1.0, False, None),
]


@pytest.fixture(scope="module")
def golden_dir(spark, data_root, tmp_path_factory):
    from tests.inputs import write_tables

    out = str(tmp_path_factory.mktemp("golden"))
    return write_tables(
        spark, f"{data_root}/sf0.001", out, {"geodata": GEO, "houses": HOUSES, "wohnung": OFFERS}
    )


def test_state_extremes_report(spark, golden_dir):
    got = spark_rows(report.state_extremes_report(spark, golden_dir))
    want = [
        (10115, "Berlin", 10.0, 100.0, "3", True, False, False, 300.0, 450.0, 100.0, 40.0, 70.0, 10.0),
        (10115, "Berlin", None, 450.0, "3,5", False, True, True, 300.0, 450.0, 100.0, 40.0, 70.0, 10.0),
        (10115, "Berlin", 30.0, 450.0, "5", False, False, False, 300.0, 450.0, 100.0, 40.0, 70.0, 10.0),
        (63000, "Bayern", None, 500.0, None, False, False, False, 500.0, 500.0, 500.0, None, None, None),
        (63000, "Hessen", None, 500.0, None, False, False, False, 500.0, 500.0, 500.0, None, None, None),
        (None, None, None, 70.0, "1", False, False, False, 80.0, 90.0, 70.0, None, None, None),
        (None, None, None, 90.0, "1", False, False, False, 80.0, 90.0, 70.0, None, None, None),
        (80331, "Bayern", 900.0, 0.0, "2.0", True, True, True, 0.0, 0.0, 0.0, 600.0, 900.0, 300.0),
        (80331, "Bayern", 300.0, 0.0, "1.5", None, False, False, 0.0, 0.0, 0.0, 600.0, 900.0, 300.0),
        (None, None, 400.0, 0.0, "1.0", False, False, False, 0.0, 0.0, 0.0, 400.0, 400.0, 400.0),
    ]
    assert got == Counter(want)


def test_state_extremes_count(spark, golden_dir):
    assert report.state_extremes_count(spark, golden_dir).collect()[0].report_rows == 10


def test_postal_code_summary_meets_null_codes_at_zero(spark, golden_dir):
    rows = {r.postalCode: r for r in postal.postal_code_house_summary(spark, golden_dir).collect()}
    assert sorted(rows) == [0, 10115, 63000]
    assert (rows[0].houses, rows[0].housesWithTerrace, rows[0].states) == (1, 0, ["Bremen"])
    assert (rows[10115].houses, rows[10115].housesWithTerrace, rows[10115].states) == (5, 2, ["Berlin"])
    assert rows[63000].states == ["Bayern", "Hessen"]


def test_postal_code_groups_sorted(spark, golden_dir):
    rows = {r.postalCode: r for r in postal.postal_code_groups(spark, golden_dir).collect()}
    assert [a.state for a in rows[63000].areas] == ["Bayern", "Hessen"]
    houses = rows[10115].houses
    assert len(houses) == 5
    assert [h.Zimmer for h in houses] == sorted(h.Zimmer for h in houses)
    preview = postal.postal_code_preview(spark, golden_dir).collect()
    assert [r.postalCode for r in preview] == [0, 10115, 63000]


def test_profiles(spark, golden_dir):
    rows = {r.scoutId: r for r in text.apartment_profiles(spark, golden_dir).collect()}
    assert rows[1].wordMap == {"Villa": 1, "mit": 1, "terrasse": 1, "keine": 1, "haustiere": 1}
    assert (rows[1].cleansedRent, rows[1].totalWordCount) == (900.0, 5)
    assert rows[2].wordMap == {"Terrasse": 1, "Haustiere": 1, "terrasse,": 1, "villa": 1}
    assert rows[3].wordMap == {"a": 2, "": 1, "Villa": 1}
    assert (rows[3].cleansedRent, rows[3].totalWordCount) == (600.0, 4)
    assert (rows[4].wordMap, rows[4].totalWordCount, rows[4].cleansedRent) == ({}, 0, 0.0)
    assert (rows[5].wordMap, rows[5].totalWordCount, rows[5].description) == ({"": 1}, 1, "")
    villas = sorted(r.scoutId for r in text.villa_listings(spark, golden_dir).collect())
    assert villas == [1, 3]


def test_amenities_and_tokens(spark, golden_dir):
    rows = {r.scoutId: r for r in text.description_amenities(spark, golden_dir).collect()}
    assert (rows[1].Terrasse, rows[1].Haustiere, rows[1].tokenCount) == (True, True, 5)
    assert (rows[2].Terrasse, rows[2].Haustiere) == (False, False)
    assert rows[5].tokenCount is None and rows[5].Terrasse is False
    tokens = {r.scoutId: r.tokens for r in text.description_tokens(spark, golden_dir).collect()}
    assert tokens[3] == ["a", "", "a", "Villa", ""]
    assert tokens[4] == ["", ""]
    assert tokens[5] is None


def test_market_and_keyword_counts(spark, golden_dir):
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert rows(market.multi_state_postal_codes(spark, golden_dir)) == [(63000, 2, ["Bayern", "Hessen"])]
    assert rows(market.scrape_rent_stats(spark, golden_dir)) == [("Bayern", "Sep18", 5, 550.0, 300.0, 900.0)]
    assert rows(market.state_amenity_counts(spark, golden_dir)) == [
        ("apartment", "Bayern", 3, 1, 1, 1),
        ("apartment", "Berlin", 1, 0, 0, 0),
        ("apartment", None, 1, 0, 0, 0),
        ("house", "Bayern", 1, 0, 0, 0),
        ("house", "Berlin", 5, 1, 1, 1),
        ("house", "Hessen", 1, 0, 0, 0),
        ("house", None, 2, 0, 0, 0),
    ]
    flags = quality.house_flag_disagreements(spark, golden_dir).select("Objekt_ID", "column", "value")
    assert rows(flags) == [(1, "Terrasse", "True")]
    assert rows(text.villa_rent_by_state(spark, golden_dir)) == [("Bayern", 2, 750.0, 900.0)]
    keywords = rows(text.keyword_counts_by_state(spark, golden_dir))
    assert keywords == [("Bayern", "Villa", 2), ("Bayern", "haustiere", 1), ("Bayern", "terrasse", 1)]
