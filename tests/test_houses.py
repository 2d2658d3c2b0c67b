"""Jobs without a SQL statement, and the laws of those that have one, against
plain Python over the tables and over small rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from immolytics.operators.medians import linked_medians
from immolytics.plans import identity, search, trends
from immolytics.sources.tables import read_houses, read_wohnung
from tests.inputs import write_tables

UTC = dt.timezone.utc


def _latest(spark, path):
    ads = {}
    for r in read_houses(spark, path).collect():
        if r.Objekt_ID not in ads or r.Erfasst_am > ads[r.Objekt_ID].Erfasst_am:
            ads[r.Objekt_ID] = r
    return ads


def _same(a, b) -> bool:
    near = lambda x, y: abs(x - y) <= 0.02 * max(x, y)
    if None in (a.plz, b.plz, a.Baujahr, b.Baujahr, a.Wohnflaeche_m2, b.Wohnflaeche_m2) or (a.plz, a.Baujahr) != (b.plz, b.Baujahr) or a.plz == 1:
        return False
    plots, types = (a.Grundstuecksflaeche_m2, b.Grundstuecksflaeche_m2), (a.Haustyp, b.Haustyp)
    return near(a.Wohnflaeche_m2, b.Wohnflaeche_m2) and (None in plots or near(*plots)) and (None in types or types[0] == types[1])


def _houses(ads) -> set:
    """(ad, house, ads) by comparing all ads of a code and year."""
    house, groups = {i: i for i in ads}, defaultdict(list)
    for i, ad in sorted(ads.items()):
        groups[ad.plz, ad.Baujahr].append(i)
    for members in groups.values():
        for _ in members:
            for a in members:
                for b in members:
                    if a < b and house[a] != house[b] and _same(ads[a], ads[b]):
                        house[a] = house[b] = min(house[a], house[b])
    count = defaultdict(int)
    for h in house.values():
        count[h] += 1
    return {(i, h, count[h]) for i, h in house.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_house_ads(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert {tuple(r) for r in identity.same_house_ads(spark, path).collect()} == _houses(_latest(spark, path))


def test_same_house_by_chains_and_gaps(spark, data_root, scratch):
    """Chains of ads that each differ by up to 2%, and unknown plots and types."""
    pick, at = random.Random(8), dt.datetime(2019, 1, 1, tzinfo=UTC)
    rows = [{"Objekt_ID": i, "Erfasst_am": at, "plz": pick.choice([7, 7, 1, None]), "Baujahr": pick.choice([1990, 1991, None]),
             "Wohnflaeche_m2": pick.choice([None, 0.0, *(100.0 + 1.5 * k for k in range(40))]),
             "Grundstuecksflaeche_m2": pick.choice([None, *(500.0 + 8 * k for k in range(40))]), "Haustyp": pick.choice([None, "Villa", "Reihenhaus"])} for i in range(300)]
    write_tables(spark, os.path.join(data_root, "sf0.01"), scratch, {"houses": rows + rows[:20]})
    got = {tuple(r) for r in identity.same_house_ads(spark, scratch).collect()}
    assert got == _houses(_latest(spark, scratch))
    assert max(ads for *_, ads in got) > 5


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_house_price_index(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    captures = defaultdict(dict)
    for r in read_houses(spark, path).selectExpr("Objekt_ID", "Erfasst_am", "greatest(Preis, ExactPreis) AS price").collect():
        if r.price is not None and r.price > 1:
            captures[r.Objekt_ID][r.Erfasst_am] = r.price
    month = lambda t: dt.date(t.year, t.month, 1)
    months = sorted({month(t) for prices in captures.values() for t in prices})
    pairs = [(month(a), month(b), math.log(p[b] / p[a])) for p in captures.values() for a, b in zip(sorted(p), sorted(p)[1:])]
    linked = {months[0]}
    for _ in months:
        linked |= {m for a, b, _ in pairs if a in linked or b in linked for m in (a, b)}
    rows = [[float(m == b) - float(m == a) for m in months[1:]] for a, b, _ in pairs]
    levels = [0.0, *np.linalg.lstsq(np.array(rows), np.array([c for *_, c in pairs]), rcond=None)[0]]
    got = trends.house_price_index(spark, path).collect()
    assert [r.month for r in got] == months
    for r, level in zip(got, levels):
        assert r.pairs == sum(r.month in (a, b) for a, b, _ in pairs)
        assert (r["index"] is None) == (r.month not in linked)
        assert r["index"] is None or r["index"] == pytest.approx(100 * math.exp(level), rel=1e-9)


def test_no_houses(spark, data_root, scratch):
    write_tables(spark, os.path.join(data_root, "sf0.01"), scratch, {"houses": []})
    for job in (trends.house_price_index, trends.house_amenity_sets, identity.same_house_ads):
        assert job(spark, scratch).collect() == []


def test_linked_medians(spark):
    """Parts that belong to several groups, one of them much larger, with
    repeated, negative and zero values."""
    pick = random.Random(3)
    values = [(pick.choice([1, 1, 1, 1, 2, 3, 4]), pick.choice([0.0, -3.5, 7.25, pick.uniform(-20, 90)])) for _ in range(800)]
    links = [("a", 1), ("a", 2), ("b", 2), ("b", 3), ("c", 4), ("c", 1), ("none", 9)]
    got = linked_medians(spark.createDataFrame(links, "group string, part int"), spark.createDataFrame(values, "part int, value double"))
    want = {}
    for group in "abc":
        own = [v for part, v in values if (group, part) in links]
        want[group] = (len(own), median(own))
    assert {r.group: (r.n, pytest.approx(r.median, rel=1e-12)) for r in got.collect()} == want


def test_phrases_are_found_in_the_stored_index(spark, data_root, scratch):
    """Texts made up for the test: case, punctuation, overlaps and line breaks."""
    texts = ["Haus am See, Haus am\nSee.", "na Na na", "HAUS-AM-SEE!", "Haus am Seeufer", None, "", "größe 12 m² Straße"]
    offers = [{"scoutId": i, "date": "Sep18", "description": t} for i, t in enumerate(texts)]
    write_tables(spark, os.path.join(data_root, "sf0.01"), scratch, {"wohnung": offers + offers[:2]})
    index = search.description_index(spark, scratch)
    assert index.inputFiles() == search.description_index(spark, scratch).inputFiles()
    assert not any("wohnung.parquet" in name for name in index.inputFiles())
    phrases = ["haus am see", "na na", "na na", "GRÖSSE", "Größe 12", "...", "see haus", "m Straße"]
    got = {(r.phrase, r.scoutId): (r.occurrences, r.position) for r in search.find_phrases(index, phrases).collect()}
    assert got == {
        ("haus am see", 0): (2, 1), ("haus am see", 2): (1, 1), ("na na", 1): (2, 1),
        ("Größe 12", 6): (1, 1), ("see haus", 0): (1, 3), ("m Straße", 6): (1, 3),
    }


def test_index_has_few_rows_for_common_words(spark):
    """Offers made up for the test; one comes twice and one has no text."""
    rows = [(i, "Sep18", f"Haus {i} am Haus") for i in range(300)] + [(0, "Sep18", "Haus 0 am Haus"), (300, "Sep18", None)]
    index = search.word_index(spark.createDataFrame(rows, "scoutId long, date string, description string").repartition(3)).collect()
    uses = [u for r in index if r.word == "haus" for u in r.uses]
    assert sorted((u.scoutId, u.positions) for u in uses) == [(i, [1, 4]) for i in range(300)]
    assert sum(r.word == "haus" for r in index) <= 8


def test_index_follows_the_offers(spark, data_root, tmp_path):
    template = os.path.join(data_root, "sf0.01")
    write_tables(spark, template, str(tmp_path), {"wohnung": [{"scoutId": 1, "date": "Sep18", "description": "erste Fassung"}]})
    assert search.description_phrase_search(spark, str(tmp_path), ["Fassung"]).count() == 1
    more = spark.createDataFrame([{"scoutId": 2, "date": "Sep18", "description": "zweite Fassung"}], "scoutId long, date string, description string")
    full = read_wohnung(spark, str(tmp_path)).limit(0).unionByName(more, allowMissingColumns=True)
    full.write.mode("append").parquet(f"{tmp_path}/wohnung.parquet")
    assert search.description_phrase_search(spark, str(tmp_path), ["Fassung"]).count() == 2
