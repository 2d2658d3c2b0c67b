"""Nearest neighbours and rent regions against plain Python."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from statistics import median

import pytest

from immolytics.operators.neighbours import SHIFT, SIDES, _levels, _searched, nearest
from immolytics.plans import regions, similar
from immolytics.sources.tables import read_geodata, read_wohnung
from tests.inputs import write_tables


def _nearest(rows, k) -> set:
    """By comparing every row with all others of its group."""
    found = set()
    for i, group, x, y in rows:
        others = [(round(abs(math.log(x / a)) + abs(math.log(y / b)), 12), j) for j, g, a, b in rows if j != i and g == group and g is not None]
        found |= {(i, n, j) for n, (_, j) in enumerate(sorted(others)[:k], 1)}
    return found


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_in_crowds_and_empty_regions(spark, k):
    """One group with many rows at one point, a dense crowd, far outliers and equal
    distances to both sides; small groups; rows without a group."""
    pick = random.Random(4)
    points = [(50.0, 500.0)] * 60
    points += [(50 * math.exp(pick.gauss(0, 0.001)), 500 * math.exp(pick.gauss(0, 0.001))) for _ in range(250)]
    points += [(pick.uniform(10, 300), pick.uniform(100, 5000)) for _ in range(150)]
    points += [(1e-9, 1e12), (1e100, 1e-100), (1e-150, 1.0), (25.0, 500.0), (100.0, 500.0), (50.0, 1000.0), (50.0, 250.0), (72.0, 500.0), (60.0, 500.0)]
    rows = [(i, 1, *p) for i, p in enumerate(points)]
    rows += [(1000 + i, 2 + i // 4, 40.0 + i % 3, 400.0) for i in range(10)] + [(2000, 99, 1.0, 1.0), (2001, None, 1.0, 1.0), (2002, None, 1.0, 1.0)]
    pick.shuffle(rows)
    got = nearest(spark.createDataFrame(rows, "id long, group int, x double, y double"), k).collect()
    assert len(got) == len({(r.id, r["rank"]) for r in got})
    assert {(r.id, r["rank"], r.other) for r in got} == _nearest(rows, k)


def test_small_cells_are_only_tried_in_crowds(spark):
    """Each point gets the smallest cell that holds over two ids, in a crowd and
    around it."""
    pick = random.Random(8)
    points = [(1, 50 * math.exp(pick.gauss(0, w)), 500 * math.exp(pick.gauss(0, w)), [i]) for i, w in enumerate([0.0005] * 40 + [0.5] * 40)]
    frame = spark.createDataFrame(points, "group int, x double, y double, ids array<long>")
    got = {(r.x, r.y): r.level for r in _levels(frame, 2).collect()}
    cell = lambda p, side: tuple(math.floor((math.log(c) + SHIFT) / side) for c in p[1:3])
    want = {}
    for p in points:
        full = [i for i, side in enumerate(SIDES) if i and sum(cell(p, side) == cell(q, side) for q in points) > 2]
        want[p[1:3]] = max(full, default=0)
    assert got == want and max(got.values()) > 9


def test_searches_reach_little_farther_than_the_neighbours(spark):
    """All neighbours are within reach, and few other points."""
    pick = random.Random(9)
    points = [(1, 50 * math.exp(pick.gauss(0, 0.3)), 500 * math.exp(pick.gauss(0, 0.3)), [i]) for i in range(600)]
    frame, k = spark.createDataFrame(points, "group int, x double, y double, ids array<long>"), 5
    searches = _searched(frame, _levels(frame, k), k).select("from_x", "from_y", "reach").distinct().collect()
    distance = lambda s, p: abs(math.log(s.from_x / p[1])) + abs(math.log(s.from_y / p[2]))
    within = [sum(distance(s, p) <= s.reach for p in points) for s in searches]
    assert len(within) == 600 and min(within) > k and sum(within) < 600 * 4 * k


def test_similar_apartments_ignore_the_level_of_rents(spark, data_root, scratch):
    pick = random.Random(6)
    offers = [{"scoutId": i, "date": "Sep18", "geo_plz": 7, "livingSpace": pick.choice([None, 0.0, 30.0, 45.5, 60.0]), "baseRent": pick.choice([None, 0.0, 310.0, 455.5, 700.0])} for i in range(60)]
    found = []
    for name, factor in (("own", 1), ("dearer", 1.7)):
        scaled = [{**o, "baseRent": o["baseRent"] and o["baseRent"] * factor} for o in offers]
        path = write_tables(spark, os.path.join(data_root, "sf0.01"), f"{scratch}/{name}", {"wohnung": scaled + scaled[:5]})
        found.append({(r.scoutId, r["rank"], r.similarScoutId) for r in similar.similar_apartments(spark, path, 3).collect()})
    usable = {o["scoutId"] for o in offers if o["livingSpace"] and o["baseRent"]}
    assert found[0] == found[1]
    assert {(i, n) for i, n, _ in found[0]} == {(i, n) for i in usable for n in (1, 2, 3)}


def _regions(spark, path) -> set:
    """By merging the offers themselves."""
    codes, offers, own = defaultdict(set), {}, defaultdict(dict)
    for r in read_geodata(spark, path).where("landkreis is not null and postalCode is not null").collect():
        codes[r.postalCode].add(r.landkreis)
    for r in read_wohnung(spark, path).selectExpr("scoutId", "date", "geo_plz", "livingSpace", "greatest(totalRent, serviceCharge, baseRent) AS rent").collect():
        if (r.rent or 0) > 0 and (r.livingSpace or 0) > 0:
            offers[r.scoutId, r.date] = r.geo_plz, r.rent / r.livingSpace
    for offer, (code, value) in offers.items():
        for district in codes.get(code, ()):
            own[district][offer] = value
    members = {d: {d} for d in own}
    pairs = {(a, b) for c in codes.values() for a in c for b in c if a < b and a in own and b in own}
    middle = {d: median(values.values()) for d, values in own.items()}
    while pairs:
        gap, a, b = min((1 - min(middle[a], middle[b]) / max(middle[a], middle[b]), a, b) for a, b in pairs)
        if gap > 0.05:
            break
        members[a] |= members.pop(b)
        own[a] |= own.pop(b)
        middle[a] = median(own[a].values())
        pairs = {tuple(sorted(a if x == b else x for x in pair)) for pair in pairs} - {(a, a)}
    return {(d, name, len(some), len(own[name]), middle[name]) for name, some in members.items() for d in some}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rent_regions(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert {tuple(r) for r in regions.rent_regions(spark, path).collect()} == _regions(spark, path)


@pytest.mark.parametrize("ranges", [1024, 2])
def test_long_chains_of_regions(spark, data_root, scratch, monkeypatch, ranges):
    """Many districts with close medians that share codes, so that merges depend on
    each other; with wide ranges the first estimates are wrong."""
    monkeypatch.setattr(regions, "RANGES", ranges)
    pick = random.Random(5)
    places = [{"geoId": n, "postalCode": n // 2, "landkreis": f"K{pick.randrange(25):02}" if n % 9 else None} for n in range(120)]
    offers = [{"scoutId": i, "date": "Sep18", "geo_plz": pick.randrange(65), "livingSpace": 50.0, "baseRent": pick.choice([None, 0.0, *(float(pick.randrange(400, 620)) for _ in range(9))])} for i in range(900)]
    write_tables(spark, os.path.join(data_root, "sf0.01"), scratch, {"geodata": places, "wohnung": offers + offers[:30]})
    got = {tuple(r) for r in regions.rent_regions(spark, scratch).collect()}
    assert got == _regions(spark, scratch)
    assert max(size for _, _, size, _, _ in got) > 4


def test_no_offers(spark, data_root, scratch):
    write_tables(spark, os.path.join(data_root, "sf0.01"), scratch, {"geodata": [], "wohnung": []})
    assert regions.rent_regions(spark, scratch).collect() == []
    assert similar.similar_apartments(spark, scratch).collect() == []
