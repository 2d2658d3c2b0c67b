"""Rent estimates obey the laws of least squares."""

from __future__ import annotations

import math
import os
import random
import statistics
from collections import defaultdict

import pytest

from immolytics.plans import valuation
from immolytics.sources.tables import read_wohnung
from tests.inputs import write_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rent_estimates_leave_no_group_biased(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    offers = {(r.scoutId, r.date): r for r in read_wohnung(spark, path).collect()}
    residuals, sized = defaultdict(list), []
    for row in valuation.rent_estimates(spark, path).collect():
        offer, left = offers[row.scoutId, row.date], math.log(row.rentRatio)
        for name in ("regio1", "date", *valuation.FLAGS):
            residuals[name, offer[name]].append(left)
        sized.append(left * math.log(offer.livingSpace))
    assert len(sized) > 1000
    assert all(abs(sum(v) / len(v)) < 1e-6 for v in residuals.values())
    assert abs(sum(sized) / len(sized)) < 1e-6


def test_pairs_of_word_and_rent_are_counted_where_they_meet(spark, data_root):
    """Counting them in every part of the offers first takes memory for all pairs
    of a part, and hardly any come twice there."""
    levels = valuation.word_rent_levels(spark, os.path.join(data_root, "sf0.01"))
    steps = levels._jdf.queryExecution().executedPlan().toString().splitlines()
    explode = next(i for i, step in enumerate(steps) if "Generate explode" in step)
    above = [step for step in steps[:explode] if "Exchange" in step or "Aggregate" in step]
    assert "Exchange hashpartitioning(word" in above[-1]


def _rows_shuffled(plan):
    """Rows that all shuffles of an executed plan wrote."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_shuffled(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


def test_words_of_most_offers_send_few_rents(spark, data_root, scratch):
    """Descriptions and rents made up for the test: a fifth of the offers have the
    same rent, some have none, and some words are rare."""
    pick = random.Random(4)
    offers = []
    for i in range(4000):
        rent = pick.choice([600.0, pick.uniform(200, 3000), pick.uniform(200, 3000), pick.uniform(200, 3000), round(pick.uniform(200, 3000), -2)])
        text = pick.choice(["hell und ruhig und  zentral ", f"hell und ruhig Haus{i % 1500}", "hell und ruhig mit Balkon"])
        offers.append({"scoutId": i, "date": "Sep18", "baseRent": pick.choice([rent] * 50 + [None]), "description": pick.choice([text] * 50 + [None, "", "  "])})
    write_tables(spark, os.path.join(data_root, "odd"), scratch, {"wohnung": offers + offers[:9]})
    using = defaultdict(list)
    for o in offers + offers[:9]:
        text = o["description"] or ""
        for word in set(text.rstrip(" ").split(" ")) if text.strip(" ") or not text else ():
            using[word].append(o["baseRent"] or 0.0)
    middle = statistics.median(o["baseRent"] or 0.0 for o in offers + offers[:9])
    levels = valuation.word_rent_levels(spark, scratch)
    got = {r.word: (r.offers, r.medianRent, r.rentRatio) for r in levels.collect()}
    want = {word: (len(rents), statistics.median(rents), statistics.median(rents) / middle) for word, rents in using.items()}
    assert set(got) == set(want) and all(got[word] == pytest.approx(want[word], rel=1e-12) for word in want)
    # The offers themselves may be shuffled once, to spread them; their pairs of word and rent are not.
    assert 0 < _rows_shuffled(levels._jdf.queryExecution().executedPlan()) < sum(map(len, using.values())) / 2


def test_no_offers_have_no_words(spark, data_root, scratch):
    write_tables(spark, os.path.join(data_root, "odd"), scratch, {"wohnung": []})
    assert valuation.word_rent_levels(spark, scratch).count() == 0
