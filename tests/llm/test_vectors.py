"""Whitening and hard negatives against plain numpy over small random vectors,
with nulls, infinite entries, equal vectors and repeated rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immolytics.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(count: int, size: int = 6, seed: int = 1) -> list[tuple]:
    """Vectors around four centres, some equal and some unusable."""
    pick = random.Random(seed)
    centres = [[pick.gauss(0, 1) for _ in range(size)] for _ in range(4)]
    rows = [(i, [float(np.float32(c + pick.gauss(0, 0.4))) for c in pick.choice(centres)], i % 3) for i in range(count)]
    rows += [(count + i, rows[5][1], i % 3) for i in range(40)]
    odd = [None, [None] + [0.5] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    return rows + [(count + 100 + i, v, 1) for i, v in enumerate(odd)] + [(count + 200, [0.0] * size, None), (count + 201, [0.0] * size, 2)]


def usable(vector) -> bool:
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(vectors(700), SCHEMA).withColumn("steps", F.lit("own")).write.parquet(f"{path}/embeddings.parquet")
    return path


def test_whitened_embeddings(spark, folder):
    rows = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, v, _ in vectors(700) if usable(v)}
    once = np.unique(np.array(list(rows.values())), axis=0)
    n, sums = len(once), once.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(once.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    got = whitening.whitened_embeddings(spark, folder).collect()
    assert len(got) == len(rows) * 6
    signs = {}
    for r in got:
        k, x = r.component - 1, rows[r.vec_id]
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert r.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
        want = (x - sums / n) @ axes[:, k] / math.sqrt(variances[k])
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
        if abs(want) > 1e-3:
            assert signs.setdefault(k, r.whitened * want > 0) == (r.whitened * want > 0)


def test_small_variances_stay_accurate(spark):
    """One direction varies ten million times less than another, one not at all."""
    pick = np.random.default_rng(2)
    x = pick.normal(size=(500, 4)) * [1e4, 1.0, 1e-3, 0] + 1e3
    found = whitening.fit(spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>"))
    want = np.linalg.svd(x[:, :3] - x[:, :3].mean(axis=0), compute_uv=False) ** 2 / len(x)
    assert found.axes.shape == (4, 3)
    assert np.allclose(found.variances, want, rtol=1e-5)
    assert found.identity_error < 1e-6


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.5, 0.25], 1), (2, [0.5, 0.25], 2)]])
def test_nothing_to_whiten_or_mine(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []
    assert hard_negatives.embedding_negatives(spark, str(tmp_path)).collect() == []


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    known = [(i, (label + 1) % 10 if i % 7 == 0 else label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows if usable(v) and label is not None]
    found = []
    for anchor, own, x in known:
        if anchor % 100:
            continue
        ranked = sorted((-int(x @ y), i, label) for i, label, y in known if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fits = [r for r in ranked if r[2] != own and -30 * p <= -100 * r[0] <= -90 * p][:10]
            found += [(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [hard_negatives.BLOCK, 3])
def test_hard_negatives(spark, folder, monkeypatch, block):
    """Also with anchors in several blocks."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    got = sorted(tuple(r) for r in hard_negatives.embedding_negatives(spark, folder).collect())
    assert got and got == plain_negatives(vectors(700))


def test_windows_out_of_reach_are_not_scored():
    """Limits hold for every vector, and rule out most far windows."""
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(8, 16)) * 400
    groups = [np.floor(c + pick.normal(size=(50, 16)) * 20) for c in centres]
    stored = [hard_negatives.Stored.of(np.arange(50), np.zeros(50), g, centres) for g in groups]
    anchors, none = stored[0], np.full(50, -np.inf)
    queries = hard_negatives.Queries(anchors, hard_negatives._angles(anchors.vectors, centres), np.arange(50), none, -none, True, 5)
    out = 0
    for window in stored:
        least, most = queries.limits(window)
        scores = anchors.vectors @ window.vectors.T
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()
        out += (most < (anchors.vectors**2).sum(axis=1) / 2).all()
    assert out >= 5
