"""Operators against brute force on small made-up groups with ties, NULL
groups and NULL measures."""

from __future__ import annotations

import random
from collections import Counter

from immolytics.operators.latest import latest_rows
from immolytics.operators.stats import group_statistics, rows_at_extremes
from immolytics.operators.words import top_ranked
from pyspark.sql import functions as F


def test_top_ranked_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, f"w{i}", rnd.choice([1, 2, 2, 3, 5, 5, 8])) for g in ["a", "b", ""] for i in range(60)]
    df = spark.createDataFrame(rows, "g string, word string, occurrences bigint")
    for k, slices in [(1, 1), (3, 2), (5, 7), (10, 64), (100, 3)]:
        got = {(r.g, r.word, r.rank) for r in top_ranked(df, "g", k, slices=slices).collect()}
        want = set()
        for g, w, n in rows:
            rank = 1 + sum(1 for g2, _, n2 in rows if g2 == g and n2 > n)
            if rank <= k:
                want.add((g, w, rank))
        assert got == want, (k, slices)


def test_extremes_keep_ties_and_null_group(spark):
    rows = [
        ("x", 1.0), ("x", 3.0), ("x", 3.0), ("x", None), ("x", 1.0),
        (None, 2.0), (None, 2.0), ("y", None), ("z", 4.0),
    ]
    df = spark.createDataFrame(rows, "g string, v double")
    stats = group_statistics(df, "g", {"v": ("avg", "hi", "lo")})
    got = Counter((r.g, r.v, r.hi, r.lo) for r in rows_at_extremes(df, stats, "g", "v", "hi", "lo").collect())
    assert got == Counter(
        {("x", 1.0, 3.0, 1.0): 2, ("x", 3.0, 3.0, 1.0): 2, (None, 2.0, 2.0, 2.0): 2, ("z", 4.0, 4.0, 4.0): 1}
    )
    counts = {r.g: (r.listings, r.avg) for r in stats.collect()}
    assert counts["y"] == (1, None) and counts[None] == (2, 2.0) and counts["x"] == (5, 2.0)


def test_latest_rows_keeps_all_columns(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (2, 5, None), (2, 5, None)]
    df = spark.createDataFrame(rows, "id int, t int, payload string")
    got = sorted(tuple(r) for r in latest_rows(df, "id", F.col("t")).collect())
    assert got == [(1, 30, "c"), (2, 5, None)]


def test_size_check_sees_growth(spark, scratch):
    from immolytics.operators.sizing import fits_broadcast

    spark.range(5).write.parquet(f"{scratch}/t")
    assert fits_broadcast(spark.read.parquet(f"{scratch}/t"), 10)
    spark.range(1000).write.mode("append").parquet(f"{scratch}/t")
    assert not fits_broadcast(spark.read.parquet(f"{scratch}/t"), 10)
