"""Column expressions on small inline rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from immolytics.functions import (
    cleansed_rent,
    has_token,
    largest_amount,
    lenient_true,
    scrape_month,
    split_all,
    split_dropping_trailing,
    strict_true,
    word_map,
)

FLAGS = ["true", "True", "TRUE", " true", "true ", "yes", "1", "false", "", None]


def test_flag_rules(spark):
    df = spark.createDataFrame([(v,) for v in FLAGS], "v string")
    rows = df.select("v", strict_true(F.col("v")).alias("s"), lenient_true(F.col("v")).alias("l")).collect()
    got = {r.v: (r.s, r.l) for r in rows}
    assert got["true"] == (True, True)
    assert got["True"] == (False, True)
    assert got["TRUE"] == (False, True)
    for v in [" true", "true ", "yes", "1", "false", "", None]:
        assert got[v] == (False, False)


def test_largest_amount_and_cleansed_rent(spark):
    df = spark.createDataFrame(
        [(1.0, None, 3.0), (None, None, None), (-5.0, None, None), (float("nan"), 1.0, None)],
        "a double, b double, c double",
    )
    rows = df.select(
        largest_amount(F.col("a"), F.col("b"), F.col("c")).alias("g"),
        cleansed_rent(F.col("a"), F.col("b"), F.col("c")).alias("r"),
    ).collect()
    assert rows[0].g == 3.0 and rows[0].r == 3.0
    assert rows[1].g is None and rows[1].r == 0.0
    assert rows[2].g == -5.0 and rows[2].r == 0.0
    assert rows[3].g != rows[3].g  # NaN is the largest double


@pytest.mark.parametrize(
    "text,all_tokens,dropped",
    [
        ("a  b ", ["a", "", "b", ""], ["a", "", "b"]),
        ("", [""], [""]),
        (" ", ["", ""], []),
        ("   ", ["", "", "", ""], []),
        (" a", ["", "a"], ["", "a"]),
        ("a\nb c ", ["a\nb", "c "], ["a\nb", "c "]),
        ("x\t ", ["x\t", ""], ["x\t"]),
        (None, None, None),
    ],
)
def test_splits(spark, text, all_tokens, dropped):
    df = spark.createDataFrame([(text,)], "d string")
    row = df.select(split_all(F.col("d")).alias("a"), split_dropping_trailing(F.col("d")).alias("b")).first()
    assert row.a == all_tokens
    assert row.b == dropped


def brute_word_map(tokens):
    out = {}
    for t in tokens:
        out[t] = out.get(t, 0) + 1
    return out


def test_word_map_matches_brute_force(spark):
    texts = ["b a b  a c", "", "Villa villa VILLA Villa,", "ä ß € m² ä", "z" * 3 + " " + "y " * 50]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select("d", word_map("split(d, ' ', -1)").alias("m")).collect()
    for r in rows:
        assert r.m == brute_word_map(r.d.split(" "))
    empty = spark.createDataFrame([([],)], "t array<string>").select(word_map("t").alias("m")).first()
    assert empty.m == {}


def test_has_token_is_exact(spark):
    df = spark.createDataFrame([("Terrasse terrasse,",), ("keine haustiere",), (None,)], "d string")
    rows = df.select(
        has_token(split_all(F.col("d")), "terrasse").alias("t"),
        has_token(split_all(F.col("d")), "haustiere").alias("h"),
    ).collect()
    assert [(r.t, r.h) for r in rows] == [(False, False), (False, True), (False, False)]


def test_scrape_month(spark):
    df = spark.createDataFrame([("Sep18",), ("Feb20",), ("Jan99",), ("Foo20",), ("sep18",), ("Sep2018",), (None,)], "d string")
    assert [r.r for r in df.select(scrape_month(F.col("d")).alias("r")).collect()] == [225, 242, 1189, None, None, None, None]
