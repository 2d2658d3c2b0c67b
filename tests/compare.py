"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["geodata", "houses", "wohnung", "offer_export"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in tuple(r)) for r in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(x) for x in r))
    return Counter(out), rel.columns


def assert_same(df, con, sql):
    want, cols = duck_rows(con, sql)
    got = spark_rows(df)
    assert df.columns == cols, (df.columns, cols)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}; sizes {sum(got.values())} vs {sum(want.values())}")
