"""Every job that has a SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from immolytics.plans import sql
from tests.compare import assert_same, duck

MODULES = ["report", "postal", "market", "quality", "text", "history", "ingest", "valuation", "surroundings", "identity", "search", "trends", "similar"]


def job(name):
    for m in MODULES:
        fn = getattr(importlib.import_module(f"immolytics.plans.{m}"), name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sql.available())
def test_matches_sql(spark, folder, name):
    path, con = folder
    assert_same(job(name)(spark, path), con, sql.statement(name))
