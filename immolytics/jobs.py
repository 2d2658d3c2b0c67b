"""Catalogue of the batch jobs by name, for running them from the command
line or a scheduler."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from immolytics.plans import history, identity, ingest, market, postal, quality, regions, report, search, similar, surroundings, text, trends, valuation

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Job name -> function of (spark, data_dir)."""
    modules = [report, postal, market, quality, text, history, ingest, valuation, surroundings, identity, search, trends, similar, regions]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", []):
            jobs[name] = getattr(module, name)
    return jobs
