"""Physical plan properties that matter at scale."""

from __future__ import annotations

import os

from immolytics.plans import history, postal, report, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_broadcasts_lookup_and_statistics(spark, data_root):
    p = plan(report.state_extremes_report(spark, os.path.join(data_root, "sf0.01")))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    assert "Window" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_report_scans_only_needed_columns(spark, data_root):
    df = report.house_listings(spark, os.path.join(data_root, "sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "Titel" not in p and "Objekt_ID" not in p


def test_profiles_need_no_keyed_shuffle(spark, data_root):
    # Small inputs may be spread round-robin over the cores; rows are never
    # shuffled by key to build the word maps.
    p = plan(text.apartment_profiles(spark, os.path.join(data_root, "sf0.01")))
    assert "hashpartitioning" not in p and "rangepartitioning" not in p
    assert "Python" not in p


def test_word_maps_built_once(spark, data_root):
    df = text.corpus_word_frequencies(spark, os.path.join(data_root, "sf0.01"))
    assert plan(df).count("sort_array") == 1


def test_villa_filter_precedes_word_map(spark, data_root):
    df = text.villa_listings(spark, os.path.join(data_root, "sf0.01"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "array_contains" in optimized


def test_latest_rows_aggregate_partially(spark, data_root):
    p = plan(history.latest_house_ads(spark, os.path.join(data_root, "sf0.01")))
    assert "partial_max_by" in p


def test_preview_collects_only_chosen_codes(spark, data_root):
    p = plan(postal.postal_code_preview(spark, os.path.join(data_root, "sf0.01")))
    assert "TakeOrderedAndProject" in p or "GlobalLimit" in p
