"""The job catalogue and the command-line runner."""

from __future__ import annotations

import inspect

import pyarrow.parquet as pq

from immolytics.__main__ import main
from immolytics.jobs import catalogue


def test_catalogue_lists_every_batch_job():
    jobs = catalogue()
    assert len(jobs) == 65
    for name, fn in jobs.items():
        assert fn.__name__ == name
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]


def test_runner_writes_result(spark, data_root, scratch):
    main(["state_extremes_count", f"{data_root}/sf0.001", f"{scratch}/out"])
    assert pq.read_table(f"{scratch}/out").column("report_rows").to_pylist()[0] > 0
