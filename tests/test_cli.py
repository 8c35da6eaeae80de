"""The command-line runner."""

from __future__ import annotations

import os

from ridelens.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_every_job_module_function_is_listed():
    jobs = available_jobs()
    for name in ("top_pickup_boroughs", "pagerank", "orphan_trips", "pay_per_mile_fit", "stream_daily_wait"):
        assert name in jobs
    assert "enriched" in jobs and "build_graph" not in jobs


def test_runs_a_job_into_a_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    main(["monthly_trip_counts", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() > 0
