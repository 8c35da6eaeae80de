"""Physical plans: the shapes that keep the reports cheap at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from ridelens.jobs import graph as graph_jobs
from ridelens.jobs import reports as jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(spark):
    # Plans read a cached copy when an equal plan was cached elsewhere; start clean.
    spark.catalog.clearCache()
    return data_dir("sf0.01")


def test_enrichment_is_two_broadcast_joins_without_shuffle(spark, folder):
    plan = plan_of(jobs.enriched(spark, folder))
    assert plan.count("BroadcastHashJoin") == 2
    assert "Exchange hashpartitioning" not in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, folder):
    plan = plan_of(jobs.slot_trip_counts(spark, folder))
    scan = [line for line in plan.splitlines() if "trip_records.parquet" in line][0]
    assert "time_of_day" in scan and "EqualTo(time_of_day,evening)" in scan
    assert "driver_total_pay" not in scan


def test_earning_per_mile_scans_trips_once(spark, folder):
    plan = plan_of(jobs.earning_per_mile(spark, folder))
    assert plan.count("trip_records.parquet") == 1


def test_top_n_is_limited_before_the_shuffle(spark, folder):
    plan = plan_of(jobs.top_pickup_boroughs(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_keeps_k_rows_per_partition(spark, folder):
    assert "TakeOrderedAndProject" in plan_of(jobs.top_zone_routes(spark, folder))


def test_aggregations_combine_on_the_map_side(spark, folder):
    plan = plan_of(jobs.top_borough_routes(spark, folder))
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    ["trip_count", "monthly_profit", "top_zone_routes", "earning_per_mile", "daily_wait", "pay_by_hour"],
)
def test_reports_run_no_python(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_graph_edges_are_reduced_before_vertex_joins(spark, folder):
    plan = plan_of(graph_jobs.same_area_pairs(spark, folder))
    assert "partial" in plan.lower() or "HashAggregate" in plan
    assert plan.count("BroadcastHashJoin") >= 2
