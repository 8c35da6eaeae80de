"""Laws that tie the reports together, and results that do not depend on session settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from ridelens.jobs import reports as jobs
from ridelens.plans import reports
from tests.conftest import assert_same_rows, data_dir


def test_counts_agree_across_reports(spark):
    e = jobs.enriched(spark, data_dir("odd")).cache()
    total = reports.trip_count(e).first().row_count
    assert reports.monthly_trip_counts(e).agg(F.sum("count")).first()[0] == total
    assert reports.monthly_business_summary(e).agg(F.sum("trip_count")).first()[0] == total
    assert reports.slot_trip_matrix(e).agg(F.sum("total")).first()[0] == total
    assert reports.borough_route_matrix(e).agg(F.sum("total")).first()[0] == total
    assert reports.trips_between_count(e).first().trip_count == reports.trips_between(e).count()
    assert reports.trips_between(e, limit=10).count() == min(10, reports.trips_between(e).count())
    evening = {r.Pickup_Borough: r.trip_count for r in reports.slot_trip_counts(e).collect()}
    matrix = {r.Pickup_Borough: r.evening for r in reports.slot_trip_matrix(e).collect()}
    assert evening == {k: v for k, v in matrix.items() if v}
    e.unpersist()


def test_results_do_not_depend_on_ansi_mode(spark):
    folder = data_dir("odd")
    names = ["monthly_profit", "earning_per_mile", "pay_by_hour", "daily_wait"]
    on = {n: getattr(jobs, n)(spark, folder).toPandas() for n in names}
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if old == "true" else "true")
        off = {n: getattr(jobs, n)(spark, folder).toPandas() for n in names}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    for n in names:
        assert_same_rows(off[n], on[n], ordered=n in {"monthly_profit", "daily_wait"})
