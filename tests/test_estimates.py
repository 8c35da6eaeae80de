"""Estimates against exact answers, samples against their size bounds, fits against SQL."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from ridelens.jobs import estimates as jobs
from ridelens.jobs import reports as report_jobs
from ridelens.plans import estimates, models
from tests.conftest import data_dir, duck
from ridelens.plans.statements import sql_statement


@pytest.fixture(scope="module")
def enriched(spark):
    df = report_jobs.enriched(spark, data_dir("sf0.01")).cache()
    yield df
    df.unpersist()


def test_distinct_estimates_within_five_percent(enriched):
    exact = {
        r.month: r.n
        for r in enriched.groupBy("month").agg(
            F.countDistinct("pickup_location", "dropoff_location").alias("n")
        ).collect()
    }
    for r in estimates.approx_distinct_routes_per_month(enriched).collect():
        assert abs(r.distinct_routes - exact[r.month]) <= 0.05 * exact[r.month]
    exact = {
        r.pickup_location: r.n
        for r in enriched.groupBy("pickup_location").agg(F.countDistinct("dropoff_location").alias("n")).collect()
    }
    rows = estimates.approx_distinct_dropoffs_per_pickup(enriched).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.distinct_dropoffs - exact[r.pickup_location]) <= 0.05 * exact[r.pickup_location]


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_quantiles_are_members_with_close_rank(enriched):
    waits = {}
    for r in enriched.select("time_of_day", F.col("request_to_pickup").cast("double").alias("w")).collect():
        if r.w is not None:
            waits.setdefault(r.time_of_day, []).append(r.w)
    rows = estimates.approx_wait_quantiles(enriched).collect()
    assert {r.time_of_day for r in rows} == set(waits)
    for r in rows:
        assert r.n == len(waits[r.time_of_day])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(waits[r.time_of_day], v, q)
    pays = {}
    for r in enriched.select("Pickup_Borough", "Dropoff_Borough", F.col("driver_total_pay").cast("double").alias("p")).collect():
        if r.p is not None:
            pays.setdefault((r.Pickup_Borough, r.Dropoff_Borough), []).append(r.p)
    for r in estimates.approx_route_pay_quantiles(enriched).collect():
        vals = pays[(r.Pickup_Borough, r.Dropoff_Borough)]
        assert r.n == len(vals) and _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_sample_size_and_membership(enriched):
    n = enriched.count()
    sample = estimates.trip_sample(enriched, 0.01)
    k = sample.count()
    f = 0.01
    assert abs(k - f * n) <= 4 * math.sqrt(f * n * (1 - f)) + 1
    assert sample.subtract(enriched).count() == 0
    assert sample.columns == enriched.columns
    assert sorted(map(str, sample.collect())) == sorted(map(str, estimates.trip_sample(enriched, 0.01).collect()))


def test_scaled_borough_counts(enriched):
    exact = {r.Pickup_Borough: r["count"] for r in enriched.groupBy("Pickup_Borough").count().collect()}
    est = {r.Pickup_Borough: r.est_trips for r in estimates.approx_trip_count_by_borough(enriched).collect()}
    for borough, n in exact.items():
        if n >= 1000:
            assert borough in est
        if n >= 10000:
            assert abs(est[borough] - n) <= 0.2 * n


def test_line_fit_matches_sql(spark):
    folder = data_dir("sf0.01")
    got = {r.business: r for r in jobs.pay_per_mile_fit(spark, folder).collect()}
    want = duck(folder).execute(sql_statement("pay_per_mile_fit")).df()
    assert len(got) == len(want)
    for _, w in want.iterrows():
        g = got[None if w.business is None or w.business != w.business else w.business]
        assert g.n == w.n
        for name in ("slope", "intercept", "r2"):
            a, b = getattr(g, name), w[name]
            if a is None or b is None or b != b:
                assert a is None and (b is None or b != b)
            else:
                assert a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_line_fit_degenerate_groups(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 3.0), ("a", 2.0, 5.0), ("a", 3.0, 7.0), ("b", 2.0, 1.0), ("b", 2.0, 4.0), ("c", 1.0, 2.0)],
        "business string, trip_length double, driver_total_pay double",
    )
    rows = {r.business: r for r in estimates.pay_per_mile_fit(df).collect()}
    assert rows["a"].slope == pytest.approx(2.0) and rows["a"].intercept == pytest.approx(1.0)
    assert rows["a"].r2 == pytest.approx(1.0)
    assert rows["b"].slope is None and rows["c"].slope is None and rows["c"].n == 1


def test_models_beat_the_mean_on_held_out_trips(spark):
    # Made-up trips: waits depend on the zone and hour, pay on length and ride time.
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        zone = str(rnd.randint(1, 20))
        hour = str(rnd.randint(0, 23))
        length = rnd.uniform(0.5, 20)
        seconds = length * 150 + rnd.uniform(0, 300)
        wait = 60 + 20 * int(zone) + (200 if int(hour) in (7, 8, 17, 18) else 0) + rnd.gauss(0, 15)
        pay = 3 + 1.8 * length + 0.004 * seconds + rnd.gauss(0, 1)
        rows.append(("Uber" if i % 3 else "Lyft", zone, str(rnd.randint(1, 20)), length, wait,
                     str(int(seconds)), "morning", hour, pay, 1))
    e = spark.createDataFrame(
        rows,
        "business string, pickup_location string, dropoff_location string, trip_length double, "
        "request_to_pickup double, total_ride_time string, time_of_day string, hour_of_day string, "
        "driver_total_pay double, month int",
    )
    for scored in (models.wait_time_model(e), models.driver_pay_model(e)):
        m = models.model_metrics(scored).first()
        assert 500 < m.rows < 1200
        assert m.rmse < 0.3 * m.baseline_rmse
