"""Driver shifts, idle drops and the demand forecast, against plain restatements on small data."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from ridelens.jobs.estimates import zone_demand_forecast as forecast_job
from ridelens.plans.demand import zone_demand_forecast
from ridelens.plans.drivers import driver_shifts, zone_idle_drop_rate
from tests.conftest import data_dir

UTC = datetime.timezone.utc
START = datetime.datetime(2023, 3, 1, tzinfo=UTC)
SCHEMA = "trip_id bigint, driver_id bigint, pickup_location string, dropoff_location string, pickup_time timestamp, dropoff_time timestamp, driver_total_pay double"


@pytest.fixture(scope="module")
def log():
    """Trips made up for the test: two drivers, many ties, overlaps, clock faults and missing values."""
    draw = random.Random(5)
    rows = []
    for trip in range(500):
        begin = START + datetime.timedelta(minutes=30 * draw.randrange(48 * 12))
        end = begin + datetime.timedelta(minutes=draw.choice([0, 30, 30, 60, 200, -30, -1500]))
        rows.append((
            trip, draw.choice([1, 1, 1, 2, 3, None]), draw.choice(["1", "2", "3", "07", None]), draw.choice(["1", "2", "3", "9"]),
            begin if draw.random() > 0.03 else None, end if draw.random() > 0.03 else None, draw.choice([1.5, 2.0, None]),
        ))
    draw.shuffle(rows)
    return rows


def test_shifts_match_a_walk_through_each_drivers_trips(spark, log):
    gap = datetime.timedelta(hours=1)
    by_driver = defaultdict(list)
    for _, driver, _, _, begin, end, pay in log:
        if driver is not None and begin and end and end >= begin:
            by_driver[driver].append((begin, end, pay))
    expected = {}
    for driver, trips in by_driver.items():
        latest = shift = None
        for begin, end, pay in sorted(trips, key=lambda t: t[0]):
            if latest is None or begin > latest + gap:
                shift = expected[driver, begin] = [begin, 0, 0.0, None]
            shift[2] += max(0.0, (end - max(begin, latest or begin)).total_seconds())
            latest = max(end, latest or end)
            shift[0], shift[1] = latest, shift[1] + 1
            shift[3] = shift[3] if pay is None else (shift[3] or 0) + pay
    got = driver_shifts(spark.createDataFrame(log, SCHEMA), gap).collect()
    assert len(got) == len(expected) > 20
    for row in got:
        begin = row["shift_start"].astimezone(UTC)
        end, trips, busy, pay = expected[row["driver_id"], begin]
        assert (row["shift_end"].astimezone(UTC), row["trip_count"], row["busy_seconds"], row["pay_sum"]) == (end, trips, busy, pay)
        hours = (end - begin).total_seconds() / 3600
        assert row["pay_per_hour"] == (pytest.approx(pay / hours) if hours and pay is not None else None)


def test_idle_drops_match_a_search_for_each_trip(spark, log):
    zones = {"1": ("A", "North"), "2": ("A", None), "3": ("B", "South")}
    expected = defaultdict(lambda: [0, 0])
    for trip, driver, _, left_at, _, end, _ in log:
        later = [(b, t, place) for t, d, place, _, b, _, _ in log if driver is not None and d == driver and t != trip and b and end and b >= end]
        if later and left_at in zones and (place := min(later, key=lambda x: x[:2])[2]) in zones:
            expected[left_at][0] += 1
            expected[left_at][1] += place != left_at
    lookup = spark.createDataFrame([(k, *v) for k, v in zones.items()], "LocationID string, Borough string, Zone string")
    for small in (True, False):
        got = zone_idle_drop_rate(spark.createDataFrame(log, SCHEMA), lookup, small).collect()
        assert {r["LocationID"]: [r["trip_count"], r["idle_drops"]] for r in got} == dict(expected)
        assert all((r["Borough"], r["Zone"]) == zones[r["LocationID"]] and r["idle_drop_rate"] == r["idle_drops"] / r["trip_count"] for r in got)


def test_forecast_learns_weekdays_and_ignores_later_trips(spark):
    first = datetime.date(2023, 12, 4)
    days = [first - datetime.timedelta(i) for i in range(1, 338)]
    rows = [("1", d) for d in days for _ in range(8 if d.weekday() == 5 else 1)]
    zones = spark.createDataFrame([("1",), ("2",)], "LocationID string")

    def forecast(extra):
        trips = spark.createDataFrame(rows + extra, "pickup_location string, date date")
        return {(r["id"], r["date"]): (r["actual"], r["forecast"]) for r in zone_demand_forecast(trips, zones).collect()}

    plain = forecast([("1", None)])
    assert len(plain) == 56 and all(plain["2", first + datetime.timedelta(i)] == (0, 0.0) for i in range(28))
    assert plain["1", first][1] == pytest.approx(1, rel=0.05) and plain["1", datetime.date(2023, 12, 9)][1] == pytest.approx(8, rel=0.05)
    later = forecast([("1", None)] + [("1", first)] * 40)
    assert later["1", first][0] == 40 and {k: v[1] for k, v in later.items()} == {k: v[1] for k, v in plain.items()}


def test_forecast_is_no_worse_than_the_mean(spark):
    from ridelens.jobs.reports import enriched

    folder = data_dir("sf0.01")
    first, start = datetime.date(2023, 12, 4), datetime.date(2023, 1, 1)
    past = enriched(spark, folder).where(f"date >= '{start}' AND date < '{first}'").groupBy("pickup_location").count().collect()
    means = {r["pickup_location"]: r["count"] / (first - start).days for r in past}
    rows = forecast_job(spark, folder).collect()
    error = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
    plain = sum((means.get(r["id"], 0) - r["actual"]) ** 2 for r in rows)
    assert error <= 1.02 * plain
