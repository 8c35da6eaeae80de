"""Retention, shared accounts and zone chains, against plain computations on trips made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from itertools import combinations

import pytest

from ridelens.jobs import drivers as jobs
from ridelens.plans.driver_habits import frequent_zone_chains, shared_driver_accounts, shift_stops
from ridelens.plans.drivers import driver_shifts
from ridelens.plans.statements import sql_statement
from tests.conftest import assert_same_rows, data_dir, duck

UTC = datetime.timezone.utc
START = datetime.datetime(2023, 3, 1, 20, tzinfo=UTC)
SCHEMA = "trip_id bigint, driver_id bigint, pickup_location string, dropoff_location string, pickup_time timestamp, dropoff_time timestamp, driver_total_pay double"


def made_up_trips(seed: int, rows: int, hours: int) -> list[tuple]:
    draw = random.Random(seed)
    out = []
    for trip in range(rows):
        begin = START + datetime.timedelta(minutes=10 * draw.randrange(6 * hours))
        end = begin + datetime.timedelta(minutes=draw.choice([0, 10, 20, 30, 60, -30, 1500]))
        ends = draw.choice("1234"), draw.choice(["1", "2", "3", "4", "07", None])
        out.append((trip, draw.choice([1, 1, 2, 3, 4, 5, None]), *ends, begin if draw.random() > 0.03 else None, end if draw.random() > 0.03 else None, 1.0))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retention_matches_sql(spark, scale):
    actual = jobs.driver_retention(spark, data_dir(scale)).toPandas()
    assert_same_rows(actual, duck(data_dir(scale)).execute(sql_statement("driver_retention")).df())


def test_shared_accounts_match_a_look_at_every_moment(spark):
    rows = made_up_trips(1, 160, 120)
    by_driver = defaultdict(list)
    for trip, driver, _, _, begin, end, _ in rows:
        if driver is not None and begin and end and end > begin:
            by_driver[driver].append((begin, end))
    want = {}
    for driver, trips in by_driver.items():
        met = {i for (i, a), (j, b) in combinations(enumerate(trips), 2) if a[0] < b[1] and b[0] < a[1] for i in (i, j)}
        moments = sorted({t for trip in trips for t in trip})
        levels = [(sum(a <= t < b for a, b in trips), (u - t).total_seconds()) for t, u in zip(moments, moments[1:])]
        if met:
            want[driver] = (len(trips), len(met), max(n for n, _ in levels), sum(s for n, s in levels if n > 1))
    got = shared_driver_accounts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["driver_id"]: tuple(r)[1:] for r in got} == want and len(want) > 3


def test_chains_match_a_search_through_all_shifts(spark):
    trips = spark.createDataFrame(made_up_trips(4, 130, 900), SCHEMA)
    zones = spark.createDataFrame([(str(i),) for i in range(1, 5)], "LocationID string")
    gap = datetime.timedelta(hours=6)
    shifts = {(r["driver_id"], r["shift_start"]): r["stops"] for r in shift_stops(trips, zones, gap).collect()}
    assert set(shifts) == {(r["driver_id"], r["shift_start"]) for r in driver_shifts(trips, gap).collect()}
    assert all(a != b for stops in shifts.values() for a, b in zip(stops, stops[1:]))
    counts = defaultdict(int)
    for stops in shifts.values():
        for chain in {c for n in range(2, len(stops) + 1) for c in combinations(stops, n)}:
            counts[chain] += 1
    least = max(3, -(-len(shifts) // 25))
    want = {(" to ".join(c), len(c), n, n / len(shifts)) for c, n in counts.items() if n >= least}
    assert {tuple(r) for r in frequent_zone_chains(trips, zones, 3, 25, gap).collect()} == want and len(want) > 5
    assert frequent_zone_chains(trips.limit(0), zones).count() == 0
