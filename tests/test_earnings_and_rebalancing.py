"""Earnings after a dropoff, plans for sending drivers back, and busy spells, against plain computations."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from ridelens.jobs import drivers as driver_jobs
from ridelens.jobs import reports as report_jobs
from ridelens.jobs import streams as stream_jobs
from ridelens.plans.earnings import earnings_after_dropoff
from ridelens.plans.rebalancing import cheapest_shipment, driver_rebalancing_plan
from ridelens.plans.statements import sql_statement
from ridelens.sources.tables import FEED_SCHEMA
from ridelens.streaming.feed import FeedStore, read_feed
from ridelens.streaming.jobs import zone_busy_spells
from tests.conftest import assert_same_rows, data_dir, duck
from tests.test_driver_habits import SCHEMA, made_up_trips

UTC = datetime.timezone.utc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_earnings_match_sql(spark, scale):
    actual = driver_jobs.earnings_after_dropoff(spark, data_dir(scale)).toPandas()
    assert len(actual)
    assert_same_rows(actual, duck(data_dir(scale)).execute(sql_statement("earnings_after_dropoff")).df(), rel=1e-9)


def test_earnings_match_a_look_at_every_pair_of_trips(spark):
    rng = random.Random(5)
    rows = [(*r[:6], rng.choice([None, 12.34, 0.1, -3.5, 7.0])) for r in made_up_trips(8, 200, 60)]
    window = datetime.timedelta(hours=2)
    later = defaultdict(list)
    for trip, driver, _, place, _, end, _ in rows:
        after = [r for r in rows if driver is not None and r[1] == driver and r[0] != trip and end and r[4] and end <= r[4] < end + window]
        if after and place in list("1234"):
            later[place].append((sum(r[6] or 0 for r in after), (min(r[4] for r in after) - end).total_seconds()))
    zones = spark.createDataFrame([(z, "B", f"Zone {z}") for z in "1234"], "LocationID string, Borough string, Zone string")
    got = {r["LocationID"]: tuple(r)[3:] for r in earnings_after_dropoff(spark.createDataFrame(rows, SCHEMA), zones).collect()}
    assert got == {z: (len(v), pytest.approx(np.mean([p for p, _ in v])), pytest.approx(np.mean([s for _, s in v]))) for z, v in later.items()}
    assert len(got) == 4 and any(r[4] and r[5] and r[5] <= r[4] for r in rows)


def least_cost(cost, spare, missing) -> float:
    """The least cost over every way to match single drivers with single places."""
    drivers = [i for i, n in enumerate(spare) for _ in range(n)]
    places = [j for j, n in enumerate(missing) for _ in range(n)]
    return min(sum(cost[i][j] for i, j in zip(drivers, order)) for order in set(permutations(places)))


def test_shipments_cost_no_more_than_any_other(spark):
    rng = np.random.default_rng(2)
    for _ in range(60):
        total, rows, columns = int(rng.integers(1, 7)), int(rng.integers(1, 5)), int(rng.integers(1, 5))
        spare, missing = rng.multinomial(total, np.ones(rows) / rows), rng.multinomial(total, np.ones(columns) / columns)
        cost = rng.integers(0, 12, (rows, columns)).astype(float)
        sent = cheapest_shipment(cost, spare, missing)
        assert (sent >= 0).all() and (sent.sum(1) == spare).all() and (sent.sum(0) == missing).all()
        assert (sent * cost).sum() == least_cost(cost, spare, missing)
    apart = np.array([[1.0, np.inf], [np.inf, 1.0]])
    assert cheapest_shipment(apart, np.array([2, 3]), np.array([2, 3])).tolist() == [[2, 0], [0, 3]]
    with pytest.raises(ValueError):
        cheapest_shipment(apart, np.array([3, 2]), np.array([2, 3]))


def check_plan(plan, trips) -> None:
    """Every day's surplus leaves the zones that have one and reaches those that lack drivers."""
    surplus, moved = defaultdict(int), defaultdict(int)
    for date, start, end in trips:
        surplus[date, start] -= 1
        surplus[date, end] += 1
    for r in plan:
        assert r["drivers"] > 0 and surplus[r["date"], r["from_id"]] > 0 > surplus[r["date"], r["to_id"]]
        moved[r["date"], r["from_id"]] += r["drivers"]
        moved[r["date"], r["to_id"]] -= r["drivers"]
    assert dict(moved) == {k: n for k, n in surplus.items() if n}


def test_plan_balances_each_day(spark):
    schema = "date date, pickup_location string, dropoff_location string, total_ride_time string"
    day = datetime.date(2023, 5, 1)
    # One day, no date, no ride time, and two zones that no trip joins with the others.
    rows = [(day, "1", "2", "60"), (day, "1", "2", "60"), (day, "2", "3", "60"), (None, "3", "1", "90"), (day, "1", "3", "0"), (day, "8", "9", "10"), (day, "4", "4", "5")]
    trips = spark.createDataFrame(rows, schema)
    got = {tuple(r) for r in driver_rebalancing_plan(trips).collect()}
    assert got == {(day, "2", "1", 1, 60.0), (day, "3", "1", 1, 90.0), (day, "9", "8", 1, 10.0)}
    assert driver_rebalancing_plan(trips.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_plan_of_real_tables(spark, scale):
    folder = data_dir(scale)
    plan = report_jobs.driver_rebalancing_plan(spark, folder).collect()
    trips = report_jobs.enriched(spark, folder).where("date IS NOT NULL AND try_cast(total_ride_time AS double) > 0 AND pickup_location <> dropoff_location")
    assert plan
    check_plan(plan, [tuple(r) for r in trips.select("date", "pickup_location", "dropoff_location").collect()])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_busy_spells_match_sql(spark, scale):
    actual = stream_jobs.stream_zone_busy_spells(spark, data_dir(scale)).toPandas()
    assert (actual["trip_count"] > 1).any()
    assert_same_rows(actual, duck(data_dir(scale)).execute(sql_statement("stream_zone_busy_spells")).df())


def test_event_of_a_later_batch_joins_two_spells(spark, scratch_dir):
    start = datetime.datetime(2023, 5, 1, 12, tzinfo=UTC)
    zones = spark.createDataFrame([("1", "B", "One", "s")], "LocationID string, Borough string, Zone string, service_zone string")
    minute = lambda n: start + datetime.timedelta(minutes=n)

    def deliver(events) -> list[tuple]:
        rows = [{"event_id": i, "pickup_location": "1", "event_time": minute(at), "received_at": minute(seen)} for i, at, seen in events]
        spark.createDataFrame([tuple(r.get(f) for f in FEED_SCHEMA.fieldNames()) for r in rows], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = zone_busy_spells(spark, read_feed(spark, landing), zones, FeedStore(os.path.join(scratch_dir, "store"))).collect()
        return sorted((r["spell_start"].timestamp(), r["spell_end"].timestamp(), r["trip_count"]) for r in got)

    landing = os.path.join(scratch_dir, "feed")
    spell = lambda a, b, n: (minute(a).timestamp(), minute(b).timestamp(), n)
    # A pause of exactly 30 minutes ends a spell.
    assert deliver([(1, 0, 1), (2, 29, 30), (3, 59, 60), (4, 70, 71)]) == [spell(0, 29, 2), spell(59, 70, 2)]
    assert deliver([(5, 40, 80), (1, 0, 90), (6, 45, 600)]) == [spell(0, 70, 5)]
