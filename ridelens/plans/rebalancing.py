"""Sending drivers back from the zones where they pile up to those they left, with the least driving.

Spark sums each day's surplus of every zone and pairs zones that have drivers to spare with zones that lack
some. Days are independent of each other and are solved in parallel. One day has at most a row for each pair of
zones, however many trips it had.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.plans.travel import timed_trips, zone_travel_times
from ridelens.sources.storage import work_root


def cheapest_shipment(cost: np.ndarray, spare: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """How many to send from each row to each column so that all spare ones reach all missing ones at the least cost.

    Each step sends as many as it can along the cheapest way from a row to a column that still lacks some. A way may
    redirect what was sent before. `row_price` and `column_price` keep the cost of every step at 0 or more.
    An infinite cost bars a pair.
    """
    sent = np.zeros(cost.shape, np.int64)
    spare, missing = spare.astype(np.int64), missing.astype(np.int64)
    row_price, column_price = np.zeros(len(spare)), np.zeros(len(missing))
    for start in range(len(spare)):
        while spare[start] > 0:
            to_row, row_from = np.full(len(spare), np.inf), np.full(len(spare), -1)
            to_column, column_from = np.full(len(missing), np.inf), np.full(len(missing), -1)
            closed = np.zeros(len(missing), bool)
            to_row[start], rows, reached = 0.0, np.array([start]), 0.0
            while True:
                if len(rows):
                    ways = reached + np.maximum(cost[rows] - row_price[rows, None] - column_price, 0)
                    best = ways.argmin(axis=0)
                    length = ways[best, np.arange(len(missing))]
                    shorter = ~closed & (length < to_column)
                    to_column[shorter], column_from[shorter] = length[shorter], rows[best[shorter]]
                column = int(np.where(closed, np.inf, to_column).argmin())
                reached = to_column[column]
                if closed[column] or not np.isfinite(reached):
                    raise ValueError("the spare ones cannot reach all that are missing")
                closed[column] = True
                if missing[column] > 0:
                    break
                rows = np.flatnonzero((sent[:, column] > 0) & np.isinf(to_row))
                to_row[rows], row_from[rows] = reached, column
            seen = np.isfinite(to_row)
            row_price[seen] += reached - to_row[seen]
            column_price[closed] -= reached - to_column[closed]

            way, taken_back, end = [], [], column
            while True:
                row = column_from[end]
                way.append((row, end))
                if row == start:
                    break
                end = row_from[row]
                taken_back.append((row, end))
            amount = min([spare[start], missing[column], *(sent[pair] for pair in taken_back)])
            for pair in way:
                sent[pair] += amount
            for pair in taken_back:
                sent[pair] -= amount
            spare[start] -= amount
            missing[column] -= amount
    return sent


def _plan_day(pairs: pa.Table) -> pa.Table:
    """One day's plan, from a row for each pair of a zone with drivers to spare and one that lacks some."""
    pairs = pairs.combine_chunks()
    ends, amounts = [], []
    for place, amount in (("from_id", "spare"), ("to_id", "missing")):
        number = pairs[place].combine_chunks().dictionary_encode().indices.to_numpy()
        of_place = np.zeros(number.max() + 1, np.int64)
        of_place[number] = pairs[amount].to_numpy()
        ends.append(number)
        amounts.append(of_place)
    cost = np.full([len(a) for a in amounts], np.inf)
    cost[ends[0], ends[1]] = pairs["seconds"].to_numpy()
    sent = cheapest_shipment(cost, *amounts)[ends[0], ends[1]]
    used = np.flatnonzero(sent)
    plan = pairs.select(["date", "from_id", "to_id"]).take(used)
    return plan.append_column("drivers", pa.array(sent[used])).append_column("seconds", pairs["seconds"].take(used))


def driver_rebalancing_plan(e: DataFrame) -> DataFrame:
    """For each day, how many drivers to send between which zones so that each zone has as many as it began with.

    `e` are enriched trips. Each one with a date and a ride time takes a driver from its pickup to its dropoff zone.
    `seconds` is the ride time of the fastest route; their sum over all drivers sent is the least possible.
    """
    work_root(e.sparkSession)
    trips = timed_trips(e.where("date IS NOT NULL"), "date")
    move = F.explode(F.array(F.struct(F.col("pickup_location").alias("zone"), F.lit(-1).alias("n")), F.struct(F.col("dropoff_location").alias("zone"), F.lit(1).alias("n"))))
    surplus = trips.select("date", move.alias("move")).groupBy("date", "move.zone").agg(F.sum("move.n").alias("n")).where("n <> 0").checkpoint()
    times = zone_travel_times(e).select("from_id", "to_id", F.col("fastest_seconds").alias("seconds"))
    times = F.broadcast(times) if fits_broadcast(times) else times
    spare = surplus.where("n > 0").select("date", F.col("zone").alias("from_id"), F.col("n").alias("spare"))
    missing = surplus.where("n < 0").select("date", F.col("zone").alias("to_id"), (-F.col("n")).alias("missing"))
    pairs = spare.join(times, "from_id").join(missing, ["date", "to_id"])
    return pairs.groupBy("date").applyInArrow(_plan_day, "date date, from_id string, to_id string, drivers bigint, seconds double")
