"""A hand-written trip set small enough to check by hand.

Six zones and nine trips, made up for the tests. They hold the awkward
cases: a NULL zone name, the literal texts `NA` and `N/A`, an unknown key
(`99`), a NULL key, bad number text (`oops`), an empty wait, a fractional
epoch, a trip on 2024-01-01 (so January spans two years), a third business
outside the pivot list, parallel edges, a self-loop, a sink and an isolated
zone (`6`).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.tables import TRIP_COLUMNS, ZONE_COLUMNS

ZONES = [
    ("1", "Brooklyn", "Alder", "Boro Zone"),
    ("2", "Brooklyn", "Birch", "Boro Zone"),
    ("3", "Staten Island", "Cedar", "Boro Zone"),
    ("4", "Unknown", "NA", "N/A"),
    ("5", "Queens", None, "Airports"),
    ("6", "EWR", "Elm", "EWR"),
]

# business, pickup, dropoff, date, time_of_day, trip_length, request_to_pickup, driver_total_pay, rideshare_profit
TRIPS = [
    ("Uber", "1", "2", "1672531200", "morning", "2.0", "100", "10.00", "2.00"),
    ("Lyft", "1", "2", "1672531200", "morning", "8.0", "300", "20.00", "-1.00"),
    ("Uber", "1", "3", "1672617600", "evening", "10.0", "400", "30.00", "5.00"),
    ("Uber", "2", "1", "1672617600", "evening", "5.0", "", "oops", "1.50"),
    ("Uber", "2", "2", "1675209600", "night", "0.0", "60", "5.00", "0.50"),
    ("Other", "3", "4", "1696118400", "afternoon", "4.0", "120", "12.00", "3.00"),
    ("Uber", "5", "1", "1704067200.0", "afternoon", "6.0", "90", "18.00", "4.00"),
    ("Uber", "1", "99", "1672531200", "morning", "1.0", "10", "7.00", "1.00"),
    ("Lyft", None, "2", "1672531200", "morning", "1.0", "10", "7.00", "1.00"),
]

RECEIVED = datetime.datetime(2024, 2, 1, 12, 0, 0)


def zones(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ZONES, ", ".join(f"{c} string" for c in ZONE_COLUMNS))


def trip_rows() -> list[tuple]:
    rows = []
    for i, (bus, pu, do, date, tod, length, wait, pay, profit) in enumerate(TRIPS):
        values = {
            "business": bus,
            "pickup_location": pu,
            "dropoff_location": do,
            "trip_length": length,
            "request_to_pickup": wait,
            "total_ride_time": "600",
            "on_scene_to_pickup": "30",
            "on_scene_to_dropoff": "630",
            "time_of_day": tod,
            "date": date,
            "hour_of_day": str(8 + i),
            "passenger_fare": "25.00",
            "driver_total_pay": pay,
            "rideshare_profit": profit,
            "received_at": RECEIVED,
            "source_file": f"trips_{i % 3}.csv",
        }
        rows.append(tuple(values[c] for c in TRIP_COLUMNS))
    return rows


def trips(spark: SparkSession) -> DataFrame:
    schema = ", ".join(
        f"{c} {'timestamp' if c == 'received_at' else 'string'}" for c in TRIP_COLUMNS
    )
    return spark.createDataFrame(trip_rows(), schema)
