"""Readers for the trip tables of a data folder.

A data folder holds one Parquet table per name: `trip_records.parquet` (raw
trips, every trip field text), `zone_lookup.parquet` (the zone dimension),
`trip_feed.parquet` (typed trip events) and `driver_trips.parquet` (typed trips
with their drivers). Only the columns a job selects are
read: Parquet scans prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIP_COLUMNS = (
    "business",
    "pickup_location",
    "dropoff_location",
    "trip_length",
    "request_to_pickup",
    "total_ride_time",
    "on_scene_to_pickup",
    "on_scene_to_dropoff",
    "time_of_day",
    "date",
    "hour_of_day",
    "passenger_fare",
    "driver_total_pay",
    "rideshare_profit",
    "received_at",
    "source_file",
)

DRIVER_TRIP_COLUMNS = (
    "trip_id",
    "driver_id",
    "pickup_location",
    "dropoff_location",
    "pickup_time",
    "dropoff_time",
    "driver_total_pay",
)

ZONE_COLUMNS = ("LocationID", "Borough", "Zone", "service_zone")
ZONE_ATTRS = ("Borough", "Zone", "service_zone")

# Declared schema of the typed trip feed; streams never infer a schema.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("business", T.StringType()),
        T.StructField("pickup_location", T.StringType()),
        T.StructField("dropoff_location", T.StringType()),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("trip_length", T.DoubleType()),
        T.StructField("request_to_pickup", T.DoubleType()),
        T.StructField("driver_total_pay", T.DoubleType()),
        T.StructField("rideshare_profit", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips: one row per delivered CSV row, all trip fields text."""
    return read_table(spark, data_dir, "trip_records").select(*TRIP_COLUMNS)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, keyed by `LocationID` text."""
    return read_table(spark, data_dir, "zone_lookup").select(*ZONE_COLUMNS)


def trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip feed as a static table (for batch reads and checks)."""
    return read_table(spark, data_dir, "trip_feed").select(*FEED_SCHEMA.fieldNames())


def driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of known driver accounts, keyed by `trip_id`."""
    return read_table(spark, data_dir, "driver_trips").select(*DRIVER_TRIP_COLUMNS)
