"""Driver jobs: read the log of trips with their drivers and run one report on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import driver_habits, drivers, earnings
from ridelens.sources.tables import driver_trips, zone_lookup


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.driver_shifts(driver_trips(spark, data_dir))


def zone_idle_drop_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.zone_idle_drop_rate(driver_trips(spark, data_dir), zone_lookup(spark, data_dir))


def driver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_habits.driver_retention(driver_trips(spark, data_dir))


def shared_driver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_habits.shared_driver_accounts(driver_trips(spark, data_dir))


def frequent_zone_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_habits.frequent_zone_chains(driver_trips(spark, data_dir), zone_lookup(spark, data_dir))


def earnings_after_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.earnings_after_dropoff(driver_trips(spark, data_dir), zone_lookup(spark, data_dir))
