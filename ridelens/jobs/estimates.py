"""Estimate, sampling and model jobs on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs.reports import enriched
from ridelens.plans import demand, estimates, models
from ridelens.sources.tables import zone_lookup


def approx_distinct_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_routes_per_month(enriched(spark, data_dir))


def approx_distinct_dropoffs_per_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_dropoffs_per_pickup(enriched(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_wait_quantiles(enriched(spark, data_dir))


def approx_route_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_route_pay_quantiles(enriched(spark, data_dir))


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.trip_sample(enriched(spark, data_dir))


def approx_trip_count_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_trip_count_by_borough(enriched(spark, data_dir))


def pay_per_mile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.pay_per_mile_fit(enriched(spark, data_dir))


def wait_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.wait_time_model(enriched(spark, data_dir))


def driver_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.driver_pay_model(enriched(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.zone_demand_forecast(enriched(spark, data_dir), zone_lookup(spark, data_dir))
