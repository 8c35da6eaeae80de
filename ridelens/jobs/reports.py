"""Report jobs: read a data folder, enrich the trips, run one report.

Each job takes a session and the folder holding `trip_records.parquet` and
`zone_lookup.parquet`, and returns the report as a lazy DataFrame. Nothing
runs until the caller acts on the result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import monthly_figures, rebalancing, reports, travel
from ridelens.plans.enrich import enrich_trips
from ridelens.sources.storage import file_version, job_folder
from ridelens.sources.tables import table_path, trip_records, zone_lookup


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips of a data folder."""
    return enrich_trips(trip_records(spark, data_dir), zone_lookup(spark, data_dir))


def enrich_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir)


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_count(enriched(spark, data_dir))


def monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trip_counts(enriched(spark, data_dir))


def monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_profit(enriched(spark, data_dir))


def monthly_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_driver_pay(enriched(spark, data_dir))


def monthly_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_business_summary(enriched(spark, data_dir))


def year_month_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_month_trip_counts(enriched(spark, data_dir))


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_boroughs(enriched(spark, data_dir))


def top_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dropoff_boroughs(enriched(spark, data_dir))


def top_pickup_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_pickup_zones_per_month(enriched(spark, data_dir))


def top_dropoff_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_dropoff_zones_per_month(enriched(spark, data_dir))


def top_borough_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_borough_routes(enriched(spark, data_dir))


def top_borough_routes_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_borough_routes_by_business(enriched(spark, data_dir))


def top_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zone_routes(enriched(spark, data_dir))


def top_zone_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_zone_routes_per_month(enriched(spark, data_dir))


def business_route_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.business_route_pivot(enriched(spark, data_dir))


def borough_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.borough_route_matrix(enriched(spark, data_dir))


def avg_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_pay_by_time_of_day(enriched(spark, data_dir))


def avg_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_length_by_time_of_day(enriched(spark, data_dir))


def earning_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earning_per_mile(enriched(spark, data_dir))


def earning_per_mile_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earning_per_mile_by_business(enriched(spark, data_dir))


def daily_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_wait(enriched(spark, data_dir))


def daily_wait_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_wait_all_months(enriched(spark, data_dir))


def wait_by_borough_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.wait_by_borough_time(enriched(spark, data_dir))


def pay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pay_by_hour(enriched(spark, data_dir))


def low_volume_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.low_volume_slots(enriched(spark, data_dir))


def slot_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slot_trip_counts(enriched(spark, data_dir))


def slot_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slot_trip_matrix(enriched(spark, data_dir))


def trips_between(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_between(enriched(spark, data_dir))


def trips_between_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_between_count(enriched(spark, data_dir))


def trips_between_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trips_between(enriched(spark, data_dir), limit=10)


def pickup_zone_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pickup_zone_share(enriched(spark, data_dir))


def loss_trips_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loss_trips_by_route(enriched(spark, data_dir))


def same_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.same_zone_trips(enriched(spark, data_dir))


def service_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.service_zone_flows(enriched(spark, data_dir))


def route_wait_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_wait_outliers(enriched(spark, data_dir))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zone_flow_balance(enriched(spark, data_dir))


def operator_share_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.operator_share_by_zone(enriched(spark, data_dir))


def closed_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.closed_month_restatement(enriched(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return travel.zone_travel_times(enriched(spark, data_dir))


def driver_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalancing.driver_rebalancing_plan(enriched(spark, data_dir))


def monthly_figures_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly figures of this data folder, after counting the files that arrived since the last run.

    The figures lie in the session's shared working folder. A single trip file that was replaced starts them anew.
    """
    path = table_path(data_dir, "trip_records")
    tag = hashlib.sha1(f"{path} {file_version(spark, path)}".encode()).hexdigest()[:12]
    folder = job_folder(spark, "monthly_figures", tag)
    return monthly_figures.refresh_monthly_figures(trip_records(spark, data_dir), zone_lookup(spark, data_dir), folder)
