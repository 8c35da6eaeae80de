"""Data-quality, loading and export jobs on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.jobs.reports import enriched
from ridelens.plans import exports, quality, reports
from ridelens.sources.csv import csv_roundtrip
from ridelens.sources.storage import new_run_folder
from ridelens.sources.tables import trip_records, zone_lookup


def invalid_measure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_measure_rows(trip_records(spark, data_dir))


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_trips(trip_records(spark, data_dir), zone_lookup(spark, data_dir))


def unknown_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_location_keys(trip_records(spark, data_dir), zone_lookup(spark, data_dir))


def dedup_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_trip_records(trip_records(spark, data_dir))


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_trip_rows(trip_records(spark, data_dir))


def report_counts_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.report_counts_check(trip_records(spark, data_dir), zone_lookup(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone lookup as CSV with a header to a new folder and read it back as text."""
    folder = new_run_folder(spark, "zone_csv")
    # The zone file is small; reading it whole keeps any line break inside a name.
    return csv_roundtrip(spark, zone_lookup(spark, data_dir), f"{folder}/zones", multi_line=True)


def csv_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly trip counts as one CSV file, read them back with `count` as a whole number."""
    folder = new_run_folder(spark, "monthly_counts_csv")
    back = csv_roundtrip(spark, reports.monthly_trip_counts(enriched(spark, data_dir)), f"{folder}/trip_counts",
                         single_file=True, multi_line=True)
    return back.select("business", back["count"].cast("bigint").alias("count"))


def monthly_report_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """The monthly CSV exports, in `output_dir` or else a new folder of this run."""
    return exports.monthly_report_exports(enriched(spark, data_dir), output_dir or new_run_folder(spark, "monthly_exports"), mode)


def trip_report_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """All reports and exports, in `output_dir` or else a new folder of this run."""
    folder = output_dir or new_run_folder(spark, "trip_report_batch")
    return exports.trip_report_batch(spark, trip_records(spark, data_dir), zone_lookup(spark, data_dir), folder, mode)
