"""Splitting CSV files over tasks, and jobs on a file system other than the default one."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from ridelens.jobs import drivers, reports, streams
from ridelens.plans import reports as plans
from ridelens.plans.enrich import enrich_trips
from ridelens.sources.csv import csv_roundtrip, read_csv_text, write_csv
from ridelens.sources.loading import incremental_trip_load, load_trip_files, loaded_files, read_trip_files
from ridelens.sources.storage import finished_folders, path_exists, remove_run_folder
from ridelens.sources.tables import TRIP_COLUMNS, trip_records, zone_lookup
from tests.conftest import data_dir


def raw_trips(spark, rows: int, name: str = "Uber"):
    """Trips made up for the test."""
    fixed = {c: F.lit("1") for c in TRIP_COLUMNS} | {"business": F.lit(name), "received_at": F.lit(datetime.datetime(2023, 1, 5))}
    fixed |= {"trip_length": F.col("id").cast("string"), "source_file": F.lit("a.csv"), "date": F.when(F.col("id") % 10 == 0, F.lit("oops")).otherwise("1672531200")}
    return spark.range(rows).select(*[fixed[c].alias(c) for c in TRIP_COLUMNS])


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_file_with_one_row_per_line_is_read_by_many_tasks(spark, scratch_dir, small_splits):
    write_csv(raw_trips(spark, 3000), f"{scratch_dir}/raw", single_file=True)
    whole, split = (read_trip_files(spark, f"{scratch_dir}/raw", breaks) for breaks in (True, False))
    assert whole.rdd.getNumPartitions() > 5 and split.rdd.getNumPartitions() > 5
    assert split.exceptAll(whole).isEmpty() and split.count() == whole.count() == 3000
    for breaks in (True, False):
        out = f"{scratch_dir}/{breaks}"
        table = load_trip_files(spark, f"{scratch_dir}/raw", f"{out}/table", f"{out}/bad", line_breaks=breaks)
        assert (table.count(), spark.read.parquet(f"{out}/bad").count()) == (2700, 300)
    loaded = incremental_trip_load(spark, f"{scratch_dir}/raw", *(f"{scratch_dir}/{n}" for n in ("t", "q", "c")), line_breaks=False)
    assert loaded.count() == 2700


def test_values_with_line_breaks_need_whole_files(spark, scratch_dir, small_splits):
    write_csv(raw_trips(spark, 400, "Ub\ner, \"x\""), f"{scratch_dir}/raw", single_file=True)
    assert {r["business"] for r in read_trip_files(spark, f"{scratch_dir}/raw").select("business").collect()} == {"Ub\ner, \"x\""}


def test_files_with_and_without_line_breaks_are_read_together(spark, scratch_dir, small_splits):
    names = ["Ub\ner, \"x\"", "a, \"b\"", "Uber", "c\rd"]
    for name in names:
        write_csv(raw_trips(spark, 400, name), f"{scratch_dir}/raw", mode="append")
    read = read_trip_files(spark, f"{scratch_dir}/raw").groupBy("business").count().collect()
    whole = read_csv_text(spark, f"{scratch_dir}/raw", multi_line=True).groupBy("business").count().collect()
    assert sorted(read) == sorted(whole) and {r["business"] for r in read} >= set(names[:3])


def test_only_folders_of_this_run_are_removed(spark, scratch_dir):
    with pytest.raises(ValueError):
        remove_run_folder(spark, scratch_dir)
    assert os.path.isdir(scratch_dir)


@pytest.fixture()
def store(spark, scratch_dir):
    """A folder behind a mount table, so that its paths mean nothing to the default file system."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.trips.link./bucket", f"file://{scratch_dir}")
    return "viewfs://trips/bucket"


def test_jobs_read_and_write_another_file_system(spark, store, scratch_dir):
    folder = data_dir("sf0.001")
    for name, table in (("trip_records", trip_records(spark, folder)), ("zone_lookup", zone_lookup(spark, folder))):
        table.write.parquet(f"{store}/data/{name}.parquet")
    for name in ("driver_trips", "trip_feed"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{store}/data/{name}.parquet")
    for job in (reports.monthly_profit, drivers.zone_idle_drop_rate, streams.stream_load_trip_feed):
        assert sorted(map(str, job(spark, f"{store}/data").collect())) == sorted(map(str, job(spark, folder).collect()))

    zones = zone_lookup(spark, folder)
    assert csv_roundtrip(spark, zones, f"{store}/zones", single_file=True).exceptAll(zones).isEmpty()
    write_csv(raw_trips(spark, 50), f"{store}/landing/one")
    args = f"{store}/landing/*", f"{store}/table", f"{store}/quarantine", f"{store}/checkpoint"
    for _ in range(2):
        assert incremental_trip_load(spark, *args).count() == 45
    assert [r["source_file"] for r in loaded_files(spark, f"{store}/table").collect()] == ["a.csv"]
    assert path_exists(spark, f"{store}/table") and not path_exists(spark, f"{store}/nothing")
    assert len(finished_folders(spark, f"{store}/data/*")) == 4
    assert os.path.isdir(os.path.join(scratch_dir, "table"))


DATED = [
    "monthly_trip_counts", "monthly_profit", "monthly_driver_pay", "monthly_business_summary", "year_month_trip_counts", "closed_month_restatement",
    "top_pickup_boroughs", "daily_wait_all_months", "zone_flow_balance", "operator_share_by_zone", "route_wait_outliers",
]


@pytest.mark.parametrize("name", DATED)
def test_a_far_off_date_text_stops_no_report(spark, name):
    trips = raw_trips(spark, 30).withColumn("date", F.when(F.col("trip_length") < 3, "20230101000000").otherwise(F.col("date")))
    zones = spark.createDataFrame([("1", "Queens", "A", "Boro Zone")], "LocationID string, Borough string, Zone string, service_zone string")
    getattr(plans, name)(enrich_trips(trips, zones)).write.format("noop").mode("overwrite").save()
