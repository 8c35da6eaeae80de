"""Data-quality views, CSV source and sink, exports and validated loading."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridelens.jobs import quality as jobs
from ridelens.plans import quality
from ridelens.plans.enrich import enrich_trips
from ridelens.plans.statements import sql_statement
from ridelens.sources import loading
from ridelens.sources.csv import read_csv_text, write_csv
from ridelens.sources.tables import trip_records, zone_lookup
from tests import golden
from tests.conftest import assert_same_rows, data_dir, duck

EXACT = [
    "invalid_measure_rows",
    "orphan_trips",
    "unknown_location_keys",
    "dedup_trip_records",
    "late_trip_rows",
    "report_counts_check",
    "csv_scan",
    "csv_sink_roundtrip",
    "monthly_report_exports",
]
ORDERED = {"unknown_location_keys"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_quality_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = duck(folder).execute(sql_statement(name)).df()
    assert_same_rows(actual, expected, ordered=name in ORDERED)


def test_orphans_and_enriched_rows_add_up(spark):
    folder = data_dir("odd")
    trips, zones = trip_records(spark, folder), zone_lookup(spark, folder)
    row = jobs.report_counts_check(spark, folder).first()
    assert row.enriched_trips == row.monthly_total == row.slot_total == row.triplet_total
    assert row.enriched_trips + row.orphan_total == row.raw_total == trips.count()
    assert quality.orphan_trips(trips, zones).count() == row.orphan_total
    assert enrich_trips(trips, zones).count() == row.enriched_trips


def test_golden_quality(spark):
    trips, zones = golden.trips(spark), golden.zones(spark)
    bad = quality.invalid_measure_rows(trips).collect()
    assert [(r.driver_total_pay, list(r.bad_fields)) for r in bad] == [("oops", ["driver_total_pay"])]
    orphans = sorted(((r.pickup_location, r.dropoff_location, r.missing_end)
                      for r in quality.orphan_trips(trips, zones).collect()), key=str)
    assert orphans == [("1", "99", "dropoff"), (None, "2", "pickup")]
    keys = [tuple(r) for r in quality.unknown_location_keys(trips, zones).collect()]
    assert keys == [("99", 0, 1), (None, 1, 0)]
    late = quality.late_trip_rows(trips, max_days=7).collect()
    # Received 2024-02-01 12:00; the trip on 2024-01-01 is 31 days late, the earlier ones more.
    assert sorted(r.delay_days for r in late) == [31, 123, 365, 395, 395, 396, 396, 396, 396]
    doubled = trips.unionByName(trips.limit(2))
    assert quality.dedup_trip_records(doubled).count() == 9


def test_csv_keeps_text_exactly(spark, scratch_dir):
    # Made-up rows with the awkward text cases.
    rows = [("", "1", " padded ", "Zoë"), (None, "2", "a,b", 'say "hi"'), ("NA", None, "N/A", "x\ty")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    assert open(os.path.join(path, files[0]), encoding="utf-8").readline().strip() == "a,b,c,d"
    back = read_csv_text(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with pytest.raises(Exception):
        write_csv(df, path)
    write_csv(df, path, mode="overwrite")


def test_csv_multi_line_values_round_trip(spark, scratch_dir):
    from ridelens.sources.csv import csv_roundtrip

    # Made-up zone names, one with a line break inside.
    rows = [("1", "North\nQuay"), ("2", "Plain")]
    df = spark.createDataFrame(rows, "id string, name string")
    back = csv_roundtrip(spark, df, os.path.join(scratch_dir, "z"), single_file=True, multi_line=True)
    assert sorted(map(tuple, back.collect())) == rows


def _staged_csv(spark, folder, scratch, rows=None):
    path = os.path.join(scratch, "raw")
    write_csv(rows if rows is not None else trip_records(spark, folder), path)
    return loading.read_trip_files(spark, path)


def test_incremental_load_laws(spark, scratch_dir):
    folder = data_dir("sf0.001")
    trips = trip_records(spark, folder)
    files = sorted(r.source_file for r in trips.select("source_file").distinct().collect())
    first = trips.where(F.col("source_file").isin(files[: len(files) // 2]))
    rest = trips.where(~F.col("source_file").isin(files[: len(files) // 2]))
    landing = os.path.join(scratch_dir, "landing")
    args = [os.path.join(scratch_dir, n) for n in ("table", "quarantine", "checkpoint")]

    os.makedirs(landing)
    assert loading.incremental_trip_load(spark, landing, *args).count() == 0
    write_csv(first.repartition(3, "source_file"), landing, mode="append")
    one = loading.incremental_trip_load(spark, landing, *args)
    assert one.count() == loading.validate(first)[0].count()
    # A batch that stopped after writing part of its output, before it completed,
    # is written again in full by the next run.
    loading.validate(rest)[0].limit(5).write.parquet(os.path.join(args[0], "batch_id=1"))
    os.remove(os.path.join(args[0], "batch_id=1", "_SUCCESS"))
    write_csv(rest.repartition(3, "source_file"), landing, mode="append")
    full = loading.incremental_trip_load(spark, landing, *args)
    again = loading.incremental_trip_load(spark, landing, *args)
    expected = duck(folder).execute(sql_statement("incremental_trip_load")).df()
    assert_same_rows(full.toPandas(), expected)
    assert_same_rows(again.toPandas(), expected)
    bad = spark.read.option("recursiveFileLookup", "true").parquet(args[1])
    assert full.count() + bad.count() == trips.count()
    recorded = loading.loaded_files(spark, args[0])
    assert sorted(r.source_file for r in recorded.collect()) == files
    assert recorded.select("batch_id").distinct().count() == 2
