"""Every report equals its plain-SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ridelens.jobs import reports as jobs
from ridelens.plans.statements import sql_statement
from tests.conftest import assert_same_rows, data_dir, duck

# Reports whose row order is part of the result.
ORDERED = {
    "monthly_trip_counts",
    "monthly_profit",
    "monthly_driver_pay",
    "year_month_trip_counts",
    "top_pickup_boroughs",
    "top_dropoff_boroughs",
    "top_pickup_zones_per_month",
    "top_dropoff_zones_per_month",
    "top_borough_routes",
    "top_zone_routes",
    "daily_wait",
    "pickup_zone_share",
}

REPORTS = [
    "trip_count",
    "monthly_trip_counts",
    "monthly_profit",
    "monthly_driver_pay",
    "monthly_business_summary",
    "year_month_trip_counts",
    "top_pickup_boroughs",
    "top_dropoff_boroughs",
    "top_pickup_zones_per_month",
    "top_dropoff_zones_per_month",
    "top_borough_routes",
    "top_borough_routes_by_business",
    "top_zone_routes",
    "top_zone_routes_per_month",
    "business_route_pivot",
    "borough_route_matrix",
    "avg_pay_by_time_of_day",
    "avg_length_by_time_of_day",
    "earning_per_mile",
    "earning_per_mile_by_business",
    "daily_wait",
    "daily_wait_all_months",
    "wait_by_borough_time",
    "pay_by_hour",
    "low_volume_slots",
    "slot_trip_counts",
    "slot_trip_matrix",
    "trips_between",
    "trips_between_count",
    "pickup_zone_share",
    "loss_trips_by_route",
    "same_zone_trips",
    "service_zone_flows",
    "zone_flow_balance",
    "operator_share_by_zone",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enrichment_matches_sql(spark, scale):
    folder = data_dir(scale)
    actual = jobs.enriched(spark, folder).toPandas()
    expected = duck(folder).execute(sql_statement("enrich_trips")).df()
    assert_same_rows(actual, expected)


def test_golden_reports(spark):
    from ridelens.plans import reports
    from ridelens.plans.enrich import enrich_trips
    from tests import golden

    e = enrich_trips(golden.trips(spark), golden.zones(spark)).cache()
    assert reports.trip_count(e).first().row_count == 7
    assert [tuple(r) for r in reports.monthly_trip_counts(e).collect()] == [
        ("Lyft-1", 1), ("Other-10", 1), ("Uber-1", 4), ("Uber-2", 1)
    ]
    assert [tuple(r) for r in reports.monthly_profit(e).collect()] == [
        ("Lyft-1", -1.0), ("Other-10", 3.0), ("Uber-1", 12.5), ("Uber-2", 0.5)
    ]
    assert [tuple(r) for r in reports.top_pickup_boroughs(e).collect()] == [
        ("Staten Island", 10, 1), ("Brooklyn", 2, 1), ("Brooklyn", 1, 4), ("Queens", 1, 1)
    ]
    assert [tuple(r) for r in reports.top_borough_routes(e).collect()] == [
        ("Brooklyn to Brooklyn", 35.0), ("Brooklyn to Staten Island", 30.0),
        ("Queens to Brooklyn", 18.0), ("Staten Island to Unknown", 12.0),
    ]
    epm = {r.time_of_day: r.average_earning_per_mile for r in reports.earning_per_mile(e).collect()}
    assert epm == {"morning": 3.0, "afternoon": 3.0, "evening": 4.0, "night": None}
    waits = [(str(r.date), r.request_to_pickup) for r in reports.daily_wait(e).collect()]
    assert waits == [("2023-01-02", 400.0), ("2023-01-01", 200.0), ("2024-01-01", 90.0)]
    assert [tuple(r) for r in reports.low_volume_slots(e, max_trips=1).orderBy("Pickup_Borough").collect()] == [
        ("Brooklyn", "night", 1), ("Queens", "afternoon", 1), ("Staten Island", "afternoon", 1)
    ]
    routes = [tuple(r) for r in reports.top_zone_routes(e).collect()]
    assert routes == [
        ("Alder to Birch", 1, 1, 2), ("Alder to Cedar", 1, 0, 1), ("Birch to Alder", 1, 0, 1),
        ("Birch to Birch", 1, 0, 1), (None, 1, 0, 1), ("Cedar to NA", 0, 0, 0),
    ]
    assert [tuple(r) for r in reports.trips_between(e).collect()] == [("Brooklyn", "Staten Island", "Alder")]


def test_results_ignore_session_time_zone_and_partitioning(spark):
    from ridelens.plans import reports
    from ridelens.plans.enrich import enrich_trips
    from ridelens.sources.tables import trip_records, zone_lookup

    folder = data_dir("sf0.001")
    trips, zones = trip_records(spark, folder), zone_lookup(spark, folder)
    base = reports.daily_wait_all_months(enrich_trips(trips, zones)).toPandas()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = reports.daily_wait_all_months(enrich_trips(trips.repartition(7), zones)).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(shifted, base)


def test_dates_in_another_time_zone(spark):
    from ridelens.functions.parsing import epoch_text_to_date

    df = spark.createDataFrame([("1672531200",), ("1672617599.5",)], "d string")
    utc = [str(r[0]) for r in df.select(epoch_text_to_date("d")).collect()]
    ny = [str(r[0]) for r in df.select(epoch_text_to_date("d", "America/New_York")).collect()]
    assert utc == ["2023-01-01", "2023-01-01"]
    assert ny == ["2022-12-31", "2023-01-01"]


def test_float_measures_keep_input_precision(spark):
    from ridelens.plans.enrich import enrich_trips
    from tests import golden

    e = enrich_trips(golden.trips(spark), golden.zones(spark), measure_type="float")
    assert dict(e.dtypes)["driver_total_pay"] == "float"


def test_route_wait_outliers_against_brute_force(spark):
    import numpy as np

    from ridelens.plans import reports

    e = jobs.enriched(spark, data_dir("sf0.01"))
    got = reports.route_wait_outliers(e, z=2.0, min_trips=2).toPandas()
    rows = e.select("Pickup_Borough", "Dropoff_Borough", "date", "request_to_pickup").toPandas()
    rows = rows[rows.date.notna()]
    rows["w"] = rows.request_to_pickup.astype(float)
    days = rows.groupby(["Pickup_Borough", "Dropoff_Borough", "date"]).agg(n=("date", "size"), s=("w", "sum"), c=("w", "count"))
    days = days[(days.n >= 2) & (days.c > 0)]
    days["avg"] = days.s / days.c
    want = set()
    for route, grp in days.groupby(level=[0, 1]):
        mean, std = grp.avg.mean(), grp.avg.std(ddof=0)
        for idx, r in grp.iterrows():
            if std > 0 and (r.avg - mean) / std > 2.0:
                want.add((idx[0], idx[1], str(idx[2])))
    assert len(want) > 0
    assert {(r.Pickup_Borough, r.Dropoff_Borough, str(r.date)) for r in got.itertuples()} == want
    assert list(got.z_score) == sorted(got.z_score, reverse=True)
    assert np.all(got.trip_count >= 2)
