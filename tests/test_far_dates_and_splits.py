"""Far-off dates in the late-row report, and the held-out split of the models."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ridelens.plans.estimates import approx_distinct_dropoffs_per_pickup
from ridelens.plans.models import fit_and_score
from ridelens.plans.quality import late_trip_rows


def test_a_far_off_date_text_does_not_stop_the_late_rows(spark):
    at = datetime.datetime(2023, 1, 9, 0, 0, 1)
    rows = [("1672531200", at), ("16725312000000", at), ("1672617600", at), ("oops", at)]
    trips = spark.createDataFrame(rows, "date string, received_at timestamp")
    assert [(r["date"], r["delay_days"]) for r in late_trip_rows(trips).collect()] == [("1672531200", 8), ("1672617600", 7)]


def test_repeated_rows_fall_on_one_side_and_columns_come_once(spark, scratch_dir):
    data = spark.range(400).select(
        F.col("id").cast("string").alias("trip_id"), (F.col("id") % 3).cast("string").alias("zone"),
        (F.col("id") * 0.5).alias("trip_length"), (F.col("id") * 2.0 + 1).alias("label"),
    )
    scored = fit_and_score(data.union(data), ["zone"], ["trip_length"])
    scored.write.parquet(f"{scratch_dir}/scored")
    counts = scored.groupBy("trip_id").count()
    assert 40 < counts.count() < 130 and counts.where("count <> 2").count() == 0


def test_dropoffs_are_counted_exactly(spark):
    rows = [("1", str(i % 14)) for i in range(50)] + [("1", None), (None, "3")]
    trips = spark.createDataFrame(rows, "pickup_location string, dropoff_location string")
    got = {r["pickup_location"]: (r["distinct_dropoffs"], r["trip_count"]) for r in approx_distinct_dropoffs_per_pickup(trips).collect()}
    assert got == {"1": (14, 51), None: (1, 1)}
