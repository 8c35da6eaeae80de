"""What drivers do between and across their trips: shifts, and the zones they leave empty.

Both look at a driver's trips in time order. An account shared by a whole fleet can hold a
large share of all trips, so no task ever gets all trips of a driver: the trips are
ordered within each driver's day, and what a day needs from the others comes from a table
with one row per driver and day.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.operators.measures import count_rows

ALL_BEFORE = (Window.unboundedPreceding, -1)


def day_of(at: str) -> Column:
    """Days since the epoch, which never go back while time goes on (local dates may)."""
    return F.floor(F.unix_seconds(at) / 86_400)


def _in_day() -> WindowSpec:
    return Window.partitionBy("driver_id", "day").orderBy("pickup_time")


def _with_begins(trips: DataFrame, max_gap: timedelta) -> DataFrame:
    """Trips that can be placed in time, with `day`, the driver's `latest` dropoff before, and `begin`, set where a shift begins."""
    trips = trips.where("driver_id IS NOT NULL AND dropoff_time >= pickup_time").withColumn("day", day_of("pickup_time"))
    days = trips.groupBy("driver_id", "day").agg(F.max("dropoff_time").alias("latest"))
    earlier = F.max("latest").over(Window.partitionBy("driver_id").orderBy("day").rowsBetween(*ALL_BEFORE))
    days = days.select("driver_id", "day", earlier.alias("earlier"))
    latest = F.greatest(F.max("dropoff_time").over(_in_day().rowsBetween(*ALL_BEFORE)), F.col("earlier"))
    timed = trips.join(days, ["driver_id", "day"]).withColumn("latest", latest)
    begins = F.col("latest").isNull() | (F.col("pickup_time") > F.col("latest") + F.lit(max_gap))
    return timed.withColumn("begin", F.when(begins, F.col("pickup_time")))


def trips_with_shifts(trips: DataFrame, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Each trip that belongs to a shift (see `driver_shifts`), with that shift's `shift_start`."""
    timed = _with_begins(trips, max_gap).withColumn("begin", F.max("begin").over(_in_day()))
    days = timed.groupBy("driver_id", "day").agg(F.max("begin").alias("last"))
    before = F.max("last").over(Window.partitionBy("driver_id").orderBy("day").rowsBetween(*ALL_BEFORE))
    days = days.select("driver_id", "day", before.alias("before"))
    placed = timed.join(days, ["driver_id", "day"]).withColumn("shift_start", F.coalesce("begin", "before"))
    return placed.select(*trips.columns, "shift_start")


def driver_shifts(trips: DataFrame, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """Each driver's trips split into shifts, with hours worked and pay per hour.

    A shift begins with a driver's first trip and with each pickup more than `max_gap` after
    the latest dropoff so far. `busy_seconds` counts the time with at least one trip
    under way, overlaps once. Trips without a driver or one of the two times, or that end
    before they start, are left out. `pay_per_hour` is NULL for a shift without length.
    """
    timed = _with_begins(trips.select("driver_id", "pickup_time", "dropoff_time", "driver_total_pay"), max_gap)
    busy = F.unix_micros("dropoff_time") - F.unix_micros(F.greatest("pickup_time", "latest"))
    timed = timed.withColumn("busy", F.greatest(busy, F.lit(0)))

    # Trips of one day that belong to the same shift; without a begin, to one from a day before.
    parts = timed.withColumn("begin", F.max("begin").over(_in_day())).groupBy("driver_id", "day", "begin").agg(
        F.max("dropoff_time").alias("end"), count_rows().alias("trips"), F.sum("busy").alias("busy"), F.sum("driver_total_pay").alias("pay")
    )
    in_order = Window.partitionBy("driver_id").orderBy("day", F.col("begin").asc_nulls_first())
    shifts = parts.withColumn("shift_start", F.max("begin").over(in_order)).groupBy("driver_id", "shift_start").agg(
        F.max("end").alias("shift_end"),
        F.sum("trips").alias("trip_count"),
        (F.sum("busy") / 1e6).alias("busy_seconds"),
        F.sum("pay").alias("pay_sum"),
    )
    hours = (F.unix_micros("shift_end") - F.unix_micros("shift_start")) / 3.6e9
    return shifts.withColumn("pay_per_hour", F.try_divide("pay_sum", hours))


def _first_pickups(questions: DataFrame, pickups: DataFrame) -> DataFrame:
    """Each question with `next`, its driver's first pickup that follows.

    `pickups` has `driver_id` and a struct `pickup` of time `at`, `trip_id` and `location`.
    `questions` has `driver_id`, `at`, `past` and a struct `asked`: wanted is the first
    pickup at `at` or later, or if `past` names a trip, the first one after that trip's.
    """
    rows = pickups.select("driver_id", "pickup.at", F.col("pickup.trip_id").alias("past"), "pickup").unionByName(questions, allowMissingColumns=True)
    rows = rows.withColumn("day", day_of("at"))
    days = rows.groupBy("driver_id", "day").agg(F.min("pickup").alias("first"))
    later = F.min("first").over(Window.partitionBy("driver_id").orderBy(F.desc("day")).rowsBetween(*ALL_BEFORE))
    days = days.select("driver_id", "day", later.alias("later"))
    # Backwards in time; a question stands behind the pickups that may answer it.
    backwards = [F.desc("at"), F.desc_nulls_last("past"), F.col("pickup").isNotNull()]
    in_day = Window.partitionBy("driver_id", "day").orderBy(*backwards).rowsBetween(*ALL_BEFORE)
    answered = rows.join(days, ["driver_id", "day"]).withColumn("next", F.coalesce(F.min("pickup").over(in_day), "later"))
    return answered.where("asked IS NOT NULL").select("asked", "next")


def next_trips(trips: DataFrame) -> DataFrame:
    """Each trip's `asked` (`trip_id`, dropoff `location` and `ended`) with `next`, its driver's next trip: `at`, `trip_id` and `location`.

    The next trip is the same driver's first other one picked up at or after this dropoff,
    however much later; ties go to the lowest `trip_id`. Without one, `next` is NULL or the trip is left out.
    """
    trips = trips.where("driver_id IS NOT NULL")
    pickup = F.struct(F.col("pickup_time").alias("at"), "trip_id", F.col("pickup_location").alias("location"))
    pickups = trips.where("pickup_time IS NOT NULL").select("driver_id", pickup.alias("pickup"))
    asked = F.struct("trip_id", F.col("dropoff_location").alias("location"), F.col("dropoff_time").alias("ended")).alias("asked")
    no_trip = F.lit(None).cast("bigint").alias("past")
    ended = trips.where("dropoff_time IS NOT NULL")
    usual = ended.where("pickup_time IS NULL OR pickup_time < dropoff_time")
    follow = _first_pickups(usual.select("driver_id", F.col("dropoff_time").alias("at"), no_trip, asked), pickups)

    # A trip that ends no later than it starts could follow itself. It also asks for what
    # comes after its own pickup, and takes the earlier answer that is not itself.
    odd = ended.where("pickup_time >= dropoff_time")
    from_end = odd.select("driver_id", F.col("dropoff_time").alias("at"), no_trip, asked)
    past_itself = odd.select("driver_id", F.col("pickup_time").alias("at"), F.col("trip_id").alias("past"), asked)
    theirs = pickups.join(odd.select("driver_id").distinct(), "driver_id", "left_semi")
    both = _first_pickups(from_end.union(past_itself), theirs).where("next.trip_id <> asked.trip_id")
    return follow.union(both.groupBy("asked").agg(F.min("next").alias("next")))


def zone_idle_drop_rate(trips: DataFrame, zones: DataFrame, small: bool | None = None) -> DataFrame:
    """Per dropoff zone, how often its driver's next pickup (see `next_trips`) is in another zone.

    Trips without a next one, or with an unknown zone at either place, do not count.
    """
    follow = next_trips(trips)
    moves = follow.groupBy(F.col("asked.location").alias("LocationID"), F.col("next.location").alias("to")).agg(count_rows().alias("n"))
    small = fits_broadcast(zones) if small is None else small
    ends = zones.select("LocationID", "Borough", "Zone")
    starts = zones.select(F.col("LocationID").alias("to"))
    if small:
        ends, starts = F.broadcast(ends), F.broadcast(starts)
    counted = moves.join(starts, "to", "left_semi").join(ends, "LocationID")
    left = F.sum(F.when(F.col("to") != F.col("LocationID"), F.col("n")).otherwise(0))
    rates = counted.groupBy("LocationID", "Borough", "Zone").agg(F.sum("n").alias("trip_count"), left.alias("idle_drops"))
    return rates.withColumn("idle_drop_rate", F.col("idle_drops") / F.col("trip_count"))
