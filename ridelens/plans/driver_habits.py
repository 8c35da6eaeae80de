"""What the log of trips tells about drivers over time: who stays, which accounts are shared, and where shifts lead.

As in `drivers`, an account shared by a fleet can hold a large share of all trips. What
counts moments or months is therefore first reduced to one row for each driver and day or month.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.operators.measures import count_rows
from ridelens.plans.drivers import ALL_BEFORE, day_of, trips_with_shifts
from ridelens.sources.storage import work_root


def driver_retention(trips: DataFrame) -> DataFrame:
    """Of the drivers who began in a month, how many still drive in each month since.

    Months are calendar months in UTC. A driver begins with the first pickup. Each cohort has a row for every month
    up to the latest of the log, also for those in which none of its drivers was active.
    """
    utc_day = F.date_from_unix_date(day_of("pickup_time").cast("int"))
    months = trips.where("driver_id IS NOT NULL AND pickup_time IS NOT NULL").select("driver_id", F.trunc(utc_day, "month").alias("month")).distinct()
    # A driver has at most one row for each month here.
    cohort = F.min("month").over(Window.partitionBy("driver_id"))
    active = months.select(cohort.alias("cohort_month"), "month").groupBy("cohort_month", "month").agg(count_rows().alias("active"))
    last = F.max(F.max("month")).over(Window.partitionBy())
    cohorts = active.groupBy("cohort_month").agg(
        F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active"))).alias("drivers"), last.alias("last")
    )
    every = cohorts.select("cohort_month", "drivers", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month"))
    rows = every.join(active, ["cohort_month", "month"], "left").withColumn("active_drivers", F.coalesce("active", F.lit(0)))
    return rows.select("cohort_month", "month", "drivers", "active_drivers", (F.col("active_drivers") / F.col("drivers")).alias("retention_rate"))


def _overlapping(trips: DataFrame) -> DataFrame:
    """Per driver: trips, and those that overlap another one.

    In order of pickup a trip overlaps one before it if the latest dropoff so far comes after its pickup,
    and one behind it if the next pickup comes before its dropoff.
    """
    days = trips.groupBy("driver_id", "day").agg(F.max("dropoff_time").alias("latest"), F.min("pickup_time").alias("first"))
    by_day = Window.partitionBy("driver_id").orderBy("day")
    days = days.select(
        "driver_id", "day", F.max("latest").over(by_day.rowsBetween(*ALL_BEFORE)).alias("earlier"), F.lead("first").over(by_day).alias("later")
    )
    in_day = Window.partitionBy("driver_id", "day").orderBy("pickup_time", "trip_id")
    latest = F.greatest(F.max("dropoff_time").over(in_day.rowsBetween(*ALL_BEFORE)), F.col("earlier"))
    following = F.coalesce(F.lead("pickup_time").over(in_day), "later")
    met = F.coalesce(latest > F.col("pickup_time"), F.lit(False)) | F.coalesce(following < F.col("dropoff_time"), F.lit(False))
    return trips.join(days, ["driver_id", "day"]).select("driver_id", met.alias("met")).groupBy("driver_id").agg(
        count_rows().alias("trip_count"), F.count_if("met").alias("overlapping_trips")
    )


def _levels(trips: DataFrame) -> DataFrame:
    """Per driver: most trips under way at one moment, and the seconds with two or more."""
    ends = F.explode(F.array(F.struct(F.col("pickup_time").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_time").alias("at"), F.lit(-1).alias("change"))))
    moments = trips.select("driver_id", ends.alias("end")).groupBy("driver_id", F.col("end.at").alias("at")).agg(F.sum("end.change").alias("change"))
    moments = moments.withColumn("day", day_of("at"))
    by_day = Window.partitionBy("driver_id").orderBy("day")
    days = moments.groupBy("driver_id", "day").agg(F.sum("change").alias("change"), F.min("at").alias("first"))
    days = days.select(
        "driver_id", "day", F.coalesce(F.sum("change").over(by_day.rowsBetween(*ALL_BEFORE)), F.lit(0)).alias("carried"), F.lead("first").over(by_day).alias("later")
    )
    in_day = Window.partitionBy("driver_id", "day").orderBy("at")
    level = F.sum("change").over(in_day.rowsBetween(Window.unboundedPreceding, 0)) + F.col("carried")
    until = F.coalesce(F.lead("at").over(in_day), "later")
    levels = moments.join(days, ["driver_id", "day"]).select("driver_id", level.alias("level"), (F.unix_micros(until) - F.unix_micros("at")).alias("micros"))
    return levels.groupBy("driver_id").agg(
        F.max("level").alias("most_at_once"), (F.sum(F.when(F.col("level") > 1, F.col("micros"))) / 1e6).alias("overlap_seconds")
    )


def shared_driver_accounts(trips: DataFrame) -> DataFrame:
    """Accounts with trips under way at the same time, which one person cannot drive.

    A trip is under way from its pickup up to, but not at, its dropoff. Trips without a driver or one of the
    two times, or that do not end after they start, are left out.
    """
    trips = trips.where("driver_id IS NOT NULL AND dropoff_time > pickup_time").select("driver_id", "trip_id", "pickup_time", "dropoff_time", day_of("pickup_time").alias("day"))
    return _overlapping(trips).where("overlapping_trips > 0").join(_levels(trips), "driver_id")


def shift_stops(trips: DataFrame, zones: DataFrame, max_gap: timedelta = timedelta(hours=6)) -> DataFrame:
    """The zones that each shift passes, in order: (driver_id, shift_start, stops).

    A trip gives its pickup and then its dropoff zone, in order of pickup. Unknown zones are skipped; after that a
    zone several times in a row is one stop. The stops of one shift are held in one row.
    """
    known = zones.select(F.col("LocationID").alias("known")).distinct()
    small = fits_broadcast(known)
    ends = F.posexplode(F.array("pickup_location", "dropoff_location")).alias("end", "zone")
    stops = trips_with_shifts(trips, max_gap).select("driver_id", "shift_start", "pickup_time", "trip_id", ends)
    stops = stops.join(F.broadcast(known) if small else known, F.col("zone") == F.col("known"), "left")
    stop = F.struct("pickup_time", "trip_id", "end", F.col("known").alias("zone"))
    listed = stops.groupBy("driver_id", "shift_start").agg(F.array_sort(F.collect_list(F.when(F.col("known").isNotNull(), stop))).alias("all"))
    listed = listed.select("driver_id", "shift_start", F.transform("all", lambda x: x.zone).alias("all"))
    new = lambda zone, i: (i == 0) | (zone != F.get("all", i - 1))
    return listed.select("driver_id", "shift_start", F.filter("all", new).alias("stops"))


def frequent_zone_chains(
    trips: DataFrame, zones: DataFrame, least_shifts: int = 10, one_in: int = 200, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Chains of two or more zones that many shifts run through in this order, with any other stops in between.

    A chain is returned if at least `least_shifts` shifts, and at least one in `one_in` of all, contain it.
    """
    work_root(trips.sparkSession)
    paths = shift_stops(trips, zones, max_gap).select(F.transform("stops", lambda zone: F.array(zone)).alias("sequence")).checkpoint()
    shifts = paths.count()
    least = max(least_shifts, -(-shifts // one_in))
    # Half a shift less keeps rounding from asking for one more.
    search = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(shifts, 1)), maxPatternLength=1_000, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(paths).where((F.size("sequence") > 1) & (F.col("freq") >= least))
    return found.select(
        F.array_join(F.flatten("sequence"), " to ").alias("chain"),
        F.size("sequence").alias("zone_count"),
        F.col("freq").alias("shift_count"),
        (F.col("freq") / shifts).alias("share"),
    )
