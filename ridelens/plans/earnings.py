"""What a dropoff is worth to a driver: the pay of the trips that follow it.

The pay within a time window is the difference of two running totals, one at its end and one at its
start. Totals only need to be added up for each zone, so no trip is ever paired with those that follow it,
and an account shared by a whole fleet costs no more than its trips.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.operators.measures import count_rows
from ridelens.plans.drivers import ALL_BEFORE, day_of, next_trips

#: Running totals are decimals, so that their difference is exact.
MONEY = "decimal(28,8)"


def _pay_within(trips: DataFrame, window: timedelta) -> DataFrame:
    """Per dropoff location, the pay of all trips whose pickup follows a dropoff there within `window`: (location, pay).

    A trip does not follow itself, also if it ends before it starts.
    """
    trips = trips.where("driver_id IS NOT NULL").withColumn("pay", F.coalesce(F.col("driver_total_pay").try_cast(MONEY), F.lit(0).cast(MONEY)))
    pickups = trips.where("pickup_time IS NOT NULL").select("driver_id", F.col("pickup_time").alias("at"), "pay")
    ended = trips.where("dropoff_time IS NOT NULL AND dropoff_location IS NOT NULL")
    until = F.col("dropoff_time") + F.lit(window)
    edge = F.explode(F.array(F.struct(F.col("dropoff_time").alias("at"), F.lit(-1).alias("sign")), F.struct(until.alias("at"), F.lit(1).alias("sign"))))
    edges = ended.select("driver_id", F.col("dropoff_location").alias("location"), edge.alias("edge")).select("driver_id", "location", "edge.*")
    rows = pickups.unionByName(edges, allowMissingColumns=True).withColumn("day", day_of("at"))

    days = rows.groupBy("driver_id", "day").agg(F.sum("pay").alias("pay"))
    carried = F.sum("pay").over(Window.partitionBy("driver_id").orderBy("day").rowsBetween(*ALL_BEFORE))
    days = days.select("driver_id", "day", carried.alias("carried"))
    # An edge stands before the pickups of its own moment: they are inside the window at its start, and outside at its end.
    in_day = Window.partitionBy("driver_id", "day").orderBy("at", F.col("sign").isNull()).rowsBetween(*ALL_BEFORE)
    none = F.lit(0).cast(MONEY)
    total = F.coalesce(F.sum("pay").over(in_day), none) + F.coalesce("carried", none)
    totals = rows.join(days, ["driver_id", "day"]).withColumn("total", total).where("sign IS NOT NULL")
    parts = totals.select("location", F.when(F.col("sign") > 0, F.col("total")).otherwise(-F.col("total")).alias("pay"))
    itself = ended.where((F.col("pickup_time") >= F.col("dropoff_time")) & (F.col("pickup_time") < until))
    return parts.union(itself.select("dropoff_location", -F.col("pay"))).groupBy("location").agg(F.sum("pay").alias("pay"))


def earnings_after_dropoff(trips: DataFrame, zones: DataFrame, window: timedelta = timedelta(hours=2)) -> DataFrame:
    """Per dropoff zone, what its drivers earn with trips they begin within `window` of the dropoff, and how long they wait for the first.

    Means are over dropoffs that another trip follows in time; after the others the driver is taken to
    have stopped work. Unknown pay counts as 0. Trips without a driver or dropoff time do not count.
    """
    follow = next_trips(trips).where(F.col("next.at") < F.col("asked.ended") + F.lit(window))
    idle = F.unix_micros("next.at") - F.unix_micros("asked.ended")
    counted = follow.groupBy("asked.location").agg(count_rows().alias("trip_count"), F.avg(idle).alias("idle"))
    places = zones.select("LocationID", "Borough", "Zone")
    places = F.broadcast(places) if fits_broadcast(places) else places
    found = counted.join(_pay_within(trips, window), "location").join(places, F.col("location") == F.col("LocationID"))
    return found.select(
        "LocationID", "Borough", "Zone", "trip_count",
        (F.col("pay").cast("double") / F.col("trip_count")).alias("avg_later_pay"),
        (F.col("idle") / 1e6).alias("avg_idle_seconds"),
    )
