"""Table reports over enriched trips.

Every function takes the enriched trips (see `ridelens.plans.enrich`) and
returns a lazy DataFrame. Grouping keys compare text exactly: `evening` and
`Evening` are different groups and NULL is a group of its own, unless a
report says otherwise. Sums are exact (decimal) and turned into doubles at the
end; a mean is the exact sum over the count of non-NULL values. Every grouped
report is one partial plus one final aggregation, so a hot key (one pickup
zone can hold a large share of all trips) is combined on the map side before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.labels import joined_label, strict_label
from ridelens.functions.parsing import hour_of_day
from ridelens.operators.measures import (
    category_counts,
    count_rows,
    count_where,
    exact_mean,
    exact_sum,
    ratio_of_means,
)
from ridelens.operators.ranking import top_k, top_n_per_group

BUSINESSES = ("Uber", "Lyft")


# --- Trip totals and monthly figures --------------------------------------------------


def trip_count(e: DataFrame) -> DataFrame:
    """One row: `row_count`, the number of enriched trips (repeats counted)."""
    return e.agg(count_rows().alias("row_count"))


def _monthly(e: DataFrame, value) -> DataFrame:
    grouped = e.groupBy("business", "month").agg(value)
    label = joined_label("-", "business", "month").alias("business")
    name = grouped.columns[-1]
    return grouped.select(label, name).orderBy(F.col("business").asc())


def monthly_trip_counts(e: DataFrame) -> DataFrame:
    """Trips per business and month, labelled `Uber-1`; ordered by label as text."""
    return _monthly(e, count_rows().alias("count"))


def monthly_profit(e: DataFrame) -> DataFrame:
    """Exact sum of `rideshare_profit` per business and month, labelled like `Uber-1`."""
    return _monthly(e, exact_sum("rideshare_profit").alias("profit_sum"))


def monthly_driver_pay(e: DataFrame) -> DataFrame:
    """Exact sum of `driver_total_pay` per business and month, labelled like `Uber-1`."""
    return _monthly(e, exact_sum("driver_total_pay").alias("driver_pay_sum"))


def monthly_business_summary(e: DataFrame) -> DataFrame:
    """All monthly figures per (business, month) in one pass over the trips."""
    return e.groupBy("business", "month").agg(
        count_rows().alias("trip_count"),
        exact_sum("rideshare_profit").alias("profit_sum"),
        exact_sum("driver_total_pay").alias("driver_pay_sum"),
        exact_mean("trip_length").alias("avg_trip_length"),
        exact_mean("request_to_pickup").alias("avg_wait"),
    )


def year_month_trip_counts(e: DataFrame) -> DataFrame:
    """Trips per business and calendar month, keeping years apart."""
    return (
        e.groupBy("business", F.year("date").alias("trip_year"), F.col("month"))
        .agg(count_rows().alias("trip_count"))
        .orderBy(
            F.col("business").asc_nulls_last(),
            F.col("trip_year").asc_nulls_last(),
            F.col("month").asc_nulls_last(),
        )
    )


def closed_month_restatement(e: DataFrame, close_days: int = 7) -> DataFrame:
    """Figures per business and calendar month when the month was closed, and after all late trips.

    A month closes `close_days` days after its end, at midnight UTC. Trips without a date are left out.
    """
    start = F.trunc("date", "month")
    closing_day = F.date_add(F.add_months(start, 1), close_days)
    # Days are compared, as a far-off date has no place among microseconds.
    in_time = F.floor(F.unix_seconds("received_at") / 86_400) < F.unix_date(closing_day)
    return (
        e.where(F.col("date").isNotNull())
        .groupBy("business", start.alias("month_start"))
        .agg(
            count_where(in_time).alias("closed_trips"),
            count_rows().alias("final_trips"),
            exact_sum(F.when(in_time, F.col("rideshare_profit"))).alias("closed_profit"),
            exact_sum("rideshare_profit").alias("final_profit"),
            exact_sum(F.when(in_time, F.col("driver_total_pay"))).alias("closed_driver_pay"),
            exact_sum("driver_total_pay").alias("final_driver_pay"),
        )
    )


# --- Busiest boroughs, zones and routes -----------------------------------------------


def _top_per_month(e: DataFrame, key: str, n: int) -> DataFrame:
    counts = e.groupBy(key, "month").agg(count_rows().alias("trip_count"))
    top = top_n_per_group(
        counts, ["month"], [F.col("trip_count").desc(), F.col(key).asc_nulls_last()], n
    )
    return top.orderBy(
        F.col("month").desc_nulls_last(),
        F.col("trip_count").desc(),
        F.col(key).asc_nulls_last(),
    )


def top_pickup_boroughs(e: DataFrame, n: int = 5) -> DataFrame:
    """The `n` pickup boroughs with the most trips in each month."""
    return _top_per_month(e, "Pickup_Borough", n)


def top_dropoff_boroughs(e: DataFrame, n: int = 5) -> DataFrame:
    """The `n` dropoff boroughs with the most trips in each month."""
    return _top_per_month(e, "Dropoff_Borough", n)


def _top_zones_per_month(e: DataFrame, end: str, n: int) -> DataFrame:
    key = f"{end.lower()}_location"
    # A key has one zone, so grouping by its name and borough too adds no groups.
    counts = e.groupBy(
        key, F.col(f"{end}_Zone").alias("zone_name"), F.col(f"{end}_Borough").alias("borough"),
        "month",
    ).agg(count_rows().alias("trip_count"))
    top = top_n_per_group(counts, ["month"], [F.col("trip_count").desc(), F.col(key).asc()], n)
    return top.select(
        F.col(key).alias("location_id"), "zone_name", "borough", "month", "trip_count"
    ).orderBy(
        F.col("month").asc_nulls_last(), F.col("trip_count").desc(), F.col("location_id").asc()
    )


def top_pickup_zones_per_month(e: DataFrame, n: int = 5) -> DataFrame:
    """The `n` busiest pickup zones (by key) of each month, with name and borough."""
    return _top_zones_per_month(e, "Pickup", n)


def top_dropoff_zones_per_month(e: DataFrame, n: int = 5) -> DataFrame:
    """The `n` busiest dropoff zones (by key) of each month, with name and borough."""
    return _top_zones_per_month(e, "Dropoff", n)


def _borough_route_pay(e: DataFrame, keys: Sequence[str]) -> DataFrame:
    return e.groupBy(*keys, "Pickup_Borough", "Dropoff_Borough").agg(
        exact_sum("driver_total_pay").alias("total_profit")
    ).withColumn("Route", joined_label(" to ", "Pickup_Borough", "Dropoff_Borough"))


def top_borough_routes(e: DataFrame, k: int = 30) -> DataFrame:
    """The `k` directed borough routes with the highest total driver pay.

    The measure is driver pay, although the column is named `total_profit`.
    """
    routes = _borough_route_pay(e, []).select("Route", "total_profit")
    return top_k(routes, [F.col("total_profit").desc_nulls_last(), F.col("Route").asc()], k)


def top_borough_routes_by_business(e: DataFrame, k: int = 30) -> DataFrame:
    """For each business, its `k` borough routes with the highest total driver pay."""
    routes = _borough_route_pay(e, ["business"]).select("business", "Route", "total_profit")
    return top_n_per_group(
        routes, ["business"], [F.col("total_profit").desc_nulls_last(), F.col("Route").asc()], k
    )


def _zone_route_counts(e: DataFrame, keys: Sequence[str], businesses: Sequence[str]) -> DataFrame:
    names = [f"{b.lower()}_count" for b in businesses]
    counts = e.groupBy(*keys, strict_label(" to ", "Pickup_Zone", "Dropoff_Zone").alias("Route")).agg(
        *category_counts("business", businesses, names)
    )
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counts.withColumn("total_count", total)


def top_zone_routes(e: DataFrame, businesses: Sequence[str] = BUSINESSES, k: int = 10) -> DataFrame:
    """The `k` busiest zone-name routes, with trips counted per listed business.

    A route is `Pickup_Zone to Dropoff_Zone`; when either name is NULL the
    route is NULL, so all such trips share one NULL route. Zones that share a
    name share routes. Businesses outside the list count nowhere, yet their
    routes still appear, with zeros.
    """
    counts = _zone_route_counts(e, [], businesses)
    return top_k(counts, [F.col("total_count").desc(), F.col("Route").asc_nulls_last()], k)


def top_zone_routes_per_month(
    e: DataFrame, businesses: Sequence[str] = BUSINESSES, k: int = 10
) -> DataFrame:
    """`top_zone_routes` for each month (NULL month a group of its own)."""
    counts = _zone_route_counts(e, ["month"], businesses)
    return top_n_per_group(
        counts, ["month"], [F.col("total_count").desc(), F.col("Route").asc_nulls_last()], k
    )


def business_route_pivot(e: DataFrame, businesses: Sequence[str] = BUSINESSES) -> DataFrame:
    """Trips per directed borough route, one count per listed business plus the rest."""
    names = [f"{b.lower()}_count" for b in businesses]
    counts = e.groupBy("Pickup_Borough", "Dropoff_Borough").agg(
        *category_counts("business", businesses, names), count_rows().alias("total_count")
    )
    listed = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counts.select(
        "Pickup_Borough", "Dropoff_Borough", *names,
        (F.col("total_count") - listed).alias("other_count"), "total_count",
    )


# Boroughs of the zone lookup, in the column order of the route matrix.
BOROUGHS = ("Manhattan", "Queens", "Brooklyn", "Bronx", "Staten Island", "EWR", "Unknown")


def borough_route_matrix(e: DataFrame, boroughs: Sequence[str] = BOROUGHS) -> DataFrame:
    """Trips from each pickup borough, one column per dropoff borough, plus `to_other`."""
    names = ["to_" + b.lower().replace(" ", "_") for b in boroughs]
    counts = e.groupBy("Pickup_Borough").agg(
        *category_counts("Dropoff_Borough", boroughs, names), count_rows().alias("total")
    )
    listed = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return counts.select(
        "Pickup_Borough", *names, (F.col("total") - listed).alias("to_other"), "total"
    )


# --- Time of day, waits and earnings --------------------------------------------------


def avg_pay_by_time_of_day(e: DataFrame) -> DataFrame:
    """Mean driver pay per time of day."""
    return e.groupBy("time_of_day").agg(
        exact_mean("driver_total_pay").alias("average_driver_total_pay")
    )


def avg_length_by_time_of_day(e: DataFrame) -> DataFrame:
    """Mean trip length per time of day."""
    return e.groupBy("time_of_day").agg(exact_mean("trip_length").alias("average_trip_length"))


def earning_per_mile(e: DataFrame) -> DataFrame:
    """Mean driver pay over mean trip length per time of day (NULL time of day left out).

    Both means come from one aggregation, so the trips are scanned once.
    """
    return (
        e.where(F.col("time_of_day").isNotNull())
        .groupBy("time_of_day")
        .agg(ratio_of_means("driver_total_pay", "trip_length").alias("average_earning_per_mile"))
    )


def earning_per_mile_by_business(e: DataFrame) -> DataFrame:
    """`earning_per_mile` for each business and time of day."""
    return (
        e.where(F.col("time_of_day").isNotNull())
        .groupBy("business", "time_of_day")
        .agg(ratio_of_means("driver_total_pay", "trip_length").alias("average_earning_per_mile"))
    )


def daily_wait(e: DataFrame, month: int = 1) -> DataFrame:
    """Mean wait per trip day of one month number (all years), longest first."""
    return (
        e.where(F.col("month") == F.lit(month))
        .groupBy("date")
        .agg(exact_mean("request_to_pickup").alias("request_to_pickup"))
        .orderBy(F.col("request_to_pickup").desc_nulls_last(), F.col("date").asc())
    )


def daily_wait_all_months(e: DataFrame) -> DataFrame:
    """Mean wait, trips and counted waits for every trip day (NULL date one row)."""
    return e.groupBy("date").agg(
        exact_mean("request_to_pickup").alias("avg_wait"),
        count_rows().alias("trip_count"),
        F.count("request_to_pickup").alias("waits_counted"),
    )


def wait_by_borough_time(e: DataFrame) -> DataFrame:
    """Mean wait and trips per pickup borough and time of day."""
    return e.groupBy("Pickup_Borough", "time_of_day").agg(
        exact_mean("request_to_pickup").alias("avg_wait"), count_rows().alias("trip_count")
    )


def pay_by_hour(e: DataFrame) -> DataFrame:
    """Trips, mean pay and mean wait per pickup hour 0-23; unreadable hours form one NULL group."""
    return e.groupBy(hour_of_day("hour_of_day").alias("hour")).agg(
        count_rows().alias("trip_count"),
        exact_mean("driver_total_pay").alias("avg_pay"),
        exact_mean("request_to_pickup").alias("avg_wait"),
    )


# --- Slots and borough pairs ----------------------------------------------------------


def low_volume_slots(e: DataFrame, max_trips: int = 1000) -> DataFrame:
    """Pickup borough and time-of-day groups with at most `max_trips` trips."""
    return (
        e.groupBy("Pickup_Borough", "time_of_day")
        .agg(count_rows().alias("trip_count"))
        .where(F.col("trip_count") <= F.lit(max_trips))
    )


def slot_trip_counts(e: DataFrame, time_of_day: str = "evening") -> DataFrame:
    """Trips per pickup borough in one time of day, matched exactly.

    The filter is applied before the aggregation, and reaches the scan.
    """
    return (
        e.where(F.col("time_of_day") == F.lit(time_of_day))
        .groupBy("Pickup_Borough")
        .agg(count_rows().alias("trip_count"))
        .select("Pickup_Borough", F.lit(time_of_day).alias("time_of_day"), "trip_count")
    )


# Labels of the time-of-day columns in the slot matrix.
TIMES_OF_DAY = ("morning", "afternoon", "evening", "night")


def slot_trip_matrix(e: DataFrame, times: Sequence[str] = TIMES_OF_DAY) -> DataFrame:
    """Trips per pickup borough, one column per time of day plus `other`."""
    counts = e.groupBy("Pickup_Borough").agg(
        *category_counts("time_of_day", times), count_rows().alias("total")
    )
    listed = sum((F.col(t) for t in times[1:]), F.col(times[0]))
    return counts.select("Pickup_Borough", *times, (F.col("total") - listed).alias("other"), "total")


def trips_between(
    e: DataFrame, pickup: str = "Brooklyn", dropoff: str = "Staten Island", limit: int | None = None
) -> DataFrame:
    """Trips from one pickup borough to one dropoff borough, with the pickup zone.

    `limit` returns any that many rows, as a quick look.
    """
    out = e.where(
        (F.col("Pickup_Borough") == F.lit(pickup)) & (F.col("Dropoff_Borough") == F.lit(dropoff))
    ).select("Pickup_Borough", "Dropoff_Borough", "Pickup_Zone")
    return out.limit(limit) if limit is not None else out


def trips_between_count(
    e: DataFrame, pickup: str = "Brooklyn", dropoff: str = "Staten Island"
) -> DataFrame:
    """One row: `trip_count`, the size of `trips_between`."""
    return trips_between(e, pickup, dropoff).agg(count_rows().alias("trip_count"))


def pickup_zone_share(e: DataFrame) -> DataFrame:
    """Each pickup zone's trips and share of all trips, busiest first."""
    counts = e.groupBy("pickup_location", "Pickup_Zone", "Pickup_Borough").agg(
        count_rows().alias("trip_count")
    )
    # The grand total is a scalar subquery over the per-zone counts.
    total = counts.select(F.sum("trip_count")).scalar()
    return counts.select(
        F.col("pickup_location").alias("location_id"),
        "Pickup_Zone",
        "Pickup_Borough",
        "trip_count",
        (F.col("trip_count") / total).alias("share"),
    ).orderBy(F.col("trip_count").desc(), F.col("location_id").asc())


def loss_trips_by_route(e: DataFrame) -> DataFrame:
    """Per borough route: trips, trips with negative profit, their exact loss and share."""
    loss = F.col("rideshare_profit") < F.lit(0)
    counts = e.groupBy("Pickup_Borough", "Dropoff_Borough").agg(
        count_rows().alias("trip_count"),
        count_where(loss).alias("loss_trips"),
        F.sum(F.when(loss, F.col("rideshare_profit"))).alias("__loss"),
    )
    return counts.select(
        "Pickup_Borough",
        "Dropoff_Borough",
        "trip_count",
        "loss_trips",
        F.coalesce(F.col("__loss").cast("double"), F.lit(0.0)).alias("loss_sum"),
        (F.col("loss_trips") / F.col("trip_count")).alias("loss_share"),
    )


def same_zone_trips(e: DataFrame) -> DataFrame:
    """Trips that start and end in the same zone, per pickup borough and business."""
    return (
        e.where(F.col("pickup_location") == F.col("dropoff_location"))
        .groupBy("Pickup_Borough", "business")
        .agg(count_rows().alias("trip_count"), exact_mean("trip_length").alias("avg_trip_length"))
    )


def service_zone_flows(e: DataFrame) -> DataFrame:
    """Trips and exact driver pay between service-zone types, direction mattering."""
    return e.groupBy("Pickup_service_zone", "Dropoff_service_zone").agg(
        count_rows().alias("trip_count"), exact_sum("driver_total_pay").alias("pay_sum")
    )


def route_wait_outliers(e: DataFrame, z: float = 3.0, min_trips: int = 5) -> DataFrame:
    """Borough-route days whose mean wait is far above that route's usual daily mean.

    Each (Pickup_Borough, Dropoff_Borough, date) with at least `min_trips`
    trips and a known mean wait is one route-day. A route's usual level is the
    mean and population standard deviation of its route-day means; a day is
    kept when its mean exceeds the usual mean by more than `z` deviations.
    The trips are reduced to route-days first (one partial and final
    aggregation); the per-route statistics are a window over those few rows.
    """
    days = (
        e.where(F.col("date").isNotNull())
        .groupBy("Pickup_Borough", "Dropoff_Borough", "date")
        .agg(count_rows().alias("trip_count"), exact_mean("request_to_pickup").alias("avg_wait"))
        .where((F.col("trip_count") >= F.lit(min_trips)) & F.col("avg_wait").isNotNull())
    )
    route = Window.partitionBy("Pickup_Borough", "Dropoff_Borough")
    scored = days.select(
        "*",
        F.avg("avg_wait").over(route).alias("route_avg_wait"),
        F.stddev_pop("avg_wait").over(route).alias("route_std_wait"),
    ).withColumn(
        "z_score", F.try_divide(F.col("avg_wait") - F.col("route_avg_wait"), F.col("route_std_wait"))
    )
    return scored.where(F.col("z_score") > F.lit(z)).orderBy(F.col("z_score").desc(), "Pickup_Borough",
                                                              "Dropoff_Borough", "date")


def zone_flow_balance(e: DataFrame) -> DataFrame:
    """Per zone and month: trips starting there, trips ending there, and the net inflow.

    Each trip contributes its two ends in one pass (exploded as pickup and
    dropoff), so one partially aggregated count gives both directions.
    A positive `net_inflow` marks zones where drivers end up more often than
    they start.
    """
    ends = e.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.col("pickup_location").alias("location_id"), F.col("Pickup_Zone").alias("zone_name"),
                         F.col("Pickup_Borough").alias("borough"), F.lit(1).alias("out"), F.lit(0).alias("in")),
                F.struct(F.col("dropoff_location").alias("location_id"), F.col("Dropoff_Zone").alias("zone_name"),
                         F.col("Dropoff_Borough").alias("borough"), F.lit(0).alias("out"), F.lit(1).alias("in")),
            )
        ).alias("end"),
    ).select("month", "end.*")
    return (
        ends.groupBy("location_id", "zone_name", "borough", "month")
        .agg(F.sum("out").cast("bigint").alias("trips_out"), F.sum("in").cast("bigint").alias("trips_in"))
        .withColumn("net_inflow", F.col("trips_in") - F.col("trips_out"))
    )


def operator_share_by_zone(e: DataFrame) -> DataFrame:
    """Each business's share of a pickup zone's trips per calendar month, and the change from the month before.

    Trips without a date are left out. Business compares exactly as text (NULL a group). `share_change` is
    NULL unless the business also has trips at the zone in the month before. The shares and
    their changes are windows over the per-(zone, month, business) counts,
    never over the trips.
    """
    dated = e.where(F.col("date").isNotNull()).withColumn("month_start", F.trunc("date", "month"))
    counts = dated.groupBy("pickup_location", "month_start", "business").agg(count_rows().alias("trip_count"))
    zone_month = Window.partitionBy("pickup_location", "month_start")
    shares = counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(zone_month))
    history = Window.partitionBy("pickup_location", "business").orderBy("month_start")
    previous = F.when(F.lag("month_start").over(history) == F.add_months("month_start", -1), F.lag("share").over(history))
    return shares.select(
        F.col("pickup_location").alias("location_id"), "month_start", "business", "trip_count", "share",
        previous.alias("previous_share"), (F.col("share") - previous).alias("share_change"),
    )
