"""Forecasts of how many trips start in each zone on each day."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.measures import count_rows


def zone_demand_forecast(
    enriched: DataFrame,
    zones: DataFrame,
    first_day: date = date(2023, 12, 4),
    days: int = 28,
    history_start: date = date(2023, 1, 1),
    prior_trips: float = 50.0,
) -> DataFrame:
    """Pickups per zone and day from `first_day` on: what happened, and what earlier trips foretell.

    A zone's forecast is its mean number of trips a day, times the city's growth up to that
    day (a straight line through its daily totals), times how busy that weekday is in the whole
    city, times how far the zone departs from the city on that weekday. The last factor
    is drawn towards 1 as if `prior_trips` more trips had followed the city, so that quiet zones
    do not repeat chance. Only trips from `history_start` to the day before `first_day` are learned from.
    All trips are counted once, by zone and day; the rest works on those counts.
    """
    n_days = (first_day - history_start).days
    weekdays = Counter((history_start + timedelta(i)).weekday() for i in range(n_days))
    last_day = first_day + timedelta(days - 1)
    daily = (
        enriched.where(F.col("date").between(F.lit(history_start), F.lit(last_day)))
        .groupBy(F.col("pickup_location").alias("id"), "date")
        .agg(count_rows().alias("n"))
    )
    before = daily.where(F.col("date") < F.lit(first_day))
    past = before.groupBy("id", F.weekday("date").alias("weekday")).agg(F.sum("n").alias("n"))
    zone_means = past.groupBy("id").agg((F.sum("n") / n_days).alias("mean"))
    times = F.create_map(*[F.lit(x) for pair in sorted(weekdays.items()) for x in pair])
    city = past.groupBy("weekday").agg(F.sum("n").alias("n"))
    number = F.date_diff("date", F.lit(history_start))
    # Least squares over all days, from whole sums, so that the order of rows cannot change a forecast.
    day_sum, squares = sum(range(n_days)), sum(i * i for i in range(n_days))
    slope = (n_days * F.sum(F.col("n") * number) - day_sum * F.sum("n")) / max(1, n_days * squares - day_sum**2)
    whole = before.agg((F.sum("n") / n_days).alias("city_mean"), slope.alias("slope"))
    # Seven rows at most, each with the one-row figures of the whole city.
    busy = F.col("n") / times[F.col("weekday")] / F.col("city_mean")
    city = city.join(F.broadcast(whole)).select("weekday", busy.alias("busy"), "city_mean", "slope")

    day = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date")
    grid = zones.select(F.col("LocationID").alias("id"), day).withColumn("weekday", F.weekday("date"))
    known = (
        grid.join(daily.withColumnRenamed("n", "actual"), ["id", "date"], "left")
        .join(zone_means, "id", "left")
        .join(past, ["id", "weekday"], "left")
        .join(F.broadcast(city), "weekday", "left")
    )
    growth = F.greatest(F.coalesce(1 + F.col("slope") * (number - day_sum / n_days) / F.col("city_mean"), F.lit(1.0)), F.lit(0.0))
    usual = F.coalesce("mean", F.lit(0.0)) * F.coalesce("busy", F.lit(1.0))
    expected = usual * F.coalesce(times[F.col("weekday")], F.lit(0))
    own = (F.coalesce("n", F.lit(0)) + F.lit(prior_trips)) / (expected + F.lit(prior_trips))
    return known.select("id", "date", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), (usual * own * growth).alias("forecast"))
