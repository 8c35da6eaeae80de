"""Ride times between any two zones, over the links that trips make.

Trips are first reduced to one link for each pair of zones, so what follows depends on the
number of zones alone. Routes are then made longer by one link at a time, and only routes that
got faster in the last step are taken further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import parse_number
from ridelens.operators.measures import exact_mean
from ridelens.sources.storage import work_root


def timed_trips(e: DataFrame, *kept: str) -> DataFrame:
    """Both zones, the `ride` time and the `kept` columns of trips between two different zones that took some time."""
    timed = e.select(*kept, "pickup_location", "dropoff_location", parse_number("total_ride_time").alias("ride"))
    return timed.where("ride > 0 AND pickup_location <> dropoff_location")


def zone_links(e: DataFrame) -> DataFrame:
    """Mean ride time between two different zones, both directions together: (a, b, seconds), `a` before `b`.

    `e` are enriched trips; those without a ride time above 0 are left out.
    """
    pair = [F.least("pickup_location", "dropoff_location").alias("a"), F.greatest("pickup_location", "dropoff_location").alias("b")]
    return timed_trips(e).groupBy(*pair).agg(exact_mean("ride").alias("seconds"))


def _both_ways(pairs: DataFrame) -> DataFrame:
    back = [F.col("b").alias("a"), F.col("a").alias("b"), *[c for c in pairs.columns if c not in ("a", "b")]]
    return pairs.union(pairs.select(*back))


def fastest_routes(links: DataFrame) -> DataFrame:
    """Least time over any chain of links, for each pair that one joins: (a, b, seconds), `a` before `b`."""
    work_root(links.sparkSession)
    links = _both_ways(links).checkpoint()
    routes = links.withColumn("faster", F.lit(True))
    step = links.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("seconds").alias("more"))
    while True:
        longer = routes.where("faster").join(step, "b").where("a <> c")
        longer = longer.groupBy("a", "c").agg(F.min(F.col("seconds") + F.col("more")).alias("seconds"))
        known = routes.select("a", "b", "seconds", F.col("seconds").alias("before")).union(longer.select("a", "c", "seconds", F.lit(None).cast("double")))
        found = known.groupBy("a", "b").agg(F.min("seconds").alias("seconds"), F.max("before").alias("before"))
        # Sums in another order may differ in their last digits, which is no gain.
        faster = F.col("before").isNull() | (F.col("seconds") < F.col("before") * (1 - 1e-12))
        routes = found.select("a", "b", "seconds", faster.alias("faster")).checkpoint()
        if routes.where("faster").isEmpty():
            return routes.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("seconds").alias("seconds"))


def zone_travel_times(e: DataFrame) -> DataFrame:
    """For each ordered pair of zones that trips join: the time of direct trips, and that of the fastest route.

    `direct_seconds` is NULL where no trip runs between the two.
    """
    work_root(e.sparkSession)
    links = zone_links(e).checkpoint()
    pairs = fastest_routes(links).join(links.withColumnRenamed("seconds", "direct"), ["a", "b"], "left")
    return _both_ways(pairs.select("a", "b", "direct", "seconds")).toDF("from_id", "to_id", "direct_seconds", "fastest_seconds")
