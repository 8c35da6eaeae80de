"""Estimates, samples and line fits over enriched trips.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both are built per partition and merged, so a hot group costs no
more than any other and nothing is gathered in one place. Samples keep each
row independently. Line fits come from the built-in `regr_*` aggregates,
which merge per-partition moments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.measures import count_rows

# Relative standard deviation of the distinct-count sketches: 1% leaves the
# error of every group well under 5%.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
SAMPLE_SEED = 42


def approx_distinct_routes_per_month(e: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: estimated distinct (pickup key, dropoff key) pairs, and the exact trip count."""
    pair = F.struct("pickup_location", "dropoff_location")
    return e.groupBy("month").agg(
        F.approx_count_distinct(pair, rsd).alias("distinct_routes"), count_rows().alias("trip_count")
    )


def approx_distinct_dropoffs_per_pickup(e: DataFrame) -> DataFrame:
    """Per pickup key: its distinct dropoff keys and its trips.

    Trips are first counted per zone pair. There are few pairs, so counting them is exact
    and costs no more than a sketch, which would be off by one for small zones.
    """
    pairs = e.groupBy("pickup_location", "dropoff_location").agg(count_rows().alias("trips"))
    return pairs.groupBy("pickup_location").agg(
        F.count("dropoff_location").alias("distinct_dropoffs"), F.sum("trips").alias("trip_count")
    )


def approx_quantiles(
    e: DataFrame,
    keys: Sequence[str],
    measure: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per group with a non-NULL `measure`: its count `n` and approximate quantiles.

    Each quantile is a value of the group whose rank is within `n / accuracy`
    of the exact rank.
    """
    value = F.col(measure).cast("double")
    q = F.percentile_approx(value, list(quantiles), accuracy)
    grouped = (
        e.where(F.col(measure).isNotNull())
        .groupBy(*keys)
        .agg(F.count(value).alias("n"), q.alias("__q"))
    )
    return grouped.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def approx_wait_quantiles(e: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile wait per time of day."""
    return approx_quantiles(e, ["time_of_day"], "request_to_pickup", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_route_pay_quantiles(e: DataFrame) -> DataFrame:
    """Median and 90th percentile driver pay per directed borough route."""
    return approx_quantiles(
        e, ["Pickup_Borough", "Dropoff_Borough"], "driver_total_pay", [0.5, 0.9], ["p50", "p90"]
    )


def trip_sample(e: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each row kept independently with probability `fraction`; a fixed seed repeats the draw."""
    return e.sample(withReplacement=False, fraction=fraction, seed=seed)


def approx_trip_count_by_borough(
    e: DataFrame, fraction: float = 0.05, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Trips per pickup borough estimated from a `fraction` sample, scaled up."""
    return (
        trip_sample(e, fraction, seed)
        .groupBy("Pickup_Borough")
        .agg((count_rows() / F.lit(fraction)).alias("est_trips"))
    )


def line_fit(e: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """Least-squares line `y = intercept + slope * x` per group, over rows with both values.

    `r2` is one minus residual over total sum of squares. The fit is NULL for
    groups with fewer than two rows or a constant `x`.
    """
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    return (
        e.where(F.col(y).isNotNull() & F.col(x).isNotNull())
        .groupBy(*keys)
        .agg(
            count_rows().alias("n"),
            F.regr_slope(yy, xx).alias("slope"),
            F.regr_intercept(yy, xx).alias("intercept"),
            F.regr_r2(yy, xx).alias("r2"),
        )
    )


def pay_per_mile_fit(e: DataFrame) -> DataFrame:
    """Driver pay as a straight line in trip length, per business."""
    return line_fit(e, ["business"], "driver_total_pay", "trip_length")
