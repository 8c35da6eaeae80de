"""Data-quality views of the raw trip rows.

These find the rows the reports silently lose or mis-read: trips whose zone
keys match no zone, number text that cannot be read, exact repeats of a row,
and rows that arrived long after their trip day. Each is a single pass over
the trips (plus a broadcast of the small zone key set, checked for size
first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import date_failed, epoch_text_to_date, unparseable
from ridelens.operators.lookup import DEFAULT_BROADCAST_ROWS, fits_broadcast, unmatched

# Fields checked for readable numbers, in the order failures are listed.
CHECKED_FIELDS = (
    "date",
    "trip_length",
    "request_to_pickup",
    "passenger_fare",
    "driver_total_pay",
    "rideshare_profit",
)

MICROS_PER_DAY = 86_400_000_000


def failed_fields(checked=CHECKED_FIELDS) -> F.Column:
    """Array of the names of the checked fields whose text cannot be read."""
    checks = [
        F.when(date_failed(c) if c == "date" else unparseable(c), F.lit(c)) for c in checked
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def invalid_measure_rows(trips: DataFrame, checked=CHECKED_FIELDS) -> DataFrame:
    """Rows with at least one unreadable date or measure, plus `bad_fields`.

    NULL and empty text are not failures; `1,204.50`, `$12.00` and `NaN` are.
    """
    return trips.withColumn("bad_fields", failed_fields(checked)).where(F.size("bad_fields") > 0)


def _zone_keys(zones: DataFrame, max_rows: int) -> DataFrame:
    keys = zones.select(F.col("LocationID").alias("__zone")).distinct()
    return F.broadcast(keys) if fits_broadcast(zones, max_rows) else keys


def orphan_trips(
    trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Rows whose pickup or dropoff key matches no zone, with `missing_end`.

    Exactly the rows that enrichment drops; `missing_end` is `pickup`,
    `dropoff` or `both`.
    """
    keys = _zone_keys(zones, max_broadcast_rows)
    flagged = (
        trips.join(keys.select(F.col("__zone").alias("__pu"), F.lit(True).alias("__pu_ok")),
                   F.col("pickup_location") == F.col("__pu"), "left")
        .join(keys.select(F.col("__zone").alias("__do"), F.lit(True).alias("__do_ok")),
              F.col("dropoff_location") == F.col("__do"), "left")
    )
    pu_ok = F.col("__pu_ok").isNotNull()
    do_ok = F.col("__do_ok").isNotNull()
    missing = (
        F.when(~pu_ok & ~do_ok, F.lit("both"))
        .when(~pu_ok, F.lit("pickup"))
        .when(~do_ok, F.lit("dropoff"))
    )
    return flagged.where(~(pu_ok & do_ok)).select(*trips.columns, missing.alias("missing_end"))


def unknown_location_keys(
    trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per key text matching no zone (NULL included): trips using it at each end.

    Both ends are counted in one pass: every trip contributes its two keys,
    tagged by end, and one aggregation counts them.
    """
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_location").alias("key"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
                F.struct(F.col("dropoff_location").alias("key"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
            )
        ).alias("e")
    ).select("e.*")
    unknown = unmatched(ends, zones, "key", "LocationID", max_broadcast_rows=max_broadcast_rows)
    return (
        unknown.groupBy(F.col("key").alias("location_key"))
        .agg(F.sum("pu").cast("bigint").alias("pickup_trips"), F.sum("do").cast("bigint").alias("dropoff_trips"))
        .orderBy(
            (F.col("pickup_trips") + F.col("dropoff_trips")).desc(), F.col("location_key").asc_nulls_last()
        )
    )


def dedup_trip_records(trips: DataFrame) -> DataFrame:
    """One copy of each distinct row; every column compared, NULLs equal.

    Equal rows are brought together first. Most rows occur once, so looking for repeats in each part of the
    input before that would fill a task's memory with rows and leave almost as many to move.
    """
    return trips.repartition(*trips.columns).dropDuplicates()


def late_trip_rows(trips: DataFrame, max_days: int = 7) -> DataFrame:
    """Rows received more than `max_days` days after 00:00 UTC of their trip date.

    Adds `trip_date` and `delay_days` (whole days, rounded down). Rows whose
    date text gives no date are left out.
    """
    trip_date = epoch_text_to_date("date")
    # Whole days are subtracted: a far-off date text would overflow in microseconds.
    received_day = F.floor(F.unix_micros("received_at") / F.lit(MICROS_PER_DAY)).cast("int")
    into_day = F.pmod(F.unix_micros("received_at"), F.lit(MICROS_PER_DAY)) > 0
    delay = received_day.cast("bigint") - F.unix_date(trip_date).cast("bigint")
    out = trips.select(
        *trips.columns,
        trip_date.alias("trip_date"),
        delay.cast("int").alias("delay_days"),
        into_day.alias("__into_day"),
    )
    return out.where(
        F.col("trip_date").isNotNull()
        & ((F.col("delay_days") > max_days) | ((F.col("delay_days") == max_days) & F.col("__into_day")))
    ).drop("__into_day")
