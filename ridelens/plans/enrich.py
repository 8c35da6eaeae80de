"""Trip enrichment: the shared input of every table report.

Each trip gets the attributes of its pickup and dropoff zones, a typed date, a
month number and typed measures. Two broadcast hash joins against the zone
lookup run in the same stage as the scan, so enrichment adds no shuffle; trips
whose keys match no zone are dropped, exactly as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.parsing import MONEY_TYPE, epoch_text_to_date, parse_number
from ridelens.operators.lookup import DEFAULT_BROADCAST_ROWS, fits_broadcast, lookup
from ridelens.sources.tables import ZONE_ATTRS

MEASURES = ("trip_length", "request_to_pickup", "driver_total_pay", "rideshare_profit")


def type_trip_fields(
    trips: DataFrame, measures=MEASURES, measure_type: str = MONEY_TYPE, tz: str = "UTC"
) -> DataFrame:
    """Replace `date` by its date in `tz` and each measure by `measure_type`, in place."""
    cols = []
    for c in trips.columns:
        if c in measures:
            cols.append(parse_number(c, measure_type).alias(c))
        elif c == "date":
            cols.append(epoch_text_to_date(c, tz).alias(c))
        else:
            cols.append(F.col(c))
    return trips.select(*cols)


def enrich_trips(
    trips: DataFrame,
    zones: DataFrame,
    broadcast_zones: bool | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    tz: str = "UTC",
    measure_type: str = MONEY_TYPE,
) -> DataFrame:
    """Trips with both zones attached, typed measures, a calendar date and its month.

    Keys must equal a `LocationID` exactly as text (`07` is not `7`; NULL never
    matches). Zone attributes are copied unchanged (`NA` stays text). Bad
    number text becomes NULL. `month` has no year, so Januaries of different
    years fall together, as the monthly reports expect.

    `tz` is the time zone of the trip date (UTC by default, never the
    session's). `measure_type` is the measures' type: exact `decimal(18,4)`
    by default; `"float"` narrows them to 32-bit floats as some older
    reports did, at the cost of exact sums.
    """
    if broadcast_zones is None:
        broadcast_zones = fits_broadcast(zones, max_broadcast_rows)
    out = lookup(trips, zones, "pickup_location", "LocationID", ZONE_ATTRS, "Pickup_",
                 broadcast=broadcast_zones)
    out = lookup(out, zones, "dropoff_location", "LocationID", ZONE_ATTRS, "Dropoff_",
                 broadcast=broadcast_zones)
    out = type_trip_fields(out, measure_type=measure_type, tz=tz)
    return out.withColumn("month", F.month("date"))
