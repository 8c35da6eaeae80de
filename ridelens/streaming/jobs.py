"""Streaming analyses of the trip feed.

Each function runs its streaming query over everything the feed holds so far
(trigger `availableNow`) and returns the current result. Running it again
later continues from its checkpoint: only new files are read, and nothing is
counted twice. All queries share stage 1 (first delivery of each event) and
read its trip table as their stream.

Lateness is judged per event: an event is late when it was received more than
`max_delay_seconds` (6 hours) after it happened. Windowed queries leave late
events out and drop old state with a watermark of the same bound; running
totals keep late events. The watermark follows the earlier of an event's own time
and its arrival, so an event dated in the future closes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast, lookup
from ridelens.operators.measures import category_counts, count_rows
from ridelens.operators.ranking import top_k
from ridelens.plans import graph as g
from ridelens.sources.batches import write_batch
from ridelens.sources.tables import ZONE_ATTRS
from ridelens.streaming.feed import (
    FEED_FIELDS,
    FeedStore,
    duplicate_report,
    latest_state,
    read_batches,
    run_changelog,
    run_first_delivery,
    run_split,
    run_to_end,
    trip_table,
    trips_stream,
)

HOUR = 3600
MAX_DELAY_SECONDS = 6 * HOUR
MICROS = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS
BUSINESSES = ("Uber", "Lyft")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def on_time(max_delay_seconds: int = MAX_DELAY_SECONDS) -> Column:
    """Event time known and received within the lateness bound."""
    return F.col("event_time").isNotNull() & (delay_micros() <= F.lit(max_delay_seconds * MICROS))


def late(max_delay_seconds: int = MAX_DELAY_SECONDS) -> Column:
    """Event time known and received after the lateness bound."""
    return F.col("event_time").isNotNull() & (delay_micros() > F.lit(max_delay_seconds * MICROS))


def load_trip_feed(spark: SparkSession, feed: DataFrame, store: FeedStore) -> DataFrame:
    """Append each event once (its first received copy) to the trip table; return the table."""
    run_first_delivery(feed, store)
    return trip_table(spark, store)


def _flagged_zones(stream: DataFrame, zones: DataFrame) -> DataFrame:
    small = fits_broadcast(zones)
    out = stream
    for end, key in (("Pickup_", "pickup_location"), ("Dropoff_", "dropoff_location")):
        side = zones.select(
            F.col("LocationID").alias(f"__{end}key"),
            F.lit(True).alias(f"__{end}ok"),
            *[F.col(a).alias(end + a) for a in ZONE_ATTRS],
        )
        side = F.broadcast(side) if small else side
        out = out.join(side, F.col(key) == F.col(f"__{end}key"), "left").drop(f"__{end}key")
    return out


ENRICHED_FIELDS = FEED_FIELDS + [f"Pickup_{a}" for a in ZONE_ATTRS] + [f"Dropoff_{a}" for a in ZONE_ATTRS]


def enrich_feed(spark: SparkSession, feed: DataFrame, zones: DataFrame, store: FeedStore) -> DataFrame:
    """Events with both zones attached; events with an unmatched end go to a side output."""
    run_first_delivery(feed, store)
    matched = F.col("__Pickup_ok").isNotNull() & F.col("__Dropoff_ok").isNotNull()
    folders = run_split(
        _flagged_zones(trips_stream(spark, store), zones),
        store,
        "enrich_feed",
        {
            "enriched": lambda b: b.where(matched).select(*ENRICHED_FIELDS),
            "unmatched": lambda b: b.where(~matched).select(*FEED_FIELDS),
        },
    )
    return read_batches(spark, folders["enriched"])


def unmatched_feed(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The side output of `enrich_feed`: events whose pickup or dropoff matches no zone."""
    return read_batches(spark, store.output("enrich_feed/unmatched"))


def monthly_trip_counts(spark: SparkSession, feed: DataFrame, store: FeedStore) -> DataFrame:
    """Running trips, profit and pay per business and UTC calendar month of the event."""
    run_first_delivery(feed, store)
    agg = (
        trips_stream(spark, store)
        .where(F.col("event_time").isNotNull())
        .groupBy("business", F.trunc(utc_date("event_time"), "month").alias("month_start"))
        .agg(
            count_rows().alias("trip_count"),
            F.sum("rideshare_profit").alias("profit_sum"),
            F.sum("driver_total_pay").alias("driver_pay_sum"),
        )
    )
    folder = run_changelog(agg, store, "monthly_trip_counts")
    return latest_state(spark, folder, ["business", "month_start"])


def _with_closing_time(stream: DataFrame, max_delay_seconds: int) -> DataFrame:
    """On-time events with `closing`, the watermarked time that never runs ahead of their arrival."""
    events = stream.where(on_time(max_delay_seconds)).withColumn("closing", F.least("event_time", "received_at"))
    return events.withWatermark("closing", f"{max_delay_seconds} seconds")


def window_starts(seconds: int, slide: int) -> Column:
    """Starts of the windows of `seconds`, one every `slide` seconds since the epoch, that hold `event_time`."""
    time, step = F.unix_micros("event_time"), F.lit(slide * MICROS)
    return F.transform(
        F.sequence(F.lit(0), F.lit(seconds // slide - 1)), lambda k: F.timestamp_micros(time - F.pmod(time, step) - k * step)
    )


def _windowed(
    spark: SparkSession,
    feed: DataFrame,
    store: FeedStore,
    name: str,
    keys: Sequence,
    seconds: int,
    slide: int,
    aggs: Sequence[Column],
    max_delay_seconds: int,
    zones: DataFrame | None = None,
) -> DataFrame:
    """Counts and sums per key and event-time window.

    State is kept per window and closing day, which are one for almost all events,
    and the parts of a window are added up when the result is read.
    """
    run_first_delivery(feed, store)
    s = _with_closing_time(trips_stream(spark, store), max_delay_seconds)
    if zones is not None:
        s = lookup(s, zones, "pickup_location", "LocationID", ZONE_ATTRS, "Pickup_")
    s = s.withColumn("window_start", F.explode(window_starts(seconds, slide)))
    agg = s.groupBy(*keys, "window_start", F.window("closing", "1 day").alias("closed_with")).agg(*aggs)
    part = [*keys, "window_start", "closed_with"]
    parts = latest_state(spark, run_changelog(agg, store, name), part)
    values = [c for c in parts.columns if c not in part]
    whole = parts.groupBy(*keys, "window_start").agg(*[F.sum(v).alias(v) for v in values])
    window_end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * MICROS))
    return whole.select(*keys, "window_start", window_end.alias("window_end"), *values)


def pickup_borough_hourly(
    spark: SparkSession, feed: DataFrame, zones: DataFrame, store: FeedStore,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Trips per pickup borough in one-hour event-time windows; late events left out."""
    return _windowed(
        spark, feed, store, "pickup_borough_hourly", ["Pickup_Borough"],
        HOUR, HOUR, [count_rows().alias("trip_count")], max_delay_seconds, zones,
    )


def pay_sliding_windows(
    spark: SparkSession, feed: DataFrame, store: FeedStore, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Trips and driver pay per business over 24-hour windows sliding every 6 hours."""
    return _windowed(
        spark, feed, store, "pay_sliding_windows", ["business"],
        24 * HOUR, 6 * HOUR,
        [count_rows().alias("trip_count"), F.sum("driver_total_pay").alias("pay_sum")],
        max_delay_seconds,
    )


def daily_wait(
    spark: SparkSession, feed: DataFrame, store: FeedStore, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Trips and mean wait per UTC event day; late events left out."""
    days = _windowed(
        spark, feed, store, "daily_wait", [], 24 * HOUR, 24 * HOUR,
        [
            count_rows().alias("trip_count"),
            F.sum("request_to_pickup").alias("wait_sum"),
            F.count("request_to_pickup").alias("wait_count"),
        ],
        max_delay_seconds,
    )
    return days.select(
        utc_date("window_start").alias("date"),
        "trip_count",
        F.try_divide(F.col("wait_sum"), F.col("wait_count").cast("double")).alias("avg_wait"),
    )


def zone_busy_spells(
    spark: SparkSession, feed: DataFrame, zones: DataFrame, store: FeedStore,
    gap_seconds: int = 1800, max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Spells in which a zone's pickups follow one another by less than `gap_seconds`; late events left out.

    The stream keeps the first and last pickup and their number for each zone and slot of `gap_seconds`. Pickups
    of one slot are always in one spell, so spells can be joined up from the slots when the result is
    read, however late an event closes a gap and however busy a zone is.
    """
    run_first_delivery(feed, store)
    s = _with_closing_time(trips_stream(spark, store), max_delay_seconds)
    s = lookup(s, zones, "pickup_location", "LocationID", ["LocationID", "Zone"], "__")
    s = s.withColumn("slot", F.explode(window_starts(gap_seconds, gap_seconds)))
    key = [F.col("__LocationID").alias("LocationID"), F.col("__Zone").alias("Zone"), "slot"]
    ends = [F.min("event_time").alias("first"), F.max("event_time").alias("last"), count_rows().alias("trips")]
    agg = s.groupBy(*key, F.window("closing", "1 day").alias("closed_with")).agg(*ends)
    parts = latest_state(spark, run_changelog(agg, store, f"zone_busy_spells_{gap_seconds}"), ["LocationID", "Zone", "slot", "closed_with"])
    slots = parts.groupBy("LocationID", "Zone", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("trips").alias("trips"))

    in_order = Window.partitionBy("LocationID", "Zone").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("begin", F.when(F.coalesce(pause >= gap_seconds * MICROS, F.lit(True)), F.col("first")))
    slots = slots.withColumn("spell_start", F.max("begin").over(in_order))
    return slots.groupBy("LocationID", "Zone", "spell_start").agg(F.max("last").alias("spell_end"), F.sum("trips").alias("trip_count"))


def late_events(
    spark: SparkSession, feed: DataFrame, store: FeedStore, max_delay_seconds: int = MAX_DELAY_SECONDS
) -> DataFrame:
    """Side output: events received after the lateness bound, with their delay in whole seconds."""
    run_first_delivery(feed, store)
    stream = trips_stream(spark, store).where(late(max_delay_seconds)).withColumn(
        "delay_seconds", F.floor(delay_micros() / F.lit(MICROS)).cast("bigint")
    )
    folders = run_split(stream, store, "late_events", {"late": lambda b: b})
    return read_batches(spark, folders["late"])


def top_zone_routes(
    spark: SparkSession, feed: DataFrame, zones: DataFrame, store: FeedStore,
    businesses: Sequence[str] = BUSINESSES, k: int = 10,
) -> DataFrame:
    """Running trips per zone-name route split by business; the `k` busiest routes."""
    run_first_delivery(feed, store)
    s = lookup(trips_stream(spark, store), zones, "pickup_location", "LocationID", ZONE_ATTRS, "Pickup_")
    s = lookup(s, zones, "dropoff_location", "LocationID", ZONE_ATTRS, "Dropoff_")
    names = [f"{b.lower()}_count" for b in businesses]
    route = F.concat(F.col("Pickup_Zone"), F.lit(" to "), F.col("Dropoff_Zone")).alias("Route")
    agg = s.groupBy(route).agg(*category_counts("business", businesses, names))
    folder = run_changelog(agg, store, "top_zone_routes")
    current = latest_state(spark, folder, ["Route"])
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return top_k(
        current.withColumn("total_count", total), [F.col("total_count").desc(), F.col("Route").asc_nulls_last()], k
    )


def earning_per_mile(spark: SparkSession, feed: DataFrame, store: FeedStore) -> DataFrame:
    """Running mean pay over mean trip length per time of day (late events count)."""
    run_first_delivery(feed, store)
    agg = (
        trips_stream(spark, store)
        .where(F.col("time_of_day").isNotNull())
        .groupBy("time_of_day")
        .agg(
            F.sum("driver_total_pay").alias("pay_sum"),
            F.count("driver_total_pay").alias("pay_count"),
            F.sum("trip_length").alias("length_sum"),
            F.count("trip_length").alias("length_count"),
        )
    )
    folder = run_changelog(agg, store, "earning_per_mile")
    current = latest_state(spark, folder, ["time_of_day"])
    pay = F.try_divide(F.col("pay_sum"), F.col("pay_count").cast("double"))
    length = F.try_divide(F.col("length_sum"), F.col("length_count").cast("double"))
    return current.select("time_of_day", F.try_divide(pay, length).alias("average_earning_per_mile"))


def feed_duplicates(spark: SparkSession, feed: DataFrame, store: FeedStore) -> DataFrame:
    """Events delivered more than once: how many copies and how far apart."""
    run_first_delivery(feed, store)
    return duplicate_report(spark, store)


def zone_rank_snapshots(
    spark: SparkSession,
    feed: DataFrame,
    zones: DataFrame,
    store: FeedStore,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
    reset_probability: float = 0.17,
    tol: float = 0.01,
) -> DataFrame:
    """Zone PageRank over the trips of each closed UTC event day, as days close.

    On-time events are counted per day and zone pair with a watermark of the
    lateness bound, in append mode, so counts are emitted once, when they can no
    longer change. Counts of events dated in the future come out before their
    day closes and wait for it in a table. Each micro-batch ranks all zones for the
    days it closed (all those days in the same PageRank rounds) and writes one row
    per (day, zone). Days still open are not shown; a day with nothing but such early
    events closes together with the next day that has others.
    """
    run_first_delivery(feed, store)
    counts = (
        _with_closing_time(trips_stream(spark, store), max_delay_seconds)
        .groupBy(
            F.window("closing", "1 day").alias("window"),
            utc_date("event_time").alias("day"),
            F.col("pickup_location").alias("src"),
            F.col("dropoff_location").alias("dst"),
        )
        .agg(count_rows().alias("trips"))
    )
    vertices = g.zone_vertices(zones)
    folder, settled = store.output("zone_rank_snapshots"), store.output("zone_day_counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(utc_date("window.start").alias("closed"), "day", "src", "dst", "trips"), settled, batch_id)
        known = read_batches(spark, settled, with_batch=True).where(F.col("batch_id") <= batch_id)
        earlier = F.max(F.when(F.col("batch_id") < batch_id, F.col("closed")))
        before, now = known.agg(earlier, F.max("closed")).first()
        if now is None or now == before:
            return
        days = known.where((F.col("day") <= F.lit(now)) & (F.lit(before is None) | (F.col("day") > F.lit(before))))
        day_edges = days.groupBy("day", "src", "dst").agg(F.sum("trips").alias("trips")).persist()
        graph = g.Graph(vertices, day_edges)
        ranks = g.pagerank_per_group(
            graph, "day", reset_probability, tol, weight="trips"
        )
        write_batch(ranks.select("day", "id", "pagerank"), folder, batch_id)
        day_edges.unpersist()

    run_to_end(counts.writeStream.outputMode("append").foreachBatch(write), store.checkpoint("zone_rank_snapshots"))
    schema = "day date, id string, pagerank double"
    return read_batches(spark, folder, schema)
