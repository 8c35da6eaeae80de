"""Streaming feed pipeline: results against plain SQL, restarts, and redelivery."""

from __future__ import annotations

import datetime
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridelens.jobs import streams as stream_jobs
from ridelens.plans.statements import sql_statement
from ridelens.sources.tables import FEED_SCHEMA
from ridelens.streaming import jobs
from ridelens.streaming.feed import FeedStore, read_feed
from tests.conftest import assert_same_rows, data_dir, duck

EXACT = [
    "stream_load_trip_feed",
    "stream_enrich_feed",
    "stream_pickup_borough_hourly",
    "stream_late_events",
    "stream_top_zone_routes",
    "stream_feed_duplicates",
]
FLOAT_SUMS = [
    "stream_monthly_trip_counts",
    "stream_pay_sliding_windows",
    "stream_daily_wait",
    "stream_earning_per_mile",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT + FLOAT_SUMS)
def test_stream_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    actual = getattr(stream_jobs, name)(spark, folder).toPandas()
    expected = duck(folder).execute(sql_statement(name)).df()
    ordered = name == "stream_top_zone_routes"
    assert_same_rows(actual, expected, ordered=ordered, rel=1e-9 if name in FLOAT_SUMS else 0.0)


def _feed_table(spark, folder):
    return spark.read.parquet(os.path.join(folder, "trip_feed.parquet")).orderBy("received_at", "event_id")


def _write_files(rows, folder, parts, start=0):
    """Write feed rows as `parts` Parquet files in arrival order, oldest first."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(
        [
            ("event_id", pa.int64()), ("business", pa.string()), ("pickup_location", pa.string()),
            ("dropoff_location", pa.string()), ("time_of_day", pa.string()), ("trip_length", pa.float64()),
            ("request_to_pickup", pa.float64()), ("driver_total_pay", pa.float64()),
            ("rideshare_profit", pa.float64()), ("event_time", pa.timestamp("us", tz="UTC")),
            ("received_at", pa.timestamp("us", tz="UTC")),
        ]
    )
    size = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        cols = {name: [r[j] for r in chunk] for j, name in enumerate(schema.names)}
        pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"feed-{start + i:04d}.parquet"))
        mtime = time.time() - 1000 + start + i
        os.utime(os.path.join(folder, f"feed-{start + i:04d}.parquet"), (mtime, mtime))


def test_restart_gives_the_same_table(spark, scratch_dir):
    rows = [tuple(r) for r in _feed_table(spark, data_dir("sf0.001")).collect()]
    half = len(rows) // 2
    src = os.path.join(scratch_dir, "landing")
    _write_files(rows[:half], src, 3)

    interrupted = FeedStore(os.path.join(scratch_dir, "interrupted"))
    jobs.load_trip_feed(spark, read_feed(spark, src, max_files_per_trigger=1), interrupted)
    _write_files(rows[half:], src, 3, start=3)
    first_run = jobs.load_trip_feed(spark, read_feed(spark, src, max_files_per_trigger=1), interrupted)
    rerun = jobs.load_trip_feed(spark, read_feed(spark, src), interrupted)

    whole = FeedStore(os.path.join(scratch_dir, "whole"))
    straight = jobs.load_trip_feed(spark, read_feed(spark, src), whole)

    expected = duck(data_dir("sf0.001")).execute(sql_statement("stream_load_trip_feed")).df()
    for table in (first_run, rerun, straight):
        assert_same_rows(table.toPandas(), expected)
    # Windowed results resume from the same stage-1 table too.
    a = jobs.pickup_borough_hourly(spark, read_feed(spark, src), _zones(spark), interrupted)
    b = jobs.pickup_borough_hourly(spark, read_feed(spark, src), _zones(spark), whole)
    assert_same_rows(a.toPandas(), b.toPandas())


def _zones(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "zone_lookup.parquet"))


def test_first_copy_wins_within_and_across_batches(spark, scratch_dir):
    # Made-up events: event 1 is redelivered inside the same file and again in a later file;
    # event 2 once; event 3 arrives 10 hours after it happened.
    t0 = datetime.datetime(2023, 3, 1, 8, 0, tzinfo=datetime.timezone.utc)
    h = datetime.timedelta(hours=1)
    base = ("Uber", "1", "2", "morning", 2.0, 100.0, 10.0, 1.0)
    rows_a = [
        (1, *base, t0, t0 + 0.5 * h),
        (1, *base, t0, t0 + 0.1 * h),
        (2, *base, t0, t0 + 0.2 * h),
    ]
    rows_b = [(1, *base, t0, t0 + 3 * h), (3, *base, t0, t0 + 10 * h)]
    src = os.path.join(scratch_dir, "landing")
    _write_files(rows_a, src, 1)
    _write_files(rows_b, src, 1, start=1)
    store = FeedStore(os.path.join(scratch_dir, "store"))
    feed = read_feed(spark, src, max_files_per_trigger=1)
    table = {r.event_id: r for r in jobs.load_trip_feed(spark, feed, store).collect()}
    assert sorted(table) == [1, 2, 3]
    assert table[1].received_at == (t0 + 0.1 * h).replace(tzinfo=None)
    dups = {r.event_id: (r.copies, r.first_received, r.last_received)
            for r in jobs.feed_duplicates(spark, feed, store).collect()}
    assert dups == {1: (3, (t0 + 0.1 * h).replace(tzinfo=None), (t0 + 3 * h).replace(tzinfo=None))}
    late = jobs.late_events(spark, feed, store).collect()
    assert [(r.event_id, r.delay_seconds) for r in late] == [(3, 36000)]
    hourly = jobs.pickup_borough_hourly(spark, feed, _zones(spark), store).collect()
    assert sum(r.trip_count for r in hourly) == 2


def test_declared_schema_is_used(spark, scratch_dir):
    src = os.path.join(scratch_dir, "empty")
    os.makedirs(src)
    stream = read_feed(spark, src)
    assert stream.isStreaming and stream.schema == FEED_SCHEMA


def test_zone_rank_snapshots_equal_batch_ranks_of_closed_days(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from ridelens.plans import graph as g
    from ridelens.streaming.jobs import on_time, utc_date

    folder = data_dir("sf0.001")
    got = stream_jobs.stream_zone_rank_snapshot(spark, folder).cache()

    feed = spark.read.parquet(os.path.join(folder, "trip_feed.parquet"))
    first = feed.withColumn(
        "__n", F.row_number().over(Window.partitionBy("event_id").orderBy("received_at"))
    ).where(F.col("__n") == 1)
    kept = first.where(on_time()).withColumn("day", utc_date("event_time"))
    watermark = kept.agg(F.max("event_time")).first()[0] - datetime.timedelta(hours=6)
    # A day is closed once the watermark has passed its end.
    closed = kept.where(F.col("day") < F.lit(watermark.date()))
    days = sorted(r.day for r in closed.select("day").distinct().collect())
    assert sorted(r.day for r in got.select("day").distinct().collect()) == days

    edges = closed.select("day", F.col("pickup_location").alias("src"), F.col("dropoff_location").alias("dst"))
    want = g.pagerank_per_group(g.Graph(g.zone_vertices(_zones(spark)), edges), "day")
    mine = {(r.day, r.id): r.pagerank for r in got.collect()}
    theirs = {(r.day, r.id): r.pagerank for r in want.collect()}
    assert mine.keys() == theirs.keys()
    for k in theirs:
        assert mine[k] == pytest.approx(theirs[k], rel=1e-9)
    got.unpersist()


def test_enriched_and_unmatched_outputs_cover_every_event(spark):
    from ridelens.streaming.jobs import unmatched_feed

    folder = data_dir("odd")
    enriched = stream_jobs.stream_enrich_feed(spark, folder)
    side = unmatched_feed(spark, stream_jobs.feed_store(spark, folder))
    events = spark.read.parquet(os.path.join(folder, "trip_feed.parquet")).select("event_id").distinct().count()
    assert enriched.count() + side.count() == events
    assert enriched.join(side, "event_id", "inner").count() == 0
    assert side.where("pickup_location IS NULL OR dropoff_location IS NULL").count() > 0
