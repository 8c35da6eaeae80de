"""Streaming jobs on a data folder whose `trip_feed.parquet` is the feed.

The feed may be one file or a folder to which part files are added. Each job
keeps its checkpoints and outputs under a folder of the session's shared working
folder named after the feed, so repeated calls resume instead of starting over. A
single file that was replaced is a new feed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.storage import file_version, job_folder
from ridelens.sources.tables import table_path, zone_lookup
from ridelens.streaming import jobs
from ridelens.streaming.feed import FeedStore, read_feed


def feed_store(spark: SparkSession, data_dir: str) -> FeedStore:
    version = file_version(spark, table_path(data_dir, "trip_feed"))
    tag = hashlib.sha1(f"{data_dir.rstrip('/')} {version}".encode()).hexdigest()[:12]
    return FeedStore(job_folder(spark, "feed", tag))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "trip_feed")
    if file_version(spark, path) is None:
        return read_feed(spark, path)
    # A stream reads folders, so a single file is picked from its folder by name.
    return read_feed(spark, data_dir, file_glob=path.rsplit("/", 1)[1])


def stream_load_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_trip_feed(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_enrich_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.enrich_feed(spark, feed(spark, data_dir), zone_lookup(spark, data_dir), feed_store(spark, data_dir))


def stream_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.monthly_trip_counts(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_pickup_borough_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.pickup_borough_hourly(
        spark, feed(spark, data_dir), zone_lookup(spark, data_dir), feed_store(spark, data_dir)
    )


def stream_pay_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.pay_sliding_windows(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_daily_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_wait(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_zone_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.zone_busy_spells(spark, feed(spark, data_dir), zone_lookup(spark, data_dir), feed_store(spark, data_dir))


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.late_events(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_top_zone_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.top_zone_routes(
        spark, feed(spark, data_dir), zone_lookup(spark, data_dir), feed_store(spark, data_dir)
    )


def stream_earning_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.earning_per_mile(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_duplicates(spark, feed(spark, data_dir), feed_store(spark, data_dir))


def stream_zone_rank_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.zone_rank_snapshots(
        spark, feed(spark, data_dir), zone_lookup(spark, data_dir), feed_store(spark, data_dir)
    )
