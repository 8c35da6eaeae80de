"""Feeds of several files, events dated in the future, raw CSV files and reports made from them."""

from __future__ import annotations

import datetime
import os

import pytest
from ridelens.jobs import reports as report_jobs
from ridelens.jobs import streams
from ridelens.plans.statements import sql_statement
from ridelens.sources.batches import read_batches, write_batch
from ridelens.sources.csv import write_csv
from ridelens.sources.loading import TRIP_COLUMNS, incremental_trip_load, load_trip_files
from ridelens.streaming import jobs
from ridelens.streaming.feed import FeedStore, read_feed
from tests import golden
from tests.conftest import assert_same_rows, data_dir, duck
from tests.test_streaming import _write_files, _zones

START = datetime.datetime(2023, 3, 1, 8, 0, tzinfo=datetime.timezone.utc)
HOUR = datetime.timedelta(hours=1)


def _event(number, happened, received):
    # Made-up event; times in hours after START.
    return (number, "Uber", "1", "2", "morning", 2.0, 100.0, 10.0, 1.0, START + happened * HOUR, START + received * HOUR)


def test_feed_folder_grows_and_a_replaced_file_is_a_new_feed(spark, scratch_dir):
    path = os.path.join(scratch_dir, "parts", "trip_feed.parquet")
    _write_files([_event(1, 0, 0.1)], path, 1)
    assert streams.stream_load_trip_feed(spark, os.path.dirname(path)).count() == 1
    _write_files([_event(2, 1, 1.1), _event(1, 0, 1.2)], path, 1, start=1)
    assert sorted(r.event_id for r in streams.stream_load_trip_feed(spark, os.path.dirname(path)).collect()) == [1, 2]

    single = os.path.join(scratch_dir, "single")
    for events in ([_event(1, 0, 0.1)], [_event(5, 0, 0.1), _event(6, 0, 0.2)]):
        _write_files(events, single, 1)
        os.replace(os.path.join(single, "feed-0000.parquet"), os.path.join(single, "trip_feed.parquet"))
        assert {r.event_id for r in streams.stream_load_trip_feed(spark, single).collect()} == {e[0] for e in events}


def test_an_event_dated_in_the_future_closes_no_window(spark, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    # Event 1 is dated 10 days ahead; events 2 and 3 arrive later and on time; events 4 and 5 let days close.
    events = [_event(1, 240, 0.1), _event(2, 1, 1.1), _event(3, 2, 2.1), _event(4, 300, 300.1), _event(5, 400, 400.1)]
    for number, event in enumerate(events):
        _write_files([event], src, 1, start=number)
    store = FeedStore(os.path.join(scratch_dir, "store"))
    feed = read_feed(spark, src, max_files_per_trigger=1)
    jobs.load_trip_feed(spark, feed, store)
    hourly = jobs.pickup_borough_hourly(spark, feed, _zones(spark), store).collect()
    assert sorted(r.trip_count for r in hourly) == [1] * 5
    days = {str(r.date): r.trip_count for r in jobs.daily_wait(spark, feed, store).collect()}
    assert days == {"2023-03-01": 2, "2023-03-11": 1, "2023-03-13": 1, "2023-03-18": 1}
    assert sum(r.trip_count for r in jobs.pay_sliding_windows(spark, feed, store).collect()) == 20
    ranked = jobs.zone_rank_snapshots(spark, feed, _zones(spark), store)
    assert sorted(str(r.day) for r in ranked.select("day").distinct().collect()) == ["2023-03-01", "2023-03-11", "2023-03-13"]


def test_unfinished_batches_are_not_read(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "out")
    write_batch(spark.range(5), folder, 0)
    spark.range(7).write.parquet(f"{folder}/batch_id=1")
    os.remove(f"{folder}/batch_id=1/_SUCCESS")
    assert read_batches(spark, folder).count() == 5
    write_batch(spark.range(7), folder, 1)
    write_batch(spark.range(7), folder, 1)
    assert read_batches(spark, folder).count() == 12


def test_line_breaks_and_headers_of_raw_files(spark, scratch_dir):
    trips = golden.trips(spark)
    broken = trips.replace({"morning": "mor\nning"}, subset=["time_of_day"])
    raw, paths = os.path.join(scratch_dir, "raw"), [os.path.join(scratch_dir, n) for n in ("table", "bad", "checkpoint")]
    write_csv(broken.select(*TRIP_COLUMNS), raw)
    table = load_trip_files(spark, raw, *paths[:2])
    assert table.count() + spark.read.parquet(paths[1]).count() == trips.count()
    assert table.where("time_of_day LIKE 'mor%ning'").count() == table.where("time_of_day LIKE 'mor%'").count() > 0

    turned = os.path.join(scratch_dir, "turned")
    write_csv(trips.select(*reversed(TRIP_COLUMNS)), turned)
    with pytest.raises(Exception, match="header"):
        incremental_trip_load(spark, turned, *[p + "2" for p in paths])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatement_matches_sql(spark, scale):
    actual = report_jobs.closed_month_restatement(spark, data_dir(scale)).toPandas()
    assert_same_rows(actual, duck(data_dir(scale)).execute(sql_statement("closed_month_restatement")).df())
