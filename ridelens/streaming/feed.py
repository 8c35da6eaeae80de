"""The trip feed as a two-stage Structured Streaming pipeline.

The feed delivers each trip event at least once: a redelivered event repeats
its `event_id` and fields with a later `received_at`. Events arrive in
`received_at` order, some long after they happened.

Stage 1 (`run_first_delivery`) keeps one row per event, its first received
copy. A streaming aggregation keyed by `event_id` holds, in the state store,
the earliest copy (`min_by` on `received_at`), the number of copies and the
first and latest micro-batch in which the event was seen. In `foreachBatch`
the events first seen in the current batch are written to the trip table,
each batch into its own folder; the per-event copy counts go to a duplicates
log. All work is in the JVM; the state is partitioned by `event_id` across
the cluster.

Stage 2 reads the trip table as a stream (every event exactly once) and runs
the windowed and running aggregations with ordinary streaming state:
watermarks close event-time windows after the lateness bound, and updated
groups are appended to a changelog whose latest row per key is the current
result. Every output is written per micro-batch into a folder named by the
batch id, and a batch whose folder is already complete is not written again,
so a restarted query (from its checkpoint) neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.sources.batches import BATCH_COL, read_batches, write_batch
from ridelens.sources.tables import FEED_SCHEMA

FEED_FIELDS = FEED_SCHEMA.fieldNames()


# --- Sources and idempotent batch outputs ---------------------------------------------


def read_feed(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """The feed as a stream of Parquet files under `path`, with the declared schema.

    Files are taken oldest first, so arrival order is kept across
    micro-batches; `file_glob` limits which file names are read. A backlog is
    split into micro-batches of at most `max_files_per_trigger` files, so a
    restart after a long stop does not build one huge batch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def latest_state(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """The current result of an updating aggregation: the latest changelog row per key.

    An aggregation (`max_by` on the batch id), so a key updated in many
    batches is reduced on the map side like any other.
    """
    log = read_batches(spark, changelog, with_batch=True)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_COL).alias("__latest"))
    return latest.select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in values])


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer, process everything available, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- Stage 1: first delivery of each event ----------------------------------------------


class FeedStore:
    """Folder layout of one feed pipeline under a shared root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.trips = f"{self.root}/trips"
        self.duplicates = f"{self.root}/duplicates_log"
        self.checkpoints = f"{self.root}/checkpoints"

    def output(self, name: str) -> str:
        return f"{self.root}/outputs/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"


def first_delivery_state(feed: DataFrame) -> DataFrame:
    """Per event: its first received copy, copy count, receive times and batch marks.

    `current_timestamp()` is the micro-batch's own timestamp, so `first_batch`
    equals `last_batch` exactly for events whose first copy came in this batch.
    """
    fields = [c for c in FEED_FIELDS if c != "event_id"]
    return (
        feed.withColumn("__batch_ts", F.current_timestamp())
        .groupBy("event_id")
        .agg(
            F.min_by(F.struct(*fields), "received_at").alias("first"),
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.min("__batch_ts").alias("first_batch"),
            F.max("__batch_ts").alias("last_batch"),
        )
    )


def run_first_delivery(feed: DataFrame, store: FeedStore) -> None:
    """Stage 1: append each event's first received copy to the trip table, once."""

    def write(updated: DataFrame, batch_id: int) -> None:
        # Both outputs read the batch; a second read recomputes it from the same
        # state version, so the two outputs always agree.
        new = updated.where(F.col("first_batch") == F.col("last_batch")).select("event_id", "first.*")
        write_batch(new.select(*FEED_FIELDS), store.trips, batch_id)
        dups = updated.where(F.col("copies") > 1).select(
            "event_id", "copies", "first_received", "last_received"
        )
        write_batch(dups, store.duplicates, batch_id)

    writer = first_delivery_state(feed).writeStream.outputMode("update").foreachBatch(write)
    run_to_end(writer, store.checkpoint("first_delivery"))


def trip_table(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The deduplicated trip table written by stage 1."""
    return read_batches(spark, store.trips, FEED_SCHEMA)


def trips_stream(spark: SparkSession, store: FeedStore) -> DataFrame:
    """The deduplicated trip table read as a stream (stage 2 input)."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        .parquet(store.trips)
    )


def duplicate_report(spark: SparkSession, store: FeedStore) -> DataFrame:
    """Events delivered more than once: copies and first and last receive time."""
    return latest_state(spark, store.duplicates, ["event_id"])


# --- Stage 2 helpers ---------------------------------------------------------------------


def run_changelog(aggregated: DataFrame, store: FeedStore, name: str) -> str:
    """Run an updating aggregation, appending each batch's updated groups to a changelog."""
    folder = store.output(name)

    def write(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated, folder, batch_id)

    run_to_end(
        aggregated.writeStream.outputMode("update").foreachBatch(write), store.checkpoint(name)
    )
    return folder


def run_split(
    stream: DataFrame, store: FeedStore, name: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]
) -> dict[str, str]:
    """Run an append-only stream, writing each batch to several outputs (a main and side outputs)."""
    folders = {k: store.output(f"{name}/{k}") for k in outputs}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for k, select in outputs.items():
            write_batch(select(batch), folders[k], batch_id)
        batch.unpersist()

    run_to_end(stream.writeStream.outputMode("append").foreachBatch(write), store.checkpoint(name))
    return folders
