"""Loading raw trip files into a typed trip table, once per file.

Raw trips arrive as CSV files in which every field is text. Loading types the
date and the money and distance fields, keeps every row whose text can be
read, and sends the rest, unchanged and with the names of the failing
fields, to a quarantine folder. Good plus quarantined rows are exactly the
input rows.

`incremental_trip_load` runs the same load over the files that arrived since
its last run, as a file stream whose checkpoint records the files taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.parsing import MONEY_TYPE, epoch_text_to_date, parse_number
from ridelens.plans.quality import CHECKED_FIELDS
from ridelens.sources.batches import read_batches, write_batch
from ridelens.sources.csv import TIMESTAMP_FORMAT, read_csv_rows, read_csv_text, read_csv_text_stream
from ridelens.sources.storage import new_run_folder, remove_run_folder
from ridelens.sources.tables import TRIP_COLUMNS

TYPED_MEASURES = ("trip_length", "request_to_pickup", "passenger_fare", "driver_total_pay", "rideshare_profit")
# Folder, beside the batches, that records the source files each batch loaded.
LOADED_FILES = "_loaded_files"

# Schema of the typed trip table.
TYPED_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.DateType() if c == "date"
            else T.TimestampType() if c == "received_at"
            else T.DecimalType(18, 4) if c in TYPED_MEASURES
            else T.StringType(),
        )
        for c in TRIP_COLUMNS
    ]
)


def read_trip_files(spark: SparkSession, path: str | list[str], line_breaks: bool = True) -> DataFrame:
    """Raw trip CSV files with a header: every field text, `received_at` a timestamp.

    With `line_breaks` quoted values may hold them. Files that have some are read by one task each, others are
    split over many. Turn it off for files that have one row on each line, which saves looking through them first.
    """
    raw = read_csv_rows(spark, path) if line_breaks else read_csv_text(spark, path)
    cols = []
    for c in raw.columns:
        if c == "received_at":
            cols.append(F.try_to_timestamp(F.col(c), F.lit(TIMESTAMP_FORMAT)).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def typed_trips(raw: DataFrame) -> DataFrame:
    """Raw trip rows with `date` as a UTC date and the money and distance fields as decimals."""
    return raw.select(*[_typed(c).alias(c) for c in raw.columns])


def _typed(name: str) -> Column:
    if name in TYPED_MEASURES:
        return parse_number(name, MONEY_TYPE)
    return epoch_text_to_date(name) if name == "date" else F.col(name)


def judged_trips(raw: DataFrame) -> DataFrame:
    """Typed trip rows; those with unreadable fields keep their texts and the fields' names in `__bad`, null elsewhere.

    Each text is parsed once, for its value and for the verdict.
    """
    parsed = raw.select("*", *[_typed(c).alias(f"__{c}") for c in CHECKED_FIELDS])
    failed = [F.when((F.col(c) != "") & F.col(f"__{c}").isNull(), F.lit(c)) for c in CHECKED_FIELDS]
    parsed = parsed.withColumn("bad_fields", F.filter(F.array(*failed), lambda name: name.isNotNull()))
    values = [F.col(f"__{c}").alias(c) if c in CHECKED_FIELDS else F.col(c) for c in raw.columns]
    return parsed.select(*values, F.when(F.size("bad_fields") > 0, F.struct(*raw.columns, "bad_fields")).alias("__bad"))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (typed good rows, bad rows with `bad_fields`)."""
    return split_judged(judged_trips(raw))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of `judged_trips`, split into typed good rows and bad ones as they were."""
    return judged.where("__bad IS NULL").drop("__bad"), judged.where("__bad IS NOT NULL").select("__bad.*")


def load_trip_records(
    spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Validate `raw`, write the typed table and the quarantine, return the typed table as written.

    The raw rows are read and judged once; both outputs come from a copy in the shared working folder, which
    is removed when they are written.
    """
    judged = new_run_folder(spark, "judged_trips")
    judged_trips(raw).write.parquet(judged)
    good, bad = split_judged(spark.read.parquet(judged))
    good.write.mode(mode).parquet(table_path)
    bad.write.mode(mode).parquet(quarantine_path)
    remove_run_folder(spark, judged)
    return spark.read.parquet(table_path).select(*[c for c in raw.columns])


def load_trip_files(
    spark: SparkSession, path: str, table_path: str, quarantine_path: str, mode: str = "errorifexists", line_breaks: bool = True
) -> DataFrame:
    """`load_trip_records` for the raw CSV files under `path`; `line_breaks` as in `read_trip_files`."""
    return load_trip_records(spark, read_trip_files(spark, path, line_breaks), table_path, quarantine_path, mode)


def incremental_trip_load(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load the trip CSV files that arrived in `landing_path` since the last run.

    The landing folder is read as a file stream: its checkpoint (in
    `checkpoint_path`) records which files have been taken, so a run lists
    the folder and parses only new files, each whole and once. Each
    micro-batch is validated like `load_trip_records`; its typed rows and its
    quarantined rows are written to folders named by the batch id, and a
    batch whose write already completed is not written again. Running again
    with no new files changes nothing; a run stopped part way resumes from
    the checkpoint with the same final table as one uninterrupted run.
    `line_breaks` is as in `read_trip_files`.
    Returns the typed table.
    """
    raw = read_csv_text_stream(spark, landing_path, TRIP_COLUMNS, max_files_per_trigger, line_breaks)
    raw = raw.withColumn("received_at", F.try_to_timestamp(F.col("received_at"), F.lit(TIMESTAMP_FORMAT)))

    def write(batch: DataFrame, batch_id: int) -> None:
        judged = new_run_folder(spark, "judged_trips")
        judged_trips(batch).write.parquet(judged)
        rows = spark.read.parquet(judged)
        good, bad = split_judged(rows)
        write_batch(good, table_path, batch_id)
        write_batch(bad, quarantine_path, batch_id)
        write_batch(rows.select("source_file").distinct(), f"{table_path}/{LOADED_FILES}", batch_id)
        remove_run_folder(spark, judged)

    query = (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return loaded_table(spark, table_path)


def loaded_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed trip table written by `incremental_trip_load` (empty before the first load)."""
    return read_batches(spark, table_path, TYPED_SCHEMA).select(*TRIP_COLUMNS)


def loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The source files loaded so far, with the batch that loaded them."""
    return read_batches(spark, f"{table_path}/{LOADED_FILES}", with_batch=True)
