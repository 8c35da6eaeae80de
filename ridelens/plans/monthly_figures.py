"""A stored table of monthly figures that each run brings up to date from new trip files alone.

Each run reduces the trips of files that were not counted before to one row for each file, business and month,
and writes these in one step together with the names of the files. So a file is either counted whole or not
at all, however a run ends. The table itself is the sum of all such rows, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.operators.lookup import fits_broadcast
from ridelens.operators.measures import count_rows
from ridelens.plans.enrich import enrich_trips
from ridelens.sources.batches import BATCH_COL, read_batches, write_batch
from ridelens.sources.storage import finished_folders

PARTS = (
    "source_file string, business string, month_start date, trip_count bigint, profit decimal(38,4), driver_pay decimal(38,4), "
    "wait decimal(38,4), waits bigint"
)


def counted_files(spark, folder: str) -> DataFrame:
    """The source files that the table in `folder` covers."""
    return read_batches(spark, f"{folder}/parts", PARTS).select("source_file").distinct()


def _parts(new: DataFrame, zones: DataFrame) -> DataFrame:
    """Sums of each file, business and month, and one row without a month for each file."""
    dated = enrich_trips(new, zones).where("date IS NOT NULL")
    figures = dated.groupBy("source_file", "business", F.trunc("date", "month").alias("month_start")).agg(
        count_rows().alias("trip_count"),
        F.sum("rideshare_profit").alias("profit"),
        F.sum("driver_total_pay").alias("driver_pay"),
        F.sum("request_to_pickup").alias("wait"),
        F.count("request_to_pickup").alias("waits"),
    )
    files = new.select("source_file").distinct()
    typed = [F.col(c).cast(kind).alias(c) for c, kind in (part.split() for part in PARTS.split(", "))]
    return figures.unionByName(files, allowMissingColumns=True).select(*typed)


def refresh_monthly_figures(trips: DataFrame, zones: DataFrame, folder: str) -> DataFrame:
    """Count the trips of files not counted yet, store the table anew, and return it.

    One row per business and calendar month: trips, exact sums of profit and driver pay, and the mean wait.
    `trips` holds whole files, told apart by `source_file`; rows repeated inside a file count. Trips without a date
    are left out. One run at a time may work on a `folder`: of two, one fails and has to run again.
    """
    spark, folder = trips.sparkSession, folder.rstrip("/")
    counted = counted_files(spark, folder)
    new = trips.join(F.broadcast(counted) if fits_broadcast(counted) else counted, "source_file", "left_anti")
    runs = len(finished_folders(spark, f"{folder}/parts/{BATCH_COL}=*"))
    if not new.isEmpty():
        write_batch(_parts(new, zones), f"{folder}/parts", runs)
        runs += 1
    total = read_batches(spark, f"{folder}/parts", PARTS).where("month_start IS NOT NULL").groupBy("business", "month_start").agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum("profit").cast("double").alias("profit_sum"),
        F.sum("driver_pay").cast("double").alias("driver_pay_sum"),
        F.try_divide(F.sum("wait").cast("double"), F.sum("waits").cast("double")).alias("avg_wait"),
    )
    # Also stores the table of a run that was stopped after counting.
    write_batch(total.coalesce(1), f"{folder}/table", runs)
    return spark.read.schema(total.schema).parquet(f"{folder}/table/{BATCH_COL}={runs}")
