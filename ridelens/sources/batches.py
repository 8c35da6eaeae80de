"""Micro-batch outputs that are written exactly once.

Streaming jobs write each micro-batch's rows into a folder named by the batch
id. The rows are written to a hidden folder first, which is renamed when it is
complete, so a stream that reads these outputs never sees half a batch. A replayed
batch (after a restart from the checkpoint) produces the same rows, so a
batch whose folder is complete is skipped. What an interrupted write left behind
stays hidden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.storage import finished_folders, move_folder, path_exists

BATCH_COL = "batch_id"
# Spark's readers skip names that start with an underscore.
PENDING = "_pending"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to `folder/batch_id=N`, unless that write already completed."""
    spark, folder = df.sparkSession, folder.rstrip("/")
    target = f"{folder}/{BATCH_COL}={batch_id}"
    if path_exists(spark, f"{target}/_SUCCESS"):
        return
    if path_exists(spark, target):
        # Some object stores rename file by file; a rename cut short is written again in place.
        df.write.mode("overwrite").parquet(target)
        return
    pending = f"{folder}/{PENDING}/{uuid.uuid4().hex}"
    df.write.parquet(pending)
    move_folder(spark, pending, target)


def read_batches(spark: SparkSession, folder: str, schema=None, with_batch: bool = False) -> DataFrame:
    """All rows of the completed batches under `folder`.

    With a `schema`, a folder without completed batches gives no rows. `with_batch` adds the batch id.
    """
    folder = folder.rstrip("/")
    finished = finished_folders(spark, f"{folder}/{BATCH_COL}=*")
    if not finished and schema is not None and not with_batch:
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    reader = reader.option("basePath", folder) if with_batch else reader.option("recursiveFileLookup", "true")
    return reader.parquet(*(finished or [folder]))
