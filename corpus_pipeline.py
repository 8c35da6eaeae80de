"""Prepares the documents of a data folder for training, stage by stage.

Each stage works on all rows that the one before it kept, and its result is written as
Parquet and read again, so a stopped run loses one stage at most and no plan grows with
the number of stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.llm.byte_repeats import cut_repeated_text
from ridelens.llm.jobs import table, tokenizer_file
from ridelens.llm.near_duplicates import drop_near_duplicates
from ridelens.llm.pair_encoding import encode_documents
from ridelens.llm.quality_rules import judge_documents
from ridelens.llm.source_mix import mix_sources
from ridelens.operators.lookup import fits_broadcast
from ridelens.sources.storage import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs).filter("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that others share; those with nothing left go."""
    return cut_repeated_text(docs).withColumn("n_chars", F.char_length("text").cast("long")).filter("n_chars > 0")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in an order in which the sources follow their target weights."""
    return mix_sources(docs).orderBy("slot", F.xxhash64("doc_id")).select(docs.columns)


def with_position(docs: DataFrame) -> DataFrame:
    """`docs`, read from files that Spark wrote in order, with each row's `position` in that order, from 0.

    Spark reads files by size and not in order, so the order is taken from the files' numbers. A column
    named `position` that `docs` already has is replaced.
    """
    name, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    files = docs.groupBy(name.alias("__file")).agg(F.count("*").alias("rows"))
    number = [F.regexp_extract("__file", pattern, 1).try_cast("long") for pattern in (r"^part-(\d+)", r"-c(\d+)\.")]
    before = F.sum("rows").over(Window.orderBy(*number, "__file")) - F.col("rows")
    files = files.select("__file", before.alias("__before"))
    placed = docs.select("*", name.alias("__name"), row.alias("__row")).join(F.broadcast(files) if fits_broadcast(files) else files, F.col("__name") == F.col("__file"))
    return placed.select(*[c for c in docs.columns if c != "position"], (F.col("__before") + F.col("__row")).alias("position"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their `position` in the mixed order, their token ids and the text these decode to."""
    # The workers still hold memory of the stages before, so they remember fewer chunks here.
    return encode_documents(with_position(docs), tokenizer_file("word_bpe_49k.json"), remembered=150_000)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("source mix", mix),
    ("pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns the encoded documents; `position` gives their mixed order."""
    folder = new_run_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
