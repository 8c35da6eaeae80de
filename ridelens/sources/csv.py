"""CSV source and sink.

Trip and zone files are comma-separated text with a header row. Reading never
infers types: every column is text, so the typing rules of the jobs decide
what a value means. Writing keeps values exactly: spaces around values are
not trimmed, quotes are doubled as in RFC 4180, an empty text is written as
`""` and a NULL as an empty field, so both read back as they were written.
Any Hadoop path works, including object stores (`s3a://...`) whose access is
configured on the cluster through `spark.hadoop.fs.s3a.*` settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for a quoted empty field while reading, so it is told apart from an
# empty (NULL) field; it is turned back into empty text right after.
_EMPTY_MARK = "\u0001"

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8"}


def _text_reader(reader, multi_line: bool = False):
    return (
        reader.options(**_COMMON)
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .option("multiLine", str(multi_line).lower())
        # Columns are never matched by position alone: a file with another header is an error.
        .option("enforceSchema", "false")
        .option("emptyValue", _EMPTY_MARK)
    )


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c) for c in df.columns]
    )


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read CSV files (a folder, a file or a list of them) with a header; every column is text.

    Only an empty field reads as NULL; a quoted empty value reads as empty
    text. `multi_line` allows quoted values that span lines, at the cost of
    reading each file in one task. Without it, a large file is split over many tasks.
    """
    return _restore_empty(_text_reader(spark.read, multi_line).csv(path))


def _no_row_of_its_own() -> Column:
    """Whether a line of text may be part of a longer row, or be read in another way than within its file."""
    quoted = r'(?<![^,"])"[^"]*+"(?![^,"\r])'
    rest = F.regexp_replace("value", quoted, "")
    return rest.contains('"') | F.col("value").rlike(r"\r[^\n]|^[\x00-\x20]+\z")


def read_csv_rows(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Like `read_csv_text` with `multi_line`, but only files with line breaks inside values are read by one task each.

    The lines are looked through first. Files in which each one is a row are split over many tasks.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    files = [row[0] for row in lines.filter(_no_row_of_its_own()).select("_metadata.file_path").distinct().collect()]
    whole = _text_reader(spark.read, True).csv(path)
    split = _text_reader(spark.read, False).schema(whole.schema).csv(path)
    if files:
        among = F.col("_metadata.file_path").isin(files)
        split = split.filter(~among).union(whole.filter(among))
    return _restore_empty(split)


def read_csv_text_stream(
    spark: SparkSession, path: str, columns, max_files_per_trigger: int | None = None, multi_line: bool = True
):
    """CSV files arriving in `path` as a stream; every one of `columns` is text.

    The stream source records in its checkpoint which files it has taken, so
    each file is read once, whole, in one micro-batch. `multi_line` is as in `read_csv_text`. A file whose header differs from `columns` stops the stream.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = _text_reader(spark.readStream, multi_line).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _restore_empty(reader.csv(path))


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    partition_by: list[str] | None = None,
) -> None:
    """Write `df` as CSV with a header row.

    `mode` is a save mode; the default refuses to write into an existing
    folder. `single_file` merges the rows into one partition first (for small
    results only), keeping their order. `partition_by` writes one subfolder
    per value of those columns.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    (
        writer.mode(mode)
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def csv_roundtrip(
    spark: SparkSession, df: DataFrame, path: str, single_file: bool = False, multi_line: bool = False
) -> DataFrame:
    """Write `df` to a new CSV folder and read it back (all text).

    `multi_line` reads back values that contain line breaks (each file in one task).
    """
    write_csv(df, path, mode="errorifexists", single_file=single_file)
    return read_csv_text(spark, path, multi_line=multi_line)
