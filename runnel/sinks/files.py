"""File sinks: text lines, headerless CSV and time-bucketed folders.

Batch writes refuse an existing folder unless ``mode="overwrite"``; overwrite
replaces the folder's old content.  Streaming file sinks only append (each
micro-batch adds files and the sink's log makes the write exactly-once), so
the stream forms take a checkpoint folder instead of a mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from runnel.functions.time import zone_minute_bucket

WRITE_MODES = ("errorifexists", "overwrite")

# CSV dialect used both ways: the double quote escapes itself, fields keep
# their surrounding blanks, the empty string is written quoted ("") and null
# as a blank and \N.  Tokens hold no blanks, so no token reads back as null.
CSV_OPTIONS = {"header": "false", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "emptyValue": '""', "nullValue": " \\N"}


def _mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    return mode


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column string DataFrame as text files, one line per row."""
    lines.write.mode(_mode(mode)).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as headerless comma-separated lines; fields with a comma or quote are quoted."""
    df.write.mode(_mode(mode)).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv` back with an explicit schema."""
    opts = dict(CSV_OPTIONS)
    opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**opts).csv(path)


def with_time_bucket(df: DataFrame, time: str | Column, zone: str = "Asia/Shanghai",
                     pattern: str = "yyyy-MM-dd-HH:mm", name: str = "bucket") -> DataFrame:
    """Add the bucket name: ``time`` shown in ``zone`` with ``pattern``."""
    return df.withColumn(name, zone_minute_bucket(time, zone, pattern))


def write_time_buckets(df: DataFrame, path: str, bucket: str = "bucket", mode: str = "errorifexists",
                       max_records_per_file: int | None = None, spread_by: list[str] | None = None) -> None:
    """Write one folder per bucket value (``bucket=<name>``), Parquet inside.

    Characters not allowed in folder names (such as ``:``) are escaped and
    decoded again on read.  ``max_records_per_file`` rolls to a new part file
    after that many rows.  By default each task writes its own rows into the
    folders they belong to (the writer sorts a task's rows by folder), so no
    shuffle is added and a busy bucket never lands in one task.  With
    ``spread_by`` (columns ordering rows within a bucket, such as the time)
    rows are first range-partitioned on the bucket and those columns, which
    gives fewer files per folder at the price of a sampling pass and a shuffle.
    """
    if spread_by:
        df = df.repartitionByRange(bucket, *spread_by)
    writer = df.write.mode(_mode(mode)).partitionBy(bucket)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def read_time_buckets(spark: SparkSession, path: str, schema: StructType | str, bucket: str = "bucket") -> DataFrame:
    """Read bucket folders back; the bucket comes from the folder name, as text."""
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    full = StructType([f for f in struct.fields if f.name != bucket]).add(bucket, "string")
    return spark.read.schema(full).option("basePath", path).parquet(path)


def stream_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None, trigger_seconds: float | None = None,
                    max_records_per_file: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start a streaming file sink (append mode).

    ``trigger_seconds`` sets the micro-batch interval; each micro-batch writes
    new part files, so the interval and ``max_records_per_file`` bound a file's
    age and size.
    """
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
