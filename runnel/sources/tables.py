"""Reading the Parquet tables a job works on, as batch or stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet scans prune columns and push filters down, so callers select and
    filter right after this and read only what they use.
    """
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as an unbounded stream of files.

    A file stream watches a folder.  A table stored as a folder of part files is
    that folder; for one stored as a single file, its parent is read with a
    filter on the file's name.  New matching files arrive as new micro-batches.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isDirectory():
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
