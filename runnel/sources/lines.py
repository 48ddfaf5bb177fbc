"""Text lines: a folder of text files as a table or as a stream.

A socket source cannot replay after a failure, so restartable jobs read lines
from files instead: every new file in the folder is a new batch of lines, and
the stream's checkpoint remembers which files were read.  Spark's text reader
ends a line at LF, CR LF or a lone CR and drops the line ending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All lines of the text files in ``folder``, as one column ``value``."""
    return spark.read.text(folder)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 latest_first: bool = False) -> DataFrame:
    """The lines of text files arriving in ``folder``, as an unbounded stream of ``value``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    return reader.load(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as a stream of ``value``.

    For trying a job by hand only: the socket source keeps no offsets, so a
    restarted query cannot replay what it missed.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
