"""Shared first steps of the jobs: reading, de-duplicating and tokenizing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.prefix import Buckets, order_buckets
from runnel.operators.tokenize import tokenize
from runnel.sources.tables import read_table

LINE_ORDER = ["received_at", "line_id", "pos"]
LINE_TOKEN_ID = ["line_id", "pos"]

# Lines per time bucket when a running word count splits hot words; a line
# holds about ten tokens, so a bucket's window task sees half a million rows.
LINE_BUCKET_ROWS = 50_000
EVENT_BUCKET_ROWS = 500_000


def lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``socket_lines`` with only ``cols`` read (all columns if none given)."""
    df = read_table(spark, folder, "socket_lines")
    return df.select(*cols) if cols else df


def distinct_lines(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``socket_lines`` with re-read copies (same ``line_id``) dropped.

    Copies are identical rows, so a plain ``distinct`` over the read columns
    (which include ``line_id``) drops them; it plans as a hash aggregate with a
    map-side partial step, unlike ``dropDuplicates``, whose ``first()``
    buffers for text columns force a sort-based aggregate.
    """
    return _distinct_by(lines(spark, folder, *cols), "line_id")


def _distinct_by(df: DataFrame, key: str) -> DataFrame:
    return df.distinct() if key in df.columns else df.dropDuplicates([key])


def line_tokens(df: DataFrame, collapse: bool = True, token: str = "word") -> DataFrame:
    """Tokens of each line's ``value`` with the line's other columns and ``pos``."""
    return tokenize(df, "value", collapse=collapse, token=token)


def line_time_buckets(raw_lines: DataFrame, time: str = "received_at") -> Buckets | None:
    """Buckets of line time for splitting hot words in running counts (``None`` for small input)."""
    return order_buckets(raw_lines, time, LINE_BUCKET_ROWS)


def events(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``word_events`` with only ``cols`` read."""
    df = read_table(spark, folder, "word_events")
    return df.select(*cols) if cols else df


def distinct_events(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    """``word_events`` with redelivered copies (same ``event_id``) dropped (see :func:`distinct_lines`)."""
    return _distinct_by(events(spark, folder, *cols), "event_id")


def event_id_buckets(raw_events: DataFrame) -> Buckets | None:
    """Buckets of ``event_id`` for splitting hot words in running aggregates."""
    return order_buckets(raw_events, "event_id", EVENT_BUCKET_ROWS)


def unit(name: str = "cnt") -> Column:
    return F.lit(1).cast("long").alias(name)
