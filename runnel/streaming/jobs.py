"""Streaming jobs over line and record streams.

Each builder takes a streaming DataFrame (for example from
:func:`runnel.sources.lines.stream_lines` or
:func:`runnel.sources.tables.stream_table`) and returns a streaming DataFrame;
:mod:`runnel.streaming.runner` runs it to a sink with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.operators.tokenize import tokenize
from runnel.streaming.state import count_trigger_state, expiring_count_state, running_state

LINE_ORDER = ["received_at", "line_id", "pos"]


def stream_tokens(lines: DataFrame, collapse: bool = True, dedup_within: str | None = None) -> DataFrame:
    """Tokens of a line stream; re-read copies of a line (same ``line_id``) dropped.

    By default the stream remembers every ``line_id`` it has seen, so a copy is
    dropped however late it comes, and that state grows with the stream.  With
    ``dedup_within`` (such as ``"10 minutes"``) a watermark on ``received_at``
    lets ids expire: state stays bounded, copies within that delay are still
    dropped, and lines arriving more than the delay behind the newest one are
    dropped as late.
    """
    if dedup_within is None:
        unique = lines.dropDuplicates(["line_id"])
    else:
        unique = lines.withWatermark("received_at", dedup_within).dropDuplicatesWithinWatermark(["line_id"])
    return tokenize(unique, "value", collapse=collapse, token="word")


def changed_word_totals(lines: DataFrame, collapse: bool = True, dedup_within: str | None = None) -> DataFrame:
    """Per-word totals of a line stream; in update mode each micro-batch emits the changed ones."""
    return stream_tokens(lines, collapse, dedup_within).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_counts_stream(lines: DataFrame, kind: str = "value", collapse: bool = True,
                               dedup_within: str | None = None) -> DataFrame:
    """One ``(word, cnt)`` per token occurrence, kept in keyed state of shape ``kind``."""
    toks = stream_tokens(lines, collapse, dedup_within)
    return running_state(toks, ["word"], LINE_ORDER, None, kind, "cnt")


def count_trigger_word_count_stream(lines: DataFrame, n: int = 3) -> DataFrame:
    """At every ``n``-th occurrence of a word, its count of all occurrences so far."""
    fired = count_trigger_state(stream_tokens(lines), ["word"], LINE_ORDER, None, n)
    return fired.select("word", F.col("total").alias("cnt"), *LINE_ORDER)


def ttl_word_count_stream(lines: DataFrame, ttl_seconds: float = 5.0) -> DataFrame:
    """Running count per word whose state expires after ``ttl_seconds`` without the word."""
    toks = stream_tokens(lines, collapse=False)
    return expiring_count_state(toks, ["word"], "received_at", LINE_ORDER, ttl_seconds, None, "cnt")
