"""Keyed time windows: tumbling, sliding and session, with folds over them.

Windows are ``[start, end)`` and aligned to the epoch.  Each is an ordinary
grouping on a window struct, so Catalyst plans a partial aggregate before the
shuffle (a hot key is combined on every executor first) and a final one after
it.  Sliding windows duplicate each row once per overlapping window with an
``Expand`` before the partial aggregate.  Session windows are merged by
Spark's session operator; the gap may be a constant or a per-record
expression.  Only windows holding at least one record appear.

The same functions work on streaming DataFrames when ``delay`` is given: the
time column gets a watermark and, in append mode, each window is emitted once
the watermark passes its end; records arriving later are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.operators.prefix import Buckets, Prefix, prefix_scan


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _flatten(grouped: DataFrame, keys: Sequence[str], window: str, start: str, end: str,
             names: Sequence[str]) -> DataFrame:
    return grouped.select(*keys, F.col(f"{window}.start").alias(start), F.col(f"{window}.end").alias(end),
                          *names)


def _watermarked(df: DataFrame, time: str, delay: str | None) -> DataFrame:
    return df.withWatermark(time, delay) if delay is not None else df


def tumbling(df: DataFrame, keys: Sequence[str], time: str, size: str, aggs: dict[str, Column],
             delay: str | None = None, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Aggregate ``aggs`` per key and disjoint window of length ``size`` (e.g. ``"10 seconds"``)."""
    d = _watermarked(df, time, delay)
    grouped = d.groupBy(*keys, F.window(time, size).alias("_w")).agg(
        *[agg.alias(name) for name, agg in aggs.items()])
    return _flatten(grouped, keys, "_w", start, end, list(aggs))


def sliding(df: DataFrame, keys: Sequence[str], time: str, size: str, slide: str, aggs: dict[str, Column],
            delay: str | None = None, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Aggregate per key and window of length ``size`` starting every ``slide``."""
    d = _watermarked(df, time, delay)
    grouped = d.groupBy(*keys, F.window(time, size, slide).alias("_w")).agg(
        *[agg.alias(name) for name, agg in aggs.items()])
    return _flatten(grouped, keys, "_w", start, end, list(aggs))


def session(df: DataFrame, keys: Sequence[str], time: str, gap: str | Column, aggs: dict[str, Column],
            delay: str | None = None, start: str = "session_start", end: str = "session_end",
            order: Sequence[str] | None = None, bucket: Column | Buckets | None = None) -> DataFrame:
    """Aggregate per key and session.

    A record at ``t`` covers ``[t, t + gap)``; a session is a maximal union of
    covers that overlap or touch, so a record exactly one gap after the
    previous one joins its session.  ``gap`` is an interval string such as
    ``"10 seconds"`` or a string Column chosen per record (dynamic gap); the
    session ends at the largest ``t + gap``.

    Spark's session operator merges a key's records in one task.  For large
    batch inputs pass ``bucket`` (a column rising with ``time``, see
    :func:`runnel.operators.prefix.order_buckets`) and ``order`` (columns
    that make ``time`` unique within a key): sessions are then found by
    prefix scans that split hot keys (:func:`sessions_by_prefix`).
    """
    if bucket is not None and not df.isStreaming:
        return sessions_by_prefix(df, keys, time, gap, aggs, order or [], bucket, start, end)
    d = _watermarked(df, time, delay)
    grouped = d.groupBy(*keys, F.session_window(time, gap).alias("_w")).agg(
        *[agg.alias(name) for name, agg in aggs.items()])
    return _flatten(grouped, keys, "_w", start, end, list(aggs))


def _gap_micros(gap: str | Column) -> Column:
    interval = F.expr(f"INTERVAL {gap}") if isinstance(gap, str) else gap.cast("interval")
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + interval)


def sessions_by_prefix(df: DataFrame, keys: Sequence[str], time: str, gap: str | Column,
                       aggs: dict[str, Column], order: Sequence[str], bucket: Column | Buckets,
                       start: str = "session_start", end: str = "session_end") -> DataFrame:
    """Sessions found with two prefix scans, so that a hot key is spread over many tasks.

    A record opens a session when its time is later than every earlier
    record's ``t + gap`` (the running maximum, excluding itself); the session
    number is the running count of openings; a final grouping on (key,
    session number), combined map-side, aggregates each session.  Equal to
    :func:`session` for any gaps, constant or per record.
    """
    t = F.unix_micros(F.col(time))
    d = df.withColumn("_t", t).withColumn("_e", t + _gap_micros(gap))
    sort = [time, *order]
    scanned = prefix_scan(d, keys, sort, {"_reach": Prefix("max", F.col("_e"), inclusive=False)}, bucket)
    flagged = scanned.withColumn(
        "_opens", F.when(F.col("_reach").isNull() | (F.col("_t") > F.col("_reach")), 1).otherwise(0))
    numbered = prefix_scan(flagged, keys, sort, {"_sid": Prefix("sum", F.col("_opens"))}, bucket)
    grouped = numbered.groupBy(*keys, "_sid").agg(
        F.min("_t").alias("_start"), F.max("_e").alias("_end"), *[agg.alias(name) for name, agg in aggs.items()])
    return grouped.select(*keys, F.timestamp_micros("_start").alias(start), F.timestamp_micros("_end").alias(end),
                          *aggs.keys())


def gap_when_contains(word: Column | str, needle: str, long_gap: str, short_gap: str) -> Column:
    """A per-record session gap: ``long_gap`` if ``word`` contains ``needle``, else ``short_gap``.

    A null word takes the short gap.
    """
    return F.when(F.coalesce(F.instr(_c(word), needle) > 0, F.lit(False)), F.lit(long_gap)).otherwise(
        F.lit(short_gap))


def weighted_counts(value: str = "cnt") -> dict[str, Column]:
    """Total of non-null ``value`` (0 if none) and the number of records."""
    return {"total": F.coalesce(F.sum(value), F.lit(0)).cast("long"), "records": F.count(F.lit(1))}


def heaviest_record(id_col: str = "event_id", weight: str = "cnt") -> dict[str, Column]:
    """A reduce that keeps the record with the larger weight.

    A null weight loses to any number; ties keep the smaller id.  Expressed as
    one ``max_by`` over an ordering struct, so it combines map-side like any
    built-in aggregate.
    """
    ranking = F.struct(F.col(weight).isNotNull(), F.coalesce(F.col(weight), F.lit(0)), -F.col(id_col))
    kept = F.max_by(F.struct(F.col(id_col).alias("id"), F.col(weight).alias("w")), ranking)
    return {id_col: kept.getField("id"), weight: kept.getField("w")}


def window_reduce(df: DataFrame, keys: Sequence[str], time: str, size: str,
                  reducer: dict[str, Column], delay: str | None = None) -> DataFrame:
    """Fold each key's records per tumbling window with a reducer.

    ``reducer`` maps output names to aggregate Columns (for example
    :func:`heaviest_record`, or ``{"cnt": F.sum("cnt")}`` for the additive
    reduce).  Aggregates fold incrementally and merge partial results, the
    same meaning as a two-argument reduce function with no initial value.
    """
    return tumbling(df, keys, time, size, reducer, delay)
