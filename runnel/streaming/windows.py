"""Keyed tumbling windows kept in state, closed by the watermark or by the wall clock.

Spark's own windowed aggregation drops records that arrive after their window
was emitted and closes windows only when new data moves the watermark.  The
functions here keep each key's open windows in the state store and run under
a processing-time timeout, which gives two things the built-in one lacks:

* late records are returned on a side output (rows with ``kind = "late"``)
  instead of being dropped silently;
* windows close when the clock says so, even when the stream is idle.

Output rows carry ``kind``: ``"window"`` for a closed window (with its
``total`` and ``records``) and ``"late"`` for a late record (with its ``id``
and ``time``).  :func:`split_outputs` separates the two.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

from runnel.operators.prefix import encode_keys

_STATE = "starts array<long>, totals array<long>, records array<long>"


def _out_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType([StructField("kind", StringType())] + [df.schema[k] for k in keys] + [
        StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
        StructField("total", LongType()), StructField("records", LongType()),
        StructField("id", LongType()), StructField("time", TimestampType())])


def _micros(series: pd.Series, zone: str) -> np.ndarray:
    """Epoch microseconds of timestamps handed over as wall-clock times of the session zone."""
    ts = pd.to_datetime(series)
    if ts.dt.tz is None:
        ts = ts.dt.tz_localize(zone, ambiguous="NaT", nonexistent="shift_forward")
    return ts.dt.tz_convert("UTC").dt.as_unit("us").astype("int64").to_numpy()


def _zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")


def _rows(kind, key, keys, starts, size_us, totals=None, records=None, ids=None, times=None):
    n = len(starts)
    frame = {"kind": [kind] * n}
    for i, k in enumerate(keys):
        frame[k] = [key[i]] * n
    frame["window_start"] = pd.to_datetime(np.asarray(starts, dtype="int64") * 1000, utc=True)
    frame["window_end"] = pd.to_datetime((np.asarray(starts, dtype="int64") + size_us) * 1000, utc=True)
    frame["total"] = list(totals) if totals is not None else [None] * n
    frame["records"] = list(records) if records is not None else [None] * n
    frame["id"] = list(ids) if ids is not None else [None] * n
    frame["time"] = pd.to_datetime(np.asarray(times, dtype="int64") * 1000, utc=True) if times is not None \
        else [None] * n
    return pd.DataFrame(frame)


def windows_with_late_rows(df: DataFrame, keys: Sequence[str], time: str, size_seconds: int, id_col: str,
                           value: str | None = None, check_every_ms: int = 10_000) -> DataFrame:
    """Event-time tumbling totals per key, with late records on a side output.

    ``df`` must carry a watermark on ``time``.  A window is emitted once the
    watermark passes its end; a record whose window has already been passed
    comes out as a ``late`` row.  Keys without new data are looked at again
    every ``check_every_ms`` milliseconds of processing time, so their windows close as soon as
    the watermark allows.
    """
    keys = list(keys)
    size_us = int(size_seconds) * 1_000_000
    cols = keys + [time, id_col] + ([value] if value else [])
    zone = _zone(df)

    def update(key, pdfs, state):
        wm_us = state.getCurrentWatermarkMs() * 1000
        starts, totals, records = (list(x) for x in state.get) if state.exists else ([], [], [])
        open_windows = {s: [t, r] for s, t, r in zip(starts, totals, records)}
        outputs = []
        if not state.hasTimedOut:
            pdf = pd.concat(list(pdfs), ignore_index=True)
            if not pdf.empty:
                t = _micros(pdf[time], zone)
                w = t // size_us * size_us
                late = w + size_us <= wm_us
                if late.any():
                    outputs.append(_rows("late", key, keys, w[late], size_us, ids=pdf[id_col].to_numpy()[late],
                                         times=t[late]))
                vals = np.ones(len(pdf), dtype="int64") if value is None else \
                    pdf[value].fillna(0).to_numpy(dtype="int64")
                for s, v in zip(w[~late], vals[~late]):
                    acc = open_windows.setdefault(int(s), [0, 0])
                    acc[0] += int(v)
                    acc[1] += 1
        closed = sorted(s for s in open_windows if s + size_us <= wm_us)
        if closed:
            outputs.append(_rows("window", key, keys, closed, size_us, [open_windows[s][0] for s in closed],
                                 [open_windows[s][1] for s in closed]))
            for s in closed:
                del open_windows[s]
        if open_windows:
            keep = sorted(open_windows)
            state.update((keep, [open_windows[s][0] for s in keep], [open_windows[s][1] for s in keep]))
            state.setTimeoutDuration(int(check_every_ms))
        else:
            state.remove()
        if outputs:
            yield pd.concat(outputs, ignore_index=True)

    return df.select(*cols).groupBy(*keys).applyInPandasWithState(
        update, _out_schema(df, keys), _STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


# Arrow batches (of 10,000 rows by default) whose equal rows are combined at a time.
COMBINED_BATCHES = 64


def combine_equal_rows(df: DataFrame, count: str) -> DataFrame:
    """Rows that agree in all columns but ``count`` combined, with the sum of their counts.

    Combines within a task and stretch of rows only, without a shuffle or
    state, so equal rows may remain; a frequent key becomes a few rows before
    it moves.
    """
    names = df.columns
    others = [c for c in names if c != count]

    def fold(held):
        table = pa.Table.from_batches(held).group_by(others).aggregate([(count, "sum")])
        return table.rename_columns([count if c == f"{count}_sum" else c for c in table.column_names]).select(names).to_batches()

    def combined(batches):
        held = []
        for batch in batches:
            held.append(batch)
            if len(held) == COMBINED_BATCHES:
                yield from fold(held)
                held = []
        if held:
            yield from fold(held)

    return df.mapInArrow(combined, df.schema)


# Groups among which the keys of wall-clock windows are dealt out.
KEY_GROUPS = 1024


def wall_clock_windows(df: DataFrame, keys: Sequence[str], size_seconds: int) -> DataFrame:
    """Processing-time tumbling counts per key, closed on the wall clock even when the stream is idle.

    Each record takes the processing time of its micro-batch.  Keys are dealt
    out among ``KEY_GROUPS`` groups, so that one call of Python serves many of
    them.  A group's state holds the open windows of its keys and a timer set to
    the earliest window end; when the timer fires the windows are emitted,
    whether or not more data has arrived.
    """
    keys = list(keys)
    size_us = int(size_seconds) * 1_000_000
    encoded, enc = encode_keys(df.select(*keys), keys)
    start = F.floor(F.unix_micros(F.current_timestamp()) / size_us).cast("long") * size_us
    counted = combine_equal_rows(encoded.select(*enc, start.alias("_start"), F.lit(1).cast("long").alias("_n")), "_n")
    names = counted.columns
    state_schema = StructType([StructField(f.name, ArrayType(f.dataType)) for f in counted.schema])

    def update(group, pdfs, state):
        now_us = state.getCurrentProcessingTimeMs() * 1000
        held = [pd.DataFrame(dict(zip(names, state.get)))] if state.exists else []
        if not state.hasTimedOut:
            held += [pdf[names] for pdf in pdfs]
        windows = pd.concat(held, ignore_index=True).groupby(names[:-1], as_index=False, sort=False)["_n"].sum()
        closed = windows["_start"] + size_us <= now_us
        still_open = windows[~closed]
        if len(still_open):
            state.update(tuple(still_open[c].tolist() for c in names))
            state.setTimeoutDuration(max(1, (int(still_open["_start"].min()) + size_us - now_us) // 1000 + 1))
        else:
            state.remove()
        if closed.any():
            yield windows[closed]

    rows = counted.withColumn("_group", F.pmod(F.hash(*enc), F.lit(KEY_GROUPS))).groupBy("_group").applyInPandasWithState(
        update, counted.schema, state_schema, "append", GroupStateTimeout.ProcessingTimeTimeout)
    decoded = [F.col(k) if k in enc else F.when(~F.col(f"_kn{i}"), F.col(f"_kv{i}")).alias(k) for i, k in enumerate(keys)]
    values = {"kind": F.lit("window"), "window_start": F.timestamp_micros("_start"),
              "window_end": F.timestamp_micros(F.col("_start") + size_us), "total": F.col("_n"), "records": F.col("_n")}
    return rows.select(*decoded, *[value.alias(name) for name, value in values.items()]).select(
        "kind", *keys, "window_start", "window_end", "total", "records",
        F.lit(None).cast("long").alias("id"), F.lit(None).cast("timestamp").alias("time"))


def split_outputs(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(windows, late)`` from the output of the functions above."""
    windows = rows.where(F.col("kind") == "window").select(*keys, "window_start", "window_end", "total", "records")
    late = rows.where(F.col("kind") == "late").select(*keys, "id", "time", "window_start", "window_end")
    return windows, late
