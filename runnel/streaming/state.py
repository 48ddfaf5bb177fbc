"""Keyed running state on streams, one output row per input record.

Each function takes a (streaming or batch) DataFrame and returns the result of
``groupBy(keys).applyInPandasWithState(...)`` in append mode.  The state of a
key is one small row kept in Spark's state store and checkpointed with the
query, so a stopped query resumes with every key's state intact.

State shapes:

* ``value``     - one running total, starting from ``initial``;
* ``list``      - the key's whole history of values, re-summed on every record;
* ``map``       - a map from sub-key to total; each record updates its entry;
* ``reduce``    - a running fold with a two-argument function;
* ``aggregate`` - an accumulator (sum and count) with a separate result.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

KINDS = ("value", "list", "map", "reduce", "aggregate")

# The map entry of a null sub-key; those of texts start with "=".
NULL_ENTRY = "null"


def _fields(df: DataFrame, names: Sequence[str]) -> list[StructField]:
    return [df.schema[n] for n in names]


def _quiet() -> None:
    # Arrow-to-pandas conversion of a key's rows warns about a pandas change
    # that does not affect these frames; printing it once per key is costly.
    warnings.simplefilter("ignore", FutureWarning)


def _sorted(pdfs, order: Sequence[str]) -> pd.DataFrame:
    _quiet()
    chunks = [p for p in pdfs if len(p)]
    if not chunks:
        return pd.DataFrame()
    pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
    if len(pdf) > 1:
        columns = [pdf[c].to_numpy() for c in reversed(list(order))]
        if any(c.dtype == object for c in columns):
            return pdf.sort_values(list(order), kind="mergesort", ignore_index=True)
        idx = np.lexsort(columns)
        if (np.diff(idx) < 0).any():
            pdf = pdf.take(idx).reset_index(drop=True)
    return pdf


def _frame(pdf: pd.DataFrame, cols: Sequence[str], extra: dict) -> pd.DataFrame:
    data = {c: pdf[c].to_numpy() for c in cols}
    data.update(extra)
    return pd.DataFrame(data)


def _micros(series: pd.Series, zone: str) -> np.ndarray:
    """Epoch microseconds of timestamps handed over as wall-clock times of the session zone."""
    ts = pd.to_datetime(series)
    if ts.dt.tz is None:
        ts = ts.dt.tz_localize(zone, ambiguous="NaT", nonexistent="shift_forward")
    return ts.dt.tz_convert("UTC").dt.as_unit("us").astype("int64").to_numpy()


def _weighed(df: DataFrame, value: str | None) -> DataFrame:
    """``df`` with ``_filled``, the value or 0 for null (1 without a value column), and ``_known``.

    Spark fills nulls in, so integers never pass through floats.
    """
    weight = F.col(value) if value else F.lit(1)
    return df.withColumns({"_filled": F.coalesce(weight, F.lit(0)).cast("long"), "_known": weight.isNotNull()})


def running_state(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | None = None,
                  kind: str = "value", out: str = "cnt", initial: int = 0, subkey: str | None = None,
                  reducer: Callable[[int, int], int] | None = None,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Running total of ``value`` (or of unit weights when ``value`` is None) per key.

    Output columns: ``keys``, ``order``, ``carry`` and ``out``.  Null values add
    nothing.  ``kind`` picks the state shape (see the module doc); every shape
    gives the same totals for a sum, which is the point of offering them: the
    shape decides what else the state can answer (history, per-entry totals,
    other folds).
    """
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    keys, order, carry = list(keys), list(order), [c for c in carry if c not in keys and c not in order]
    if kind == "map" and subkey is None:
        subkey = keys[0]
    cols = keys + order + carry + ([value] if value and value not in keys + order + carry else []) + \
        ([subkey] if subkey and subkey not in keys + order + carry + [value] else [])
    out_schema = StructType(_fields(df, keys + order + carry) + [StructField(out, LongType())])
    state_schema = {
        "value": "total long",
        "list": "history array<long>",
        "map": "entries map<string, long>",
        "reduce": "acc long",
        "aggregate": "total long, n long",
    }[kind]
    fold = reducer or (lambda a, b: a + b)

    def update(key, pdfs, state):
        pdf = _sorted(pdfs, order)
        if pdf.empty:
            return
        filled, known = pdf["_filled"].to_numpy("int64"), pdf["_known"].to_numpy(bool)
        if kind == "value":
            start = state.get[0] if state.exists else initial
            totals = start + np.cumsum(filled)
            state.update((int(totals[-1]),))
        elif kind == "list":
            history = list(state.get[0]) if state.exists else []
            base = int(sum(history))
            totals = base + np.cumsum(filled)
            history.extend(int(x) for x in filled)
            state.update((history,))
        elif kind == "map":
            entries = dict(state.get[0]) if state.exists else {}
            entry_keys = pdf[subkey].astype(object).where(pdf[subkey].notna(), None).tolist()
            totals = np.empty(len(pdf), dtype="int64")
            for i, (k, x) in enumerate(zip(entry_keys, filled)):
                name = NULL_ENTRY if k is None else f"={k}"
                entries[name] = entries.get(name, 0) + int(x)
                totals[i] = entries[name]
            state.update((entries,))
        elif kind == "reduce":
            # Nulls leave the folded value as it is; before the first value it is null.
            acc, folded = state.get[0] if state.exists else None, []
            for x, is_known in zip(filled.tolist(), known.tolist()):
                if is_known:
                    acc = x if acc is None else fold(acc, x)
                folded.append(acc)
            totals = pd.array(folded, "Int64")
            state.update((acc,))
        else:
            total, n = state.get if state.exists else (0, 0)
            totals = total + np.cumsum(filled)
            counts = n + np.cumsum(known)
            state.update((int(totals[-1]), int(counts[-1])))
        yield _frame(pdf, keys + order + carry, {out: totals})

    return _weighed(df, value).select(*cols, "_filled", "_known").groupBy(*keys).applyInPandasWithState(
        update, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def count_trigger_state(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str | None = None,
                        n: int = 3, carry: Sequence[str] = ()) -> DataFrame:
    """At every ``n``-th record of a key: ``fire_no`` and the key's total of all records so far.

    State: records seen and their total; nothing is ever purged.
    """
    keys, order, carry = list(keys), list(order), [c for c in carry if c not in keys and c not in order]
    cols = keys + order + carry + ([value] if value and value not in keys + order + carry else [])
    out_schema = StructType(_fields(df, keys + order + carry) +
                            [StructField("fire_no", LongType()), StructField("total", LongType())])

    def update(key, pdfs, state):
        pdf = _sorted(pdfs, order)
        if pdf.empty:
            return
        seen, total = state.get if state.exists else (0, 0)
        filled = pdf["_filled"].to_numpy("int64")
        k = seen + np.arange(1, len(pdf) + 1)
        totals = total + np.cumsum(filled)
        state.update((int(k[-1]), int(totals[-1])))
        hit = k % n == 0
        if hit.any():
            yield _frame(pdf[hit], keys + order + carry,
                         {"fire_no": (k[hit] // n).astype("int64"), "total": totals[hit].astype("int64")})

    return _weighed(df, value).select(*cols, "_filled").groupBy(*keys).applyInPandasWithState(
        update, out_schema, "seen long, total long", "append", GroupStateTimeout.NoTimeout)


def expiring_count_state(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[str],
                         ttl_seconds: float, value: str | None = None, out: str = "cnt",
                         carry: Sequence[str] = (), clock: str = "event") -> DataFrame:
    """Running total per key whose state expires ``ttl_seconds`` after the key's last record.

    With ``clock="event"`` time is the ``time`` column (a record's own time),
    so the result does not depend on when the stream runs: a record ``ttl`` or
    more after the key's previous record starts from zero.  With
    ``clock="processing"`` the state expires after ``ttl`` of wall-clock time
    without a record for the key (checked when the key's next records arrive,
    and a processing-time timer removes idle state).  Expired state is never
    returned.
    """
    if clock == "processing":
        return _wall_clock_expiring_state(df, keys, order, ttl_seconds, value, out, carry)
    if clock != "event":
        raise ValueError("clock must be 'event' or 'processing'")
    keys, order, carry = list(keys), list(order), [c for c in carry if c not in keys and c not in order]
    cols = keys + order + carry + ([time] if time not in keys + order + carry else []) + \
        ([value] if value and value not in keys + order + carry + [time] else [])
    out_schema = StructType(_fields(df, keys + order + carry) + [StructField(out, LongType())])
    ttl_us = int(round(ttl_seconds * 1_000_000))
    zone = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")

    def update(key, pdfs, state):
        pdf = _sorted(pdfs, order)
        if pdf.empty:
            return
        t = _micros(pdf[time], zone)
        filled = pdf["_filled"].to_numpy("int64")
        prev_total, prev_t = state.get if state.exists else (0, None)
        gaps = np.empty(len(pdf), dtype=bool)
        gaps[0] = prev_t is None or t[0] - prev_t >= ttl_us
        gaps[1:] = (t[1:] - t[:-1]) >= ttl_us
        # Sum within segments: the running sum minus its value just before
        # the segment's first row; rows before the first break continue the
        # stored total.
        cs = np.cumsum(filled)
        starts = np.maximum.accumulate(np.where(gaps, np.arange(len(pdf)), 0))
        totals = cs - (cs[starts] - filled[starts])
        if not gaps[0]:
            carried = ~np.maximum.accumulate(gaps)
            totals = totals + np.where(carried, prev_total, 0)
        state.update((int(totals[-1]), int(t[-1])))
        yield _frame(pdf, keys + order + carry, {out: totals})

    return _weighed(df, value).select(*cols, "_filled").groupBy(*keys).applyInPandasWithState(
        update, out_schema, "total long, last_us long", "append", GroupStateTimeout.NoTimeout)


def _wall_clock_expiring_state(df: DataFrame, keys: Sequence[str], order: Sequence[str], ttl_seconds: float,
                               value: str | None, out: str, carry: Sequence[str]) -> DataFrame:
    keys, order, carry = list(keys), list(order), [c for c in carry if c not in keys and c not in order]
    cols = keys + order + carry + ([value] if value and value not in keys + order + carry else [])
    out_schema = StructType(_fields(df, keys + order + carry) + [StructField(out, LongType())])
    ttl_ms = int(round(ttl_seconds * 1000))

    def update(key, pdfs, state):
        now = state.getCurrentProcessingTimeMs()
        if state.hasTimedOut:
            state.remove()
            return
        pdf = _sorted(pdfs, order)
        if pdf.empty:
            return
        total, last_ms = state.get if state.exists else (0, None)
        if last_ms is None or now - last_ms >= ttl_ms:
            total = 0
        totals = total + np.cumsum(pdf["_filled"].to_numpy("int64"))
        state.update((int(totals[-1]), int(now)))
        state.setTimeoutDuration(ttl_ms)
        yield _frame(pdf, keys + order + carry, {out: totals})

    return _weighed(df, value).select(*cols, "_filled").groupBy(*keys).applyInPandasWithState(
        update, out_schema, "total long, last_ms long", "append", GroupStateTimeout.ProcessingTimeTimeout)


def full_batches_state(df: DataFrame, order: Sequence[str], n: int = 3, keys: Sequence[str] = (),
                       batch_no: str = "batch_no") -> DataFrame:
    """Release rows in groups of exactly ``n`` in ``order``, per key or (no keys) over all rows.

    The unreleased remainder stays in the state store, so it survives a stop
    and restart and is released once the group is complete; no row is released
    twice.  Without keys every row goes through one state (one task): the
    global form suits small result streams, the keyed form scales.
    """
    keys, order = list(keys), list(order)
    group = keys or ["_all"]
    data = df if keys else df.withColumn("_all", F.lit(0))
    payload = [c for c in df.columns if c not in group]
    row_type = StructType(_fields(df, payload))
    out_schema = StructType(_fields(data, group if keys else []) + [StructField(batch_no, LongType())] +
                            list(row_type.fields))
    state_schema = StructType([StructField("next_batch", LongType()),
                               StructField("pending", ArrayType(row_type))])

    def update(key, pdfs, state):
        pdf = _sorted(pdfs, order)
        next_batch, pending = state.get if state.exists else (0, [])
        rows = [tuple(r) for r in (pending or [])]
        rows += list(pdf[payload].itertuples(index=False, name=None))
        full = len(rows) // n * n
        state.update((next_batch + full // n, [list(r) for r in rows[full:]]))
        if full == 0:
            return
        res = pd.DataFrame(rows[:full], columns=payload)
        res.insert(0, batch_no, next_batch + np.arange(full) // n)
        if keys:
            for i, k in enumerate(keys):
                res.insert(i, k, key[i])
        yield res

    return data.groupBy(*group).applyInPandasWithState(
        update, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
