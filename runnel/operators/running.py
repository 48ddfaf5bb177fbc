"""Per-record running aggregates: one output row for every input record.

Each operator takes the key columns, an ``order`` unique within a key, and an
optional ``bucket`` (see :mod:`runnel.operators.prefix`) that spreads a hot
key over many tasks.  Null keys form their own key and null values add
nothing, as in SQL aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.prefix import Buckets, Prefix, dealt_out, encode_keys, prefix_scan


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str = "cnt",
                out: str = "total", initial: int = 0, bucket: Column | Buckets | None = None,
                dedup_on: Sequence[str] | None = None) -> DataFrame:
    """The key's total of ``value`` so far, this record included, plus ``initial``.

    With ``initial`` it is the running form of a per-key value state that
    starts from a default; ``initial=0`` is the plain keyed running sum.
    """
    res = prefix_scan(df, keys, order, {"_s": Prefix("sum", _c(value))}, bucket, dedup_on)
    return res.withColumn(out, (F.coalesce(F.col("_s"), F.lit(0)) + F.lit(initial)).cast("long")).drop("_s")


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], out: str = "cnt",
                  bucket: Column | Buckets | None = None, dedup_on: Sequence[str] | None = None) -> DataFrame:
    """The number of the key's records so far, this one included (1, 2, 3, ...)."""
    res = prefix_scan(df, keys, order, {out: Prefix("count", F.lit(1))}, bucket, dedup_on)
    return res.withColumn(out, F.col(out).cast("long"))


def running_history(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str = "cnt",
                    length: str = "history_len", total: str = "total", bucket: Column | Buckets | None = None,
                    dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Length and sum of the key's whole history of values so far.

    The running form of a per-key list state that is re-summed on every
    record: the list's length (null values included) and its sum (0 if empty).
    """
    res = prefix_scan(df, keys, order, {length: Prefix("count", F.lit(1)), "_s": Prefix("sum", _c(value))},
                      bucket, dedup_on)
    return (res.withColumn(length, F.col(length).cast("long"))
               .withColumn(total, F.coalesce(F.col("_s"), F.lit(0)).cast("long")).drop("_s"))


def running_by_subkey(df: DataFrame, keys: Sequence[str], subkey: str, order: Sequence[Column | str],
                      value: str = "cnt", out: str = "total", bucket: Column | Buckets | None = None,
                      dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Running total of one map entry, ``subkey``, under each key.

    The running form of a per-key map state: each record adds its value to
    the entry for its ``subkey`` and reads that entry back.
    """
    return running_sum(df, list(keys) + [subkey], order, value, out, 0, bucket, dedup_on)


_REDUCERS = {"max": "max", "min": "min", "sum": "sum"}


def running_reduce(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str = "cnt",
                   reducer: str = "max", out: str = "running_max", bucket: Column | Buckets | None = None,
                   dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Running fold of ``value`` with an associative two-argument ``reducer``.

    The fold starts from the first non-null value and is null until there is
    one.  ``reducer`` is ``"max"``, ``"min"`` or ``"sum"``; these combine across
    buckets, which keeps hot keys parallel.  For other associative functions
    use :func:`running_reduce_with`.
    """
    if reducer not in _REDUCERS:
        raise ValueError(f"reducer must be one of {sorted(_REDUCERS)}")
    res = prefix_scan(df, keys, order, {out: Prefix(_REDUCERS[reducer], _c(value))}, bucket, dedup_on)
    return res


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                      accumulator: dict[str, Prefix], result: Column, out: str,
                      bucket: Column | Buckets | None = None, dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Running aggregate with an accumulator of several parts and a finishing expression.

    ``accumulator`` names the parts (each a :class:`Prefix`, which must be
    mergeable: sum, count, max, min or last); ``result`` is an expression over
    those names that gives the output.  Example, the running mean::

        running_aggregate(df, ["word"], ["event_id"],
                          {"s": Prefix("sum", F.col("cnt")), "n": Prefix("count", F.col("cnt"))},
                          F.col("s") / F.col("n"), "running_mean")
    """
    res = prefix_scan(df, keys, order, accumulator, bucket, dedup_on)
    return res.withColumn(out, result).drop(*accumulator.keys())


def running_mean(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str = "cnt",
                 out: str = "running_mean", bucket: Column | Buckets | None = None,
                 dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Mean of the non-null values so far, as a double; null while there is none."""
    acc = {"_sum": Prefix("sum", _c(value)), "_n": Prefix("count", _c(value))}
    result = F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
    return running_aggregate(df, keys, order, acc, result, out, bucket, dedup_on)


def count_trigger(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str = "cnt",
                  n: int = 3, fire_no: str = "fire_no", total: str = "total", bucket: Column | Buckets | None = None,
                  dedup_on: Sequence[str] | None = None) -> DataFrame:
    """A count-triggered global window per key that never purges.

    At the k-th record of a key, for every k that is a multiple of ``n``, one
    row: ``fire_no = k / n`` and the key's total of all records so far.  A key
    with R records fires ``floor(R / n)`` times.
    """
    res = prefix_scan(df, keys, order, {"_k": Prefix("count", F.lit(1)), "_s": Prefix("sum", _c(value))},
                      bucket, dedup_on)
    return (res.where(F.col("_k") % n == 0)
               .withColumn(fire_no, (F.col("_k") / n).cast("long"))
               .withColumn(total, F.coalesce(F.col("_s"), F.lit(0)).cast("long"))
               .drop("_k", "_s"))


def running_sum_ttl(df: DataFrame, keys: Sequence[str], time: str, order: Sequence[Column | str],
                    ttl_seconds: float, value: str = "cnt", out: str = "total",
                    bucket: Column | Buckets | None = None, dedup_on: Sequence[str] | None = None) -> DataFrame:
    """Running sum whose per-key state expires after ``ttl_seconds`` without a record.

    A record that comes ``ttl`` or more after the key's previous record (by
    ``time``) starts a new segment; equal times never expire.  Each row gets
    the sum of the segment so far.  ``order`` must start with ``time``; rows
    with a null ``time`` must be removed first.  Rows are grouped and sorted
    once, per key and ``bucket``.  Only rows before their bucket's first
    restart need what earlier buckets carry over, which one small row for each
    bucket tells.
    """
    ttl_us = int(round(ttl_seconds * 1_000_000))
    order, cols = [_c(o) for o in order], df.columns
    d, enc = encode_keys(df, keys)
    column = bucket.column if isinstance(bucket, Buckets) else bucket
    d = d.withColumn("_bucket", column if column is not None else F.lit(0).cast("long"))
    if dedup_on or isinstance(bucket, Buckets):
        d = dealt_out(d, [*enc, "_bucket"], bucket)
    if dedup_on:
        d = d.distinct()
    here = Window.partitionBy(*enc, "_bucket").orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t, added = F.unix_micros(F.col(time)), F.coalesce(_c(value), F.lit(0)).cast("long")
    d = d.select("*", F.sum(added).over(so_far).alias("_sum"), F.lag(t).over(here).alias("_prev"))
    d = d.select("*", F.last(F.when(t - F.col("_prev") >= ttl_us, F.col("_sum") - added), ignorenulls=True).over(so_far).alias("_base"))
    # What a bucket hands on comes from its last row, and what it takes up depends on its first.
    ends = d.select(*enc, "_bucket", "_sum", "_base", t.alias("_t"), F.col("_prev").isNull().alias("_first"),
                    F.lead(t).over(here).isNull().alias("_last")).where("_first or _last")
    ends = ends.groupBy(*enc, "_bucket").agg(
        F.max(F.when(F.col("_first"), F.col("_t"))).alias("_from"), F.max(F.when(F.col("_last"), F.col("_t"))).alias("_to"),
        F.max(F.when(F.col("_last"), F.col("_sum") - F.coalesce("_base", F.lit(0)))).alias("_tail"),
        F.max(F.when(F.col("_last"), F.col("_base").isNotNull())).alias("_restarted"))
    per_key = Window.partitionBy(*enc).orderBy("_bucket")
    up_to = per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ends.select("*", (F.sum("_tail").over(up_to) - F.col("_tail")).alias("_before"), F.lag("_to").over(per_key).alias("_was"),
                       F.lag("_tail").over(per_key).alias("_lag_tail"), F.lag("_restarted").over(per_key).alias("_lag_restarted"))
    fresh = F.when(F.col("_was").isNull() | (F.col("_from") - F.col("_was") >= ttl_us), F.col("_before")).when(
        F.col("_lag_restarted"), F.col("_before") - F.col("_lag_tail"))
    carried = ends.select(*enc, "_bucket", (F.col("_before") - F.last(fresh, ignorenulls=True).over(up_to)).alias("_carried"))
    total = F.when(F.col("_base").isNull(), F.col("_sum") + F.col("_carried")).otherwise(F.col("_sum") - F.col("_base"))
    return d.join(carried, [*enc, "_bucket"]).select(*cols, total.cast("long").alias(out))


def running_reduce_with(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        fn, out: str = "reduced", bucket: Column | Buckets | None = None,
                        value_type: str = "bigint") -> DataFrame:
    """Running fold of ``value`` with a Python two-argument function ``fn``, per key in ``order``.

    ``fn`` must be associative (``fn(fn(a, b), c) == fn(a, fn(b, c))``), as a
    reduce function over a stream is: that is what lets a hot key be folded in
    pieces.  Null values are skipped; the fold starts from the first non-null
    value and is null until there is one.  Steps:

    1. per ``(key, bucket)``, fold each bucket's rows in order (one pandas
       group per bucket, so a group holds one bucket, never a whole hot key);
    2. per key, fold the bucket results in bucket order to get, for each
       bucket, the fold of everything before it (one row per bucket);
    3. join that back and apply ``fn(before, local)`` to each row, batched
       through Arrow.
    """
    keys, order = list(keys), list(order)
    column = bucket.column if isinstance(bucket, Buckets) else bucket
    d = df.withColumn("_bucket", column if column is not None else F.lit(0).cast("long"))
    part = keys + ["_bucket"]

    def fold(series: pd.Series) -> list:
        acc, outv = None, []
        for x in series:
            if x is not None and not (isinstance(x, float) and pd.isna(x)):
                acc = x if acc is None else fn(acc, x)
            outv.append(acc)
        return outv

    local_schema = f"{', '.join(f'`{c}` {t}' for c, t in d.dtypes)}, `_local` {value_type}"

    def local_fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort", ignore_index=True)
        pdf["_local"] = pd.Series(fold(pdf[value].astype(object).where(pdf[value].notna(), None)), dtype=object)
        return pdf

    local = d.groupBy(*part).applyInPandas(local_fold, local_schema)
    last = local.groupBy(*part).agg(F.max_by("_local", F.struct(*order)).alias("_last"))
    key_types = ", ".join(f"`{c}` {t}" for c, t in last.dtypes if c in keys)

    def bucket_prefix(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_bucket", ignore_index=True)
        done = fold(pdf["_last"].astype(object).where(pdf["_last"].notna(), None))
        pdf["_before"] = pd.Series([None] + done[:-1], dtype=object)
        return pdf[keys + ["_bucket", "_before"]]

    before = last.groupBy(*keys).applyInPandas(
        bucket_prefix, f"{key_types}, `_bucket` bigint, `_before` {value_type}")

    @F.pandas_udf(value_type)
    def combine(prev: pd.Series, cur: pd.Series) -> pd.Series:
        res = [c if p is None or pd.isna(p) else (p if c is None or pd.isna(c) else fn(p, c))
               for p, c in zip(prev.astype(object), cur.astype(object))]
        return pd.Series(res, dtype=object)

    joined = local.join(before, on=[local[k].eqNullSafe(before[k]) for k in part], how="inner")
    return joined.select(*[local[c] for c in df.columns],
                         combine(F.col("_before"), F.col("_local")).alias(out))
