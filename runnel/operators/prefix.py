"""Running (prefix) aggregates per key that stay parallel on hot keys.

A running aggregate over ``Window.partitionBy(key).orderBy(order)`` puts every
row of a key into one task.  When one key holds a third of the data, that task
holds a third of the data.  ``prefix_scan`` splits each key's ordered rows into
buckets of a column that rises with the order:

1. a window per ``(key, bucket)`` gives each row the aggregate of the rows
   before it *within its bucket*;
2. an ordinary aggregate per ``(key, bucket)`` gives each bucket's total, and a
   window over those (few) totals per key gives the total of all *earlier*
   buckets;
3. joining (2) back on ``(key, bucket)`` and combining gives the exact prefix.

The big side is hash-partitioned on ``(key, bucket)`` once; the join reuses
that partitioning, so only the small bucket table moves again.  Redelivered
copies can be dropped inside the same exchange (``dedup_on``), which saves a
separate shuffle on the record id.

Supported kinds are the ones that decompose over a prefix: ``sum``, ``count``,
``max``, ``min`` and ``last`` (the last non-null value).  With ``bucket=None``
the plan is a single window per key, which is the cheaper plan for small data;
``order_buckets`` picks between the two from the data's size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("sum", "count", "max", "min", "last")

# Rows per (key, bucket) that one window task may hold before keys are split.
DEFAULT_BUCKET_ROWS = 500_000


@dataclass(frozen=True)
class Buckets:
    """A bucket expression, and the number of tasks among which its buckets are dealt out.

    That number follows the number of rows, so that the memory of a task stays
    the same however large the input is.
    """

    column: Column
    tasks: int


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` of ``value`` over the rows so far.

    ``inclusive`` includes the current row; otherwise only earlier rows count.
    """

    kind: str
    value: Column
    inclusive: bool = True

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown prefix kind {self.kind!r}; expected one of {KINDS}")


def _zero(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BinaryType):
        return F.lit("").cast("binary")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0)).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.to_date(F.lit("1970-01-01"))
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    raise TypeError(f"unsupported key type {dtype.simpleString()}")


def encode_keys(df: DataFrame, keys: Sequence[str], prefix: str = "_k") -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for nullable keys so they can be used as join keys.

    A nullable key ``k`` becomes two columns, ``coalesce(k, zero)`` and
    ``k IS NULL``; together they compare null as its own value, as grouping
    does, while remaining a plain equi-join key that keeps hash partitioning.
    """
    names: list[str] = []
    for i, key in enumerate(keys):
        field = df.schema[key]
        if not field.nullable:
            names.append(key)
            continue
        value_name, null_name = f"{prefix}v{i}", f"{prefix}n{i}"
        df = (df.withColumn(value_name, F.coalesce(F.col(key), _zero(field.dataType)))
                .withColumn(null_name, F.col(key).isNull()))
        names += [value_name, null_name]
    return df, names


def order_buckets(df: DataFrame, column: str, target_rows: int = DEFAULT_BUCKET_ROWS) -> Buckets | None:
    """Buckets of ``column`` that rise with it, or ``None`` when not needed.

    Counts the rows, and for inputs above ``target_rows`` also takes the
    column's min and max, to size the buckets so that each holds about
    ``target_rows`` rows; with fewer rows than that in total, ``None`` selects
    the single-window plan.  ``column`` may be a
    number or a timestamp.  Nulls go to bucket -1, before all others, as they
    sort first.
    """
    dtype = df.schema[column].dataType
    num = F.unix_micros(F.col(column)) if isinstance(dtype, T.TimestampType) else F.col(column)
    # Counting first is cheap (Parquet answers it from file footers); only
    # inputs big enough to split pay for the min/max scan.
    n = df.count()
    if n <= target_rows:
        return None
    row = df.agg(F.min(num).alias("lo"), F.max(num).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    buckets = math.ceil(n / target_rows)
    width = max(1, math.ceil((int(row["hi"]) - int(row["lo"]) + 1) / buckets))
    return Buckets(F.coalesce(F.floor((num - F.lit(int(row["lo"]))) / F.lit(width)).cast("long"), F.lit(-1).cast("long")),
                   buckets)


def dealt_out(df: DataFrame, part: Sequence[str], bucket: Column | Buckets | None) -> DataFrame:
    """``df`` partitioned by ``part``, among as many tasks as ``bucket`` asks for."""
    return df.repartition(bucket.tasks, *part) if isinstance(bucket, Buckets) else df.repartition(*part)


def _frame(window, inclusive: bool):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)


def _local(spec: Prefix, window) -> Column:
    frame = _frame(window, spec.inclusive)
    if spec.kind == "sum":
        return F.sum(spec.value).over(frame)
    if spec.kind == "count":
        return F.count(spec.value).over(frame)
    if spec.kind == "max":
        return F.max(spec.value).over(frame)
    if spec.kind == "min":
        return F.min(spec.value).over(frame)
    return F.last(spec.value, ignorenulls=True).over(frame)


def _bucket_total(spec: Prefix, order: Sequence[Column]) -> Column:
    if spec.kind == "sum":
        return F.sum(spec.value)
    if spec.kind == "count":
        return F.count(spec.value)
    if spec.kind == "max":
        return F.max(spec.value)
    if spec.kind == "min":
        return F.min(spec.value)
    return F.max_by(spec.value, F.when(spec.value.isNotNull(), F.struct(*order)))


def _earlier(kind: str, col: str, window) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, -1)
    if kind in ("sum", "count"):
        return F.sum(col).over(frame)
    if kind == "max":
        return F.max(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _combine(kind: str, earlier: Column, local: Column) -> Column:
    if kind == "sum":
        return (F.when(earlier.isNull(), local).when(local.isNull(), earlier)
                .otherwise(earlier + local))
    if kind == "count":
        return F.coalesce(earlier, F.lit(0)) + local
    if kind == "max":
        return F.greatest(earlier, local)
    if kind == "min":
        return F.least(earlier, local)
    return F.coalesce(local, earlier)


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _whole(kind: str, col: Column) -> Column:
    if kind in ("sum", "count"):
        return F.sum(col)
    if kind == "max":
        return F.max(col)
    if kind == "min":
        return F.min(col)
    raise ValueError("a key total must be sum, count, max or min")


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                outputs: dict[str, Prefix], bucket: Column | Buckets | None = None,
                dedup_on: Sequence[str] | None = None,
                key_totals: dict[str, Prefix] | None = None) -> DataFrame:
    """Add one column per ``outputs`` entry: the running aggregate per key in ``order``.

    ``order`` must be unique within a key.  ``bucket`` must never decrease
    along ``order`` within a key.  ``dedup_on`` names columns identifying a
    record whose copies are identical rows; one copy of each is kept.  An empty
    ``keys`` runs one prefix over all rows (then ``bucket`` is required for
    parallelism).  ``key_totals`` adds aggregates over *all* of the key's rows
    (``inclusive`` is ignored), computed from the same bucket table.
    """
    key_totals = dict(key_totals or {})
    keys = list(keys)
    order = _as_cols(order)
    cols = df.columns
    d, enc = encode_keys(df, keys)
    # Carry only the encoded keys through the exchange and decode them at the
    # end: both branches below then read identical columns up to the shuffle,
    # so Spark computes that shuffle once and reuses it.
    encoded = [k for k in keys if k not in enc]
    d = d.drop(*encoded)
    if bucket is None and not enc:
        bucket = F.lit(0)
    part = list(enc)
    if bucket is not None:
        d = d.withColumn("_bucket", bucket.column if isinstance(bucket, Buckets) else bucket)
        part.append("_bucket")
    if dedup_on:
        missing = [c for c in dedup_on if c not in d.columns]
        if missing:
            raise ValueError(f"dedup_on columns {missing} are not plain columns of the input")
        # Copies are identical rows, so a distinct within the key's partitions
        # drops them without a second shuffle on the record id.
        d = dealt_out(d, part, bucket).distinct()
    elif isinstance(bucket, Buckets):
        d = dealt_out(d, part, bucket)
    local_window = Window.partitionBy(*part).orderBy(*order)

    decode = {key: F.when(F.col(f"_kn{i}"), F.lit(None)).otherwise(F.col(f"_kv{i}")).alias(key)
              for i, key in enumerate(keys) if key in encoded}

    def restore(frame: DataFrame, extra: list[str]) -> DataFrame:
        return frame.select(*[decode.get(c, F.col(c)) for c in cols], *extra)

    if bucket is None:
        key_window = Window.partitionBy(*part)
        whole = [_bucket_total(spec, order).over(key_window).alias(name) for name, spec in key_totals.items()]
        local = d.select(*d.columns, *[_local(spec, local_window).alias(name) for name, spec in outputs.items()],
                         *whole)
        return restore(local, [*outputs, *key_totals])

    local = d.select(*d.columns, *[_local(spec, local_window).alias(f"_l_{name}")
                                   for name, spec in outputs.items()])
    totals = d.groupBy(*part).agg(*[_bucket_total(spec, order).alias(f"_t_{name}")
                                    for name, spec in outputs.items()],
                                  *[_bucket_total(spec, order).alias(f"_w_{name}")
                                    for name, spec in key_totals.items()])
    key_window = Window.partitionBy(*enc).orderBy("_bucket") if enc else Window.orderBy("_bucket")
    all_buckets = key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(*part, *[_earlier(spec.kind, f"_t_{name}", key_window).alias(f"_e_{name}")
                                     for name, spec in outputs.items()],
                            *[_whole(spec.kind, F.col(f"_w_{name}")).over(all_buckets).alias(name)
                              for name, spec in key_totals.items()])
    joined = local.join(offsets, on=part, how="inner")
    combined = joined.select(*joined.columns,
                             *[_combine(spec.kind, F.col(f"_e_{name}"), F.col(f"_l_{name}")).alias(name)
                               for name, spec in outputs.items()])
    return restore(combined, [*outputs, *key_totals])
