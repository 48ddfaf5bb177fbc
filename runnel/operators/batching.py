"""Ordered batching: release rows in groups of exactly ``n``, withholding a partial last group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.operators.prefix import Buckets, Prefix, prefix_scan


def emit_full_batches(df: DataFrame, order: Sequence[Column | str], n: int = 3,
                      keys: Sequence[str] = (), batch_no: str = "batch_no",
                      bucket: Column | Buckets | None = None) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` (per key when ``keys`` is given).

    ``batch_no`` is that number divided by ``n``, rounded down, and only
    complete batches are returned.  The numbering is a two-level prefix count
    (see :mod:`runnel.operators.prefix`), so the global form (no keys) needs a
    ``bucket`` to run in parallel; it never uses an unpartitioned window over
    the rows.  The row totals that decide which batch is complete come from a
    per-key (or global) count over the same bucket table.
    """
    keys = list(keys)
    numbered = prefix_scan(df, keys, order, {"_rn": Prefix("count", F.lit(1))}, bucket,
                           key_totals={"_size": Prefix("count", F.lit(1))})
    full = (F.col("_size") / n).cast("long") * n
    return (numbered.where(F.col("_rn") <= full)
                    .withColumn(batch_no, ((F.col("_rn") - 1) / n).cast("long"))
                    .drop("_rn", "_size"))
